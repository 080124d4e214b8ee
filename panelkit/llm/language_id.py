"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.word_hashes import row_blocks, text_bytes

#: Lengths of the character n-grams, and the hash buckets they share.
LENGTHS, BUCKET_BITS = (2, 3), 14
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"

_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def ngram_buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of rows as ``(first row, buckets, bounds)``: the n-gram buckets of each row, one after another.

    Characters are code points with A-Z lowered; n-grams never cross rows.
    """
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets):
        own = offsets[first:last + 1]
        raw = data[own[0]:own[-1]]
        starts = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))[own - own[0]]
        points = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        points = np.where((points >= 65) & (points <= 90), points + 32, points).astype(np.uint32)
        total = np.zeros(len(points), np.uint32)
        found = np.full((len(points), len(LENGTHS)), BUCKETS, dtype=np.int64)
        for n in range(1, max(LENGTHS) + 1):
            size = max(len(points) - n + 1, 0)
            total[:size] += points[n - 1:] * _STEPS[n - 1]
            if n in LENGTHS:
                mixed = total[:size] ^ (total[:size] >> np.uint32(15))
                found[:size, LENGTHS.index(n)] = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)
                for back in range(1, n):  # the last characters of a row begin no n-gram
                    ends = starts[1:] - back
                    found[ends[ends >= starts[:-1]], LENGTHS.index(n)] = BUCKETS
        yield first, found.reshape(-1), starts * len(LENGTHS)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, n-gram counts of everything this task has read."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), dtype=object)
        for first, buckets, bounds in ngram_buckets(batch.column(1)):
            own = languages[first:first + len(bounds) - 1]
            row_language = np.repeat(own, np.diff(bounds)) if len(set(own)) > 50 else None
            for language in set(own):
                if row_language is None:
                    rows = np.repeat(own == language, np.diff(bounds))
                else:
                    rows = row_language == language
                counted = np.bincount(buckets[rows], minlength=BUCKETS + 1)[:BUCKETS]
                sums[language] = sums.get(language, 0) + counted
    for language, counted in sums.items():
        used = np.flatnonzero(counted)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * (len(used) + 1)), pa.array(np.append(used, BUCKETS).astype(np.int32)),
             pa.array(np.append(counted[used], 0))], ["lang", "bucket", "n"])


def train(docs: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities ``(bucket, language)`` from ``lang`` and ``text``.

    Rows with a null ``lang`` or ``text`` teach nothing. Every labelled row counts; the
    driver receives one number per language and bucket, whatever the number of documents.
    """
    found = (docs.where("lang is not null and text is not null").select("lang", "text")
             .mapInArrow(_counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
             .toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), smoothing)
    kept = found[found["bucket"] < BUCKETS]
    np.add.at(counts, (kept["bucket"], np.searchsorted(languages, kept["lang"])), kept["n"])
    return languages, np.log(counts / counts.sum(axis=0))


def has_letters():
    """Whether the text holds a letter of any script."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """Rows ``(doc_id, lang_pred, score, fit)``: the likeliest language of each text and its posterior.

    The posterior only compares the learned languages. ``fit`` tells whether the text is
    in any of them: its mean log-probability per n-gram, on a scale from 0 for random
    n-grams to 1 for the mean of all that the language was learned from.

    Texts that are null or hold no letter are ``und`` with score and fit 0, as is everything when
    nothing was learned. Only the text is used. Languages are equally likely beforehand.
    """
    chance = np.exp(log_probabilities)
    learned = chance - chance.min(axis=0, initial=1)  # in proportion to the counts, without their smoothing
    random = log_probabilities.mean(axis=0)
    usual = (learned * log_probabilities).sum(axis=0) / np.maximum(learned.sum(axis=0), 1e-300)
    spread = np.where(learned.sum(axis=0) > 1e-9, usual - random, np.inf)
    weights = docs.sparkSession.sparkContext.broadcast(np.vstack([log_probabilities, np.zeros(len(languages))]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = weights.value
        for batch in batches:
            names = np.full(batch.num_rows, UNKNOWN, dtype=object)
            scores, fits = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            for first, buckets, bounds in ngram_buckets(batch.column(1)):
                filled = np.flatnonzero((np.diff(bounds) > 0) & lettered[first:first + len(bounds) - 1])
                if not len(filled) or not languages:
                    continue
                sums = np.stack([np.add.reduceat(table[:, k][buckets], bounds[:-1][np.diff(bounds) > 0])
                                 for k in range(len(languages))], axis=1)
                own = np.isin(np.flatnonzero(np.diff(bounds) > 0), filled)
                sums = sums[own]
                n = np.add.reduceat(buckets < BUCKETS, bounds[:-1][np.diff(bounds) > 0], dtype=np.int64)[own]
                best = sums.argmax(axis=1)
                names[first + filled] = np.array(languages, dtype=object)[best]
                scores[first + filled] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                mean = sums.max(axis=1) / np.maximum(n, 1)
                fits[first + filled] = np.where(n > 0, (mean - random[best]) / spread[best], 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(fits)],
                ["doc_id", "lang_pred", "score", "fit"])

    return docs.select("doc_id", "text", has_letters().alias("lettered")).mapInArrow(
        scored, "doc_id long, lang_pred string, score double, fit double")


def held_out(doc_id: str = "doc_id"):
    """One document in four, chosen by the checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Rows ``(doc_id, held_out, lang_pred, score)``, learned from the documents that are not held out."""
    languages, weights = train(docs.where(~held_out()))
    return predict(docs, languages, weights).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
