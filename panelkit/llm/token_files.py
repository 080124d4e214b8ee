"""Token ids of a corpus in searchable shards, one wavelet matrix each."""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.wavelet import WaveletMatrix
from panelkit.llm.word_hashes import text_bytes

END_ID = 2
#: Tokens in a shard, about: a shard ends with the document that passes this.
SHARD_TOKENS = 1 << 20
#: Bytes of distinct words, and a hundred for each, that a worker remembers before it starts anew.
REMEMBERED = 200_000_000

SHARD_SCHEMA = "part int, seq int, n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"

#: Unicode white space. Python's own class also holds four control characters.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where byte-level vocabularies cut text before they merge bytes: English endings, letters and
#: digits, other characters, and white space but for a blank that belongs to the next word.
WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[^\W_]+| ?(?:[^\w{WHITE_SPACE}]|_)+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


#: Kinds of characters, in the order letter or digit, other, white space, blank.
_OTHER, _WHITE, _BLANK = 1, 2, 3
_APOSTROPHE = ord("'")


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    white = re.compile(f"[{WHITE_SPACE}]")
    kinds = np.array([unicodedata.category(chr(i))[0] not in "LN" for i in range(0x110000)], dtype=np.uint8)
    kinds[[i for i in range(0x3001) if white.match(chr(i))]] = _WHITE
    kinds[ord(" ")] = _BLANK
    return kinds


def word_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of ``WORDS`` begin in the UTF-8 bytes of texts that begin at ``offsets``, computed with NumPy."""
    if not len(raw):
        return np.zeros(0, np.int64)
    kinds = _kinds()
    kind = kinds[:256][raw]
    lead = np.flatnonzero(raw >= 0xC0)
    if len(lead):
        size = 2 + (raw[lead] >= 0xE0) + (raw[lead] >= 0xF0)
        point = (raw[lead] & (0xFF >> (size + 1)).astype(np.uint8)).astype(np.int64)
        for step in (1, 2, 3):
            more = size > step
            point[more] = point[more] << 6 | raw[lead[more] + step] & 0x3F
        for step in (0, 1, 2, 3):
            more = size > step
            kind[lead[more] + step] = kinds[point[more]]
    first = np.zeros(len(raw) + 1, dtype=bool)  # of a text, or past the end
    first[offsets] = True
    first[-1] = True
    space = kind >= _WHITE
    before = np.concatenate(([_OTHER], kind[:-1])).astype(np.uint8)
    start = np.where(space, before < _WHITE, (before != kind) & (before != _BLANK)) | first[:-1]
    # The last white character of a gap goes with the next word, or stands alone.
    last = np.flatnonzero(space & ~np.append(space[1:], True) & ~first[1:])
    for _ in range(2):
        last = np.where(raw[last] & 0xC0 == 0x80, last - 1, last)
    start[last] = True
    # English endings: an apostrophe that begins a word takes one or two letters.
    mark = np.flatnonzero(raw == _APOSTROPHE)
    mark = mark[start[mark] & ~first[mark + 1]]
    one = raw[mark + 1]
    two = np.where(first[mark + 2 - (mark + 2 > len(raw))], 0, raw[np.minimum(mark + 2, len(raw) - 1)])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    start = np.append(start, False)
    start[mark[short | long] + 1] = False
    start[mark[short] + 2] = True
    start[mark[long] + 3] = True
    return np.flatnonzero(start[:-1])


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Token ids of texts, each distinct word encoded once.

    A byte-level vocabulary merges no bytes across the cuts of ``WORDS``, so the words' ids
    are put together. A text that spells out one of the added tokens is encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        data, offsets = text_bytes(texts)
        raw, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        starts = word_starts(raw, offsets)
        bounds = np.append(starts, len(raw))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(raw)]).dictionary_encode()
        distinct, cuts = text_bytes(words.dictionary)
        distinct, cuts = distinct.tobytes(), cuts.tolist()
        ids = self._of_words([distinct[a:b] for a, b in zip(cuts, cuts[1:])])
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind().itemsize
        place = np.cumsum(length) - length
        used = words.indices.to_numpy()
        counts = length[used]
        ends = np.concatenate(([0], np.cumsum(counts)))
        flat = np.frombuffer(b"".join(ids), self.kind)[np.repeat(place[used] - ends[:-1], counts) + np.arange(ends[-1])]
        cuts = ends[np.searchsorted(starts, offsets)]
        found = [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        whole = raw.tobytes()
        for token in (t.encode() for t in self.added):
            at = whole.find(token)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                found[row] = np.frombuffer(self._ids([texts[row].as_py()])[0], self.kind)
                at = whole.find(token, int(offsets[row + 1]))
        return found

    def _of_words(self, words: list[bytes]) -> list[bytes]:
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, self._of_new_words(new)))
        self.size += sum(map(len, new)) + 100 * len(new)
        return [self.known[word] for word in words]

    def _of_new_words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word. One of letters only is never cut further, so it goes straight to the merges."""
        texts = [word.decode() for word in words]
        whole = [text.lstrip(" ").isalpha() for text in texts]
        shown = b"\n".join(compress(words, whole)).decode("latin-1").translate(self.letters).split(self.letters[ord("\n")])
        merged = map(self.tokenizer.model.tokenize, shown)
        others = iter(self._ids([text for text, one in zip(texts, whole) if not one]))
        code, number = np.dtype(self.kind).char, attrgetter("id")
        return (array(code, map(number, next(merged))).tobytes() if one else next(others) for one in whole)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.kind).tobytes() for x in found]


_encoders: dict[str, Encoder] = {}


def write_token_shards(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text and write its ids, each followed by the end id, to a new folder ``path``.

    Documents are stored in ascending ``doc_id`` order; a null text has only the end id.
    The folder holds Parquet files written by Spark, so it can lie in any store. A row is a
    shard: its documents' ids and lengths, and one wavelet matrix over all its tokens.
    ``tokenizer`` is a byte-level vocabulary file that every executor can read.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, Encoder(tokenizer))
        end = np.array([END_ID], dtype=encoder.kind)
        ids: list[int] = []
        held: list[np.ndarray] = []
        size, seq, part = 0, 0, 0

        def full() -> pa.RecordBatch:
            lengths = [len(x) + 1 for x in held]
            matrix = WaveletMatrix.build(np.concatenate([x for tokens in held for x in (tokens, end)])).to_bytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([sum(lengths)], pa.int64()),
                 pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([matrix], pa.binary())], ["part", "seq", "n_tokens", "doc_ids", "lengths", "matrix"])

        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                part = rows.column(0)[0].as_py()
                for doc_id, tokens in zip(rows.column(1).to_pylist(), encoder.encode(rows.column(2))):
                    ids.append(doc_id)
                    held.append(tokens)
                    size += len(tokens) + 1
                    if size >= SHARD_TOKENS:
                        yield full()
                        ids, held, size, seq = [], [], 0, seq + 1
        if held:
            yield full()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(
        shards, SHARD_SCHEMA).write.parquet(path)


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(doc_id, start, n_tokens, ids_crc32)`` decoded from the shards in ``path``.

    ``start`` counts all ids of the documents before. The checksum runs over the ids as
    little-endian unsigned 32-bit integers.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, seq, doc_ids, lengths, matrix in zip(*batch.columns):
                ids = WaveletMatrix.from_bytes(matrix.as_py()).ids().astype("<u4")
                sizes = lengths.values.to_numpy()
                starts = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(starts, sizes)]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * n, pa.int32()), pa.array([seq.as_py()] * n, pa.int32()), doc_ids.values,
                     pa.array(starts), lengths.values, pa.array(sums, pa.int64())],
                    ["part", "seq", "doc_id", "inner", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    offsets = stored.select("part", "seq", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("shard_start")).join(
        parts, "part")
    docs = stored.select("part", "seq", "doc_ids", "lengths", "matrix").mapInArrow(
        decoded, "part int, seq int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, ["part", "seq"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
