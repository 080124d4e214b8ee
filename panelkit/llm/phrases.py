"""Counts of word phrases in weighted acyclic automata, and the phrases that hold together best.

Each block of text becomes an automaton over its sorted runs of up to five words: runs with
the same beginning share its states, and a state's weight says how often the phrase that leads
to it occurs. Automata are cut into ranges of the phrase order. Each range is united
in one task, which adds up the weights and knows every phrase that begins and ends in the range.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import stored
from panelkit.llm.word_hashes import text_bytes

LONGEST = 5
#: Bytes of text that become one automaton, and those whose phrases are united in one task, about.
BLOCK, RANGE = 6 << 20, 12 << 20
#: Places looked at for each range to find where ranges begin.
LOOKS = 40

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: 0: part of a word, 1: between words, 2: between pieces.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class PhraseAutomaton:
    """Sorted distinct runs of words with weights, stored by what each adds to the one before.

    ``runs`` has one column a word and holds places in the sorted list ``words``, from 1; 0 is the end.
    ``shared`` tells how many words a run has in common with the run before it: a state of depth
    ``d`` begins wherever ``shared < d``.
    """

    def __init__(self, words: pa.Array, runs: np.ndarray, weights: np.ndarray):
        """Build from runs in any order, repeats included; ``words`` may be unsorted and repeat too."""
        encoded = words.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        rank = np.empty(len(order) + 1, dtype=np.uint32)
        rank[0], rank[order + 1] = 0, np.arange(1, len(order) + 1)
        self.words = encoded.dictionary.take(pa.array(order))
        place = np.concatenate(([0], rank[encoded.indices.to_numpy() + 1])).astype(np.uint32)
        columns = [place[runs[:, d]] for d in range(LONGEST)]
        bits = max(len(order).bit_length(), 1)
        keys, used = [np.zeros(len(runs), np.uint64)], 0
        for column in columns:
            if used + bits > 64:
                keys.append(np.zeros(len(runs), np.uint64))
                used = 0
            keys[-1] = keys[-1] << np.uint64(bits) | column
            used += bits
        by = np.lexsort(keys[::-1])
        keys = [key[by] for key in keys]
        new = np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))[:len(by)]
        first = np.flatnonzero(new)
        self.runs = np.stack([column[by[first]] for column in columns], axis=1)
        self.weights = np.add.reduceat(weights[by], first) if len(first) else weights[:0]
        self.shared = np.zeros(len(first), dtype=np.uint8)
        same = np.ones(max(len(first) - 1, 0), dtype=bool)
        for d in range(LONGEST):
            same &= self.runs[1:, d] == self.runs[:-1, d]
            self.shared[1:] += same

    def run(self, i: int) -> tuple[bytes, ...]:
        return tuple(self.words[int(w) - 1].as_py() for w in self.runs[i] if w)

    def phrases(self, least: int) -> list[tuple[int, str, int]]:
        """``(length, phrase, weight)`` of states with ``least`` or more weight, and of the first and last of each depth.

        Another range may hold more occurrences of those at the edges.
        """
        found = [(0, "", int(self.weights.sum()))]
        for d in range(1, LONGEST + 1):
            first = np.flatnonzero((self.shared < d) | (np.arange(len(self.shared)) == 0))
            sums = np.add.reduceat(self.weights, first)
            wanted = sums >= least
            wanted[[0, -1]] = True
            wanted &= self.runs[first, d - 1] > 0
            used = self.runs[first[wanted], :d]
            text = self.words.take(pa.array(used.ravel() - 1)).to_pylist()
            found += [(d, b" ".join(text[i * d:i * d + d]).decode(), int(n)) for i, n in enumerate(sums[wanted])]
        return found

    def to_bytes(self, first: int, last: int) -> bytes:
        """The part of the automaton for runs ``first .. last - 1``."""
        runs, weights, shared = self.runs[first:last], self.weights[first:last], self.shared[first:last].copy()
        shared[0] = 0
        used = np.unique(runs)
        used = used[used > 0]
        place = np.zeros(len(self.words) + 1, dtype=np.uint32)
        place[used] = np.arange(1, len(used) + 1)
        text = b" ".join(self.words.take(pa.array(used - 1)).to_pylist())
        length = np.count_nonzero(runs, axis=1).astype(np.uint8)
        step = np.arange(LONGEST)
        labels = place[runs[(step >= shared[:, None]) & (step < length[:, None])]]
        small, light = len(used) < 1 << 16, weights.max() < 256
        head = np.array([len(text), len(runs), len(labels), small, light], dtype="<u8")
        return b"".join([head.tobytes(), text, (shared << 4 | length).tobytes(),
                         labels.astype("<u2" if small else "<u4").tobytes(),
                         weights.astype("<u1" if light else "<u8").tobytes()])

    @staticmethod
    def union(parts: list[bytes]) -> PhraseAutomaton:
        """One automaton with the summed weights of several."""
        words, runs, weights, before = [], [], [], 0
        for part in parts:
            size, n, n_labels, small, light = np.frombuffer(part, "<u8", 5).tolist()
            at = 40 + size
            own = pa.array(part[40:at].split(b" "), pa.binary())
            shape = np.frombuffer(part, np.uint8, n, at)
            labels = np.frombuffer(part, "<u2" if small else "<u4", n_labels, at + n)
            width, labels = labels.nbytes, labels.astype(np.uint32)
            weights.append(np.frombuffer(part, "<u1" if light else "<u8", n, at + n + width).astype(np.int64))
            shared, length = shape >> 4, shape & 15
            start = np.cumsum(length - shared, dtype=np.int64) - length  # where the label of depth 0 would be
            table = np.zeros((n, LONGEST), dtype=np.uint32)
            for d in range(LONGEST):
                # A run without a label of its own at this depth has that of the last run with one.
                own_label = (shared <= d) & (length > d)
                last = np.maximum.accumulate(np.where(own_label, np.arange(n), 0))
                inside = length > d
                table[inside, d] = labels[(start + d)[last[inside]]] + before
            words.append(own)
            runs.append(table)
            before += len(own)
        return PhraseAutomaton(pa.concat_arrays(words), np.concatenate(runs), np.concatenate(weights))


def _blocks(kind: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``BLOCK`` that end between pieces."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        until = min(at + BLOCK, end)
        if until < end:
            row_end = int(offsets[np.searchsorted(offsets, until)])
            while until < row_end:
                gap = np.flatnonzero(kind[until:min(until + 4096, row_end)] == 2)
                if len(gap):
                    until += int(gap[0])
                    break
                until = min(until + 4096, row_end)
        yield at, until
        at = until


def _runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of some rows, the run of words that begins at each, as places from 1, and each word's row."""
    kind = _KIND[raw]
    inside = np.append(kind == 0, False)
    row_start = np.zeros(len(raw) + 1, dtype=bool)
    row_start[offsets] = True
    first = np.flatnonzero(inside[:-1] & (row_start[:-1] | ~np.append(False, inside[:-2])))
    last = np.flatnonzero(inside[:-1] & (row_start[1:] | ~inside[1:])) + 1
    bounds = np.concatenate(([0], np.cumsum(last - first))).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [
        None, pa.py_buffer(bounds), pa.py_buffer(_LOWER[raw[inside[:-1]]])]).dictionary_encode()
    row = np.searchsorted(offsets, first, side="right") - 1
    piece = np.cumsum(kind == 2)[first] + row
    place = np.concatenate((words.indices.to_numpy().astype(np.uint32) + 1, np.zeros(LONGEST, np.uint32)))
    piece = np.concatenate((piece, np.full(LONGEST, -1)))
    n = len(first)
    runs = np.stack([np.where(piece[d:d + n] == piece[:n], place[d:d + n], 0) for d in range(LONGEST)], axis=1)
    return words.dictionary, runs, row


def _range_starts(docs: DataFrame) -> list[tuple[str, tuple[bytes, ...]]]:
    """Where ranges with about equal numbers of words begin, as ``(lang, run)``.

    Looks at short strings at even distances: some ``LOOKS`` for each range come to the driver.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = -(-size // RANGE)
    if ranges < 2:
        return []
    step = max(size // (ranges * LOOKS), 1)
    at = F.sequence(F.pmod(F.xxhash64("text"), F.lit(step)), F.length("text") + step, F.lit(step))
    places = docs.where("text > ''").select("lang", "text", F.explode(at).alias("at")).where("at < length(text)")
    found = []
    for lang, text in places.select("lang", F.expr("substring(text, at + 1, 150)")).toLocalIterator():
        raw = np.frombuffer(text.encode(), np.uint8)
        words, runs, _ = _runs(raw, np.array([0, len(raw)]))
        if len(runs):
            run = runs[min(1, len(runs) - 1)]
            found.append((lang, tuple(words[int(w) - 1].as_py() for w in run if w)))
    found.sort(key=lambda x: (x[0].encode(), x[1]))
    return sorted(set(found[LOOKS::LOOKS]), key=lambda x: (x[0].encode(), x[1]))


def phrase_counts(docs: DataFrame, least: int = 100) -> DataFrame:
    """How often each phrase of up to five words occurs in each language, where that is ``least`` times or more.

    Returns ``lang, length, phrase, n``; the phrase of length 0 stands for all words of
    the language, whatever their number. Phrases do not cross the characters ``.,;:!?`` or line ends;
    A-Z count as a-z. A null ``lang`` becomes ``und``; null and empty texts have no words.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    starts = _range_starts(docs)

    def automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for at, end in _blocks(_KIND[data], offsets):
                low, high = np.searchsorted(offsets, at, side="right") - 1, np.searchsorted(offsets, end)
                words, runs, row = _runs(data[at:end], np.clip(offsets[low:high + 1], at, end) - at)
                languages = batch.column(0).slice(low, high - low).dictionary_encode()
                of_word = languages.indices.to_numpy()[row]
                for number, lang in enumerate(languages.dictionary.to_pylist()):
                    mine = runs[of_word == number]
                    if not len(mine):
                        continue
                    made = PhraseAutomaton(words, mine, np.ones(len(mine), np.int64))
                    base = bisect_left(starts, lang.encode(), key=lambda x: x[0].encode())
                    inner = [bisect_left(range(len(made.runs)), run, key=made.run) for name, run in starts if name == lang]
                    cuts = [0, *inner, len(made.runs)]
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        if a < b:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([base + i], pa.int32()), pa.array([lang]), pa.array([made.to_bytes(a, b)])],
                                ["part", "lang", "automaton"])

    def united(key: tuple, table: pa.Table) -> pa.Table:
        found = PhraseAutomaton.union(table.column("automaton").to_pylist()).phrases(least)
        lengths, phrases, counts = zip(*found)
        return pa.table({"lang": pa.array([key[1].as_py()] * len(found)), "length": pa.array(lengths, pa.int32()),
                         "phrase": pa.array(phrases), "n": pa.array(counts, pa.int64())})

    made = docs.mapInArrow(automata, "part int, lang string, automaton binary")
    counted = made.groupBy("part", "lang").applyInArrow(united, "lang string, length int, phrase string, n long")
    return counted.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).where(f"n >= {int(least)} or length = 0")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's phrases of two to five words that occur together far more often than their parts would by chance.

    Reads ``lang`` and ``text``; see :func:`phrase_counts` for words, pieces and nulls. A phrase
    with ``a >= least`` occurrences is cut in two where its score ``floor(1000 * a * n / (l * r))`` is
    lowest, the first such place; ``l`` and ``r`` count the parts and ``n`` all words. Phrases that only
    occur inside one longer phrase are left out. Returns ``lang, rank, phrase, a, l, r, n, score``, the
    ``top`` rows of each language by score, then ``a``, then phrase.
    """
    counts = stored(phrase_counts(docs, least), "phrase_counts")
    words = F.split("phrase", " ")
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))
    parts = counts.where("length > 0")
    cut = (phrases.select("lang", "phrase", "a", "words", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
           .select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
                   F.expr("array_join(slice(words, k + 1, length), ' ')").alias("right")))
    scored = (cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(counts.where("length = 0").select("lang", "n"), "lang")
              .withColumn("score", F.expr("(1000 * cast(a as decimal(16)) * cast(n as decimal(17))) div "
                                          "(cast(l as decimal(17)) * cast(r as decimal(17)))")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase within a longer one that is as frequent also lies within one that has a single word more.
    inner = (phrases.where("length > 2").select("lang", "a", F.explode(F.array(
        F.expr("array_join(slice(words, 1, length - 1), ' ')"), F.expr("array_join(slice(words, 2, length), ' ')"))).alias("phrase"))
        .distinct())
    kept = best.join(inner, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share of a language first, so that no task sorts all its phrases.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(200))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    return (kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
