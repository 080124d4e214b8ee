"""Removal of byte strings that occur more than once anywhere in a corpus.

Every window of 200 bytes is filed under its smallest 32-byte run, by hash, so equal
windows of any two documents meet under one key, and neighbouring windows under the
same run travel together as one segment. Equal segments only need counting. Segments
that share a key but differ are put in suffix order to find the windows they share.

A passage that very many documents hold gives very many different segments, as each goes on in
its own way. These are split by content instead: first into stretches of a few windows, which
mostly are equal again, and only where stretches differ into single windows. So the work grows
with the number of such segments, not with its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.blocks import gathered, pieces
from panelkit.llm.storage import stored
from panelkit.llm.suffix_order import suffix_order
from panelkit.llm.word_hashes import mix, powers, row_blocks, text_bytes

#: Bytes of a window, and of the runs that name it.
WINDOW, RUN = 200, 32
#: Eight-byte symbols that any window holds whole, wherever it starts.
WHOLE = WINDOW // 8 - 1
#: Symbols put in suffix order at once, about.
SORTED = 60_000
#: Different segments under one key that are put in suffix order together; more are split by content.
TOGETHER = 1500
#: Windows in a stretch, and stretches in the longest segment.
STRETCH = 22
STRETCHES = -(-(WINDOW - RUN + 1) // STRETCH)
#: Bytes of text cut into segments at once: each needs some ten 64-bit arrays of that length.
BLOCK = 1 << 18

_CODE = np.random.default_rng(3).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = np.uint64((1 << 21) - 1)


def _running_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which :func:`_content` finds the hash of any stretch of ``raw``."""
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_CODE[raw] * up[:-1], out=sums[1:])
    return sums, down


def _content(sums: np.ndarray, down: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[first]) * down[first])


def _segments(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of consecutive windows with one smallest run: first byte, length, place of the run, two hashes."""
    sums, down = _running_sums(raw)
    runs = mix((sums[RUN:] - sums[:-RUN]) * down[:len(raw) + 1 - RUN])
    # The place in the low bits makes the first of equal runs the smallest.
    low, width, reach = (runs & ~_PLACE) | np.arange(len(runs), dtype=np.uint64), 1, WINDOW - RUN + 1
    while width * 2 <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(runs) - reach + 1], low[reach - width:])
    place = (low & _PLACE).astype(np.int64)
    valid = np.ones(len(place), dtype=bool)
    for end in offsets[1:-1]:
        valid[max(end - WINDOW + 1, 0):end] = False
    change = np.concatenate(([True], (place[1:] != place[:-1]) | (valid[1:] != valid[:-1])))
    first = np.flatnonzero(change)
    last = np.concatenate((first[1:], [len(place)])) - 1
    first, last = first[valid[first]], last[valid[first]]
    end = last + WINDOW
    content = _content(sums, down, first, end)
    return first, end - first, place[first] - first, runs[place[first]].view(np.int64), content.view(np.int64)


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    step = BLOCK
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for low, high in row_blocks(offsets, BLOCK):
            begin, end = int(offsets[low]), int(offsets[high])
            for at in range(begin, max(end - WINDOW + 1, begin), step):  # more than one step only for a long row
                until = end if end - at <= 2 * step - 1 and high - low > 1 else min(at + step + WINDOW - 1, end)
                if until - at < WINDOW:
                    continue
                own = np.clip(offsets[low:high + 1], at, until)
                first, length, lead, key, content = _segments(data[at:until], own - at)
                row = np.searchsorted(offsets[low:high + 1], first + at, side="right") - 1 + low
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array((first + at - offsets[row]).astype(np.int32)),
                     pa.array(length.astype(np.int32)), pa.array(lead.astype(np.int32)), pa.array(key),
                     pa.array(content)], ["doc_id", "start", "length", "lead", "key", "content"])
                if until == end:
                    break


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each segment listed beside its document."""
    for batch in (whole.slice(at, 100) for whole in batches for at in range(0, whole.num_rows, 100)):
        data, offsets = text_bytes(batch.column(0))
        lists = batch.column(1)
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        flat = lists.flatten()
        start, length = (flat.field(name).to_numpy() for name in ("start", "length"))
        begin = offsets[owner] + start
        yield pa.RecordBatch.from_arrays(
            [flat.field("key"), flat.field("segment"), flat.field("lead"),
             pa.array([data[a:a + n].tobytes() for a, n in zip(begin, length)], pa.binary())],
            ["key", "segment", "lead", "bytes"])


def shared_windows(strings: list[bytes], leads: list[int]) -> list[np.ndarray]:
    """For each string, where windows start that occur elsewhere in ``strings`` at the same distance from the lead.

    Strings are read as eight-byte symbols counted from their leads. Suffix order brings
    together the places with the same whole symbols; the eight bytes that a window has
    beyond those, before and after them, then decide.
    """
    parts, origin, owner, at = [], [], [], 0
    for number, (string, lead) in enumerate(zip(strings, leads)):
        phase = lead % 8
        symbols = np.frombuffer(string, dtype="<u8", count=(len(string) - phase) // 8, offset=phase)
        parts.append(symbols)
        origin.append(np.append(phase + 8 * np.arange(len(symbols)), -1))
        owner.append(np.full(len(symbols) + 1, number))
        at += len(symbols) + 1
    origin, owner = np.concatenate(origin), np.concatenate(owner)
    values = np.unique(np.concatenate(parts), return_inverse=True)[1] + len(strings) + 1
    text = np.zeros(at, dtype=np.int64)
    text[origin >= 0] = values
    text[origin < 0] = np.arange(len(strings), 0, -1) - 1  # separators match nothing; the last is the smallest
    order = np.array(suffix_order(text.tolist()))
    padded = np.concatenate((text, np.full(WHOLE, -1)))
    same = np.arange(len(order) - 1)
    for step in range(WHOLE):
        same = same[padded[order[same] + step] == padded[order[same + 1] + step]]
    # Separators are unique, so equal stretches never run over the end of a string.
    joined = np.zeros(len(order) + 1, dtype=bool)
    joined[same + 1] = True
    run = np.cumsum(~joined[:-1])
    inside = np.flatnonzero(joined[:-1] | joined[1:])
    places, run = order[inside], run[inside]
    begin, number = origin[places], owner[places]
    blob = np.frombuffer(b"".join([b"\0" * 8, *strings, b"\0" * 8]), dtype=np.uint8)
    lengths = np.array([len(s) for s in strings])
    base = np.cumsum(lengths) - lengths + 8

    def word(where: np.ndarray) -> np.ndarray:
        near = np.minimum(where, len(blob) - 8)[:, None] + np.arange(8)
        return np.ascontiguousarray(blob[near]).view("<u8")[:, 0]

    before, after = word(base[number] + begin - 8), word(base[number] + begin + 8 * WHOLE)
    found_owner, found_start = [], []
    for back in range(8):
        start = begin - back
        fits = np.flatnonzero((start >= 0) & (start + WINDOW <= lengths[number]))
        keep_after = np.uint64((1 << 8 * (8 - back)) - 1)
        rest = (before[fits] & ~keep_after) | (after[fits] & keep_after)
        by = np.lexsort((rest, run[fits]))
        equal = (rest[by][1:] == rest[by][:-1]) & (run[fits][by][1:] == run[fits][by][:-1])
        hit = fits[by[np.concatenate((equal, [False])) | np.concatenate(([False], equal))]] if len(by) else fits
        found_owner.append(number[hit])
        found_start.append(start[hit])
    found_owner, found_start = np.concatenate(found_owner), np.concatenate(found_start)
    by = np.lexsort((found_start, found_owner))
    bounds = np.searchsorted(found_owner[by], np.arange(len(strings) + 1))
    return [found_start[by][a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges covered by the windows at ``starts``, ascending."""
    if not len(starts):
        return []
    gap = np.flatnonzero(starts[1:] > starts[:-1] + WINDOW)
    return list(zip(starts[np.append(0, gap + 1)].tolist(), (starts[np.append(gap, len(starts) - 1)] + WINDOW).tolist()))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of each segment that other segments under its key also hold."""
    def found(table: pa.Table) -> pa.RecordBatch:
        # Pieces of one key overlap; a segment that came with two of them must not match itself.
        table = table.take(np.sort(np.unique(table.column("segment").to_numpy(), return_index=True)[1]))
        key, segment, strings, leads = (table.column(c).to_pylist() for c in ("piece", "segment", "bytes", "lead"))
        rows = [(k, s, a, b) for k, s, starts in zip(key, segment, shared_windows(strings, leads)) for a, b in _spans(starts)]
        columns = list(zip(*rows)) or [(), (), (), ()]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["key", "segment", "first", "last"])

    for table, bounds in pieces(batches):
        sizes = np.array([len(x) for x in table.column("bytes").to_pylist()]) // 8 + 1
        total, at = np.concatenate(([0], np.cumsum(sizes))), 0
        while at < table.num_rows:  # whole pieces, as many as fit
            k = np.searchsorted(total[bounds], total[at] + SORTED, side="right") - 1
            end = int(max(bounds[k], bounds[np.searchsorted(bounds, at, side="right")]
                          if at < bounds[-1] else table.num_rows))
            yield found(table.slice(at, end - at))
            at = end


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a binary column in a row, where each value begins, and how long it is."""
    length = np.array([len(x) for x in column.to_pylist()], dtype=np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8), np.cumsum(length) - length, length


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of segments in stretches by their distance from the run.

    ``core`` hashes the bytes that any window of the stretch holds, and ``content`` all bytes of those in the segment.
    """
    for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
        raw, begin, length = _joined(batch.column("bytes"))
        lead = batch.column("lead").to_numpy().astype(np.int64)
        sums, down = _running_sums(raw)
        for number in range(STRETCHES):
            near, far = number * STRETCH, min(number * STRETCH + STRETCH - 1, WINDOW - RUN)
            first, last = np.maximum(lead - far, 0), np.minimum(lead - near, length - WINDOW)
            rows = np.flatnonzero(first <= last)
            at, low, high, place = begin[rows], first[rows], last[rows], lead[rows]
            core = _content(sums, down, at + place - near, at + place - far + WINDOW)
            content = mix(_content(sums, down, at + low, at + high + WINDOW)
                          ^ ((place - low) << 8 | (place - high)).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows)), batch.column("segment").take(pa.array(rows)),
                 pa.array(np.full(len(rows), number, np.int32)), pa.array(core.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))],
                ["key", "segment", "stretch", "core", "content", "low", "high"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window that starts between ``low`` and ``high`` in a segment, by its distance from the run."""
    for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
        raw, begin, _ = _joined(batch.column("bytes"))
        low, high, lead = (batch.column(c).to_numpy().astype(np.int64) for c in ("low", "high", "lead"))
        counts = high - low + 1
        rows = np.repeat(np.arange(batch.num_rows), counts)
        start = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + low[rows]
        at = begin[rows] + start
        content = _content(*_running_sums(raw), at, at + WINDOW)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(rows)), batch.column("segment").take(pa.array(rows)),
             pa.array((lead[rows] - start).astype(np.int32)), pa.array(content.view(np.int64)), pa.array(start.astype(np.int32))],
            ["key", "segment", "distance", "content", "first"])


def _shared_in_crowds(strings: DataFrame) -> DataFrame:
    """Ranges of each segment that other segments under its key also hold, found by counting equal contents."""
    stretches = stored(strings.mapInArrow(
        _stretches, "key long, segment long, stretch int, core long, content long, low int, high int"), "stretches")
    same = ["key", "stretch", "core", "content"]
    contents = stored(stretches.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min("segment").alias("segment")), "stretch_contents")
    whole = stretches.join(contents.where("n > 1").select(*same), same, "left_semi").select(
        "key", "segment", F.col("low").alias("first"), (F.col("high") + WINDOW).alias("last"))
    unlike = contents.groupBy(*same[:3]).agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    # One segment stands for all with the same stretch.
    examples = contents.join(unlike, same[:3]).join(stretches, [*same, "segment"]).select("key", "segment", "low", "high")
    windows = stored(examples.join(strings, ["key", "segment"]).mapInArrow(
        _windows, "key long, segment long, distance int, content long, first int"), "windows")
    same = ["key", "distance", "content"]
    repeated = windows.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*same)
    single = windows.join(repeated, same, "left_semi").select("key", "segment", "first", (F.col("first") + WINDOW).alias("last"))
    return whole.unionByName(single)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        rows = []
        for at, end, spans in zip(offsets[:-1], offsets[1:], batch.column(2)):
            raw, gone, n, until = data[at:end], 0, 0, 0
            digest = hashlib.sha256()
            if spans.is_valid:
                first, last = (spans.values.field(i).to_numpy() for i in (0, 1))
                by = np.argsort(first, kind="stable")
                reach = np.maximum.accumulate(last[by])
                new = np.flatnonzero(np.append(True, first[by][1:] > reach[:-1]))
                for a, b in zip(first[by][new].tolist(), reach[np.append(new[1:], len(by)) - 1].tolist()):
                    digest.update(raw[until:a])
                    gone, n, until = gone + b - a, n + 1, b
            digest.update(raw[until:])
            rows.append((len(raw), gone, n, digest.hexdigest()))
        sizes, gone, n, digests = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(n, pa.int64()),
             pa.array(digests, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_text(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """What is left of each document without the 200-byte strings that start anywhere else as well.

    Reads ``doc_id`` (unique) and ``text``. Returns ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256``: the text's UTF-8 bytes, how many of them such strings cover, in how many
    separate runs, and the checksum of the others joined. Strings are judged on the whole
    input, within a document too, and never cross documents. Null, empty and short texts
    lose nothing. ``together`` is the number of different segments that one suffix order compares.
    """
    docs = docs.select("doc_id", "text")
    rows = docs.where(F.octet_length("text") >= WINDOW).mapInArrow(
        _segment_rows, "doc_id long, start int, length int, lead int, key long, content long")
    # Stored keys let Spark split the rows of a very common one over several tasks in the join.
    repeated = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "keys")
    kept = stored(rows.join(repeated, "key").withColumn("segment", F.xxhash64("key", "content", "length", "lead")),
                  "segments")
    distinct = stored(kept.groupBy("key", "segment", "length", "lead").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("home")), "distinct_segments")
    several = stored(distinct.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "several")
    wanted = (distinct.join(several, "key").groupBy(F.col("home.doc_id").alias("doc_id"))
              .agg(F.collect_list(F.struct("key", "segment", "lead", "length", F.col("home.start").alias("start")))
                   .alias("segments")))
    strings = stored(docs.join(wanted, "doc_id").select("text", "segments").mapInArrow(
        _cut, "key long, segment long, lead int, bytes binary"), "segment_bytes")
    crowded = several.where(F.col("members") > together).select("key")
    few = strings.join(crowded, "key", "left_anti").withColumnRenamed("key", "piece")
    shared = gathered(few).mapInArrow(_shared, "key long, segment long, first int, last int").unionByName(
        _shared_in_crowds(strings.join(crowded, "key", "left_semi")))
    partial = kept.join(shared, ["key", "segment"]).select(
        "doc_id", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    copies = distinct.where("n > 1").select("key", "segment")
    whole = kept.join(copies, ["key", "segment"], "left_semi").select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + F.col("length")).alias("last"))
    spans = partial.unionByName(whole).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
