"""Near-duplicate documents by SetSketch registers.

Each document's set of five-word shingles is summarised by registers that hold
exponentially spaced, truncated minima. Registers of two sets agree with a
probability close to their Jaccard similarity, so bands of registers bring
similar documents together. A joint maximum-likelihood estimate from both
sketches drops chance meetings, and full shingle sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.blocks import gathered, in_pieces, pieces, spanning_links
from panelkit.llm.components import connected_components
from panelkit.llm.storage import stored
from panelkit.llm.word_hashes import mix, shingle_sets

#: 32 bands of 4 registers miss a pair at similarity 0.75 about five times in a million.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of neighbouring register values and rate of the exponential minima.
SPACING, RATE = 1.001, 20.0
#: Estimates this far below the threshold (over five standard deviations) rule a pair out.
MARGIN = 0.2

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(1, 2**32, REGISTERS, dtype=np.uint32)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one set; those of a union are the element-wise maximum."""
    low = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        hashed = short[at:at + 1024, None] * _FACTORS
        hashed ^= _SHIFTS
        np.minimum(low, hashed.min(axis=0), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(SPACING)), 0, 2**16 - 1).astype(np.uint16)


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Joint maximum-likelihood Jaccard estimates for rows of register pairs with known set sizes."""
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    same = left.shape[1] - above - below
    u, v = n_left / (n_left + n_right), n_right / (n_left + n_right)
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)[:, None]

    def exceeds(x: np.ndarray) -> np.ndarray:
        share = -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)
        return np.clip(share, 1e-12, 1 - 1e-12)

    more, less = exceeds(u[:, None] - v[:, None] * grid), exceeds(v[:, None] - u[:, None] * grid)
    score = (above[:, None] * np.log(more) + below[:, None] * np.log(less)
             + same[:, None] * np.log(np.clip(1 - more - less, 1e-12, 1)))
    return grid[np.arange(len(grid)), score.argmax(axis=1)]


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, sketches = [], [], []
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            prints.append((found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)))
            sketches.append(registers(found).tobytes() if len(found) else None)
        pair = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]),
             pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "print_a", "print_b", "sketch"])


def _likely(least: float):
    """Links within each piece between sketches whose estimated similarity is ``least`` or more."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in pieces(batches):
            ids, sizes = table.column("id").to_numpy(), table.column("n_shingles").to_numpy().astype(float)
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            links = []
            for at, end in zip(bounds[:-1], bounds[1:]):
                own, size = sketches[at:end], sizes[at:end]

                def matches(i: int, rest: np.ndarray) -> np.ndarray:
                    return estimate_similarity(own[i][None, :], own[rest], size[i], size[rest]) >= least

                links += [(at + i, at + j) for i, j in spanning_links(end - at, matches)]
            yield _link_batch(ids, links)
    return link


def _confirmed(percent: int):
    """Links within each piece between texts whose full shingle sets are similar enough."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in pieces(batches):
            ids, links = table.column("id").to_numpy(), []
            texts = table.column("text").combine_chunks()
            for at, end in zip(bounds[:-1], bounds[1:]):
                sets = list(shingle_sets(texts[at:end]))
                size = np.array([len(x) for x in sets])
                number = np.unique(np.concatenate(sets), return_inverse=True)[1]
                starts = np.concatenate(([0], np.cumsum(size)))
                marked = np.zeros(int(number.max()) + 1, dtype=bool)

                def matches(i: int, rest: np.ndarray) -> np.ndarray:
                    own = number[starts[i]:starts[i + 1]]
                    marked[own] = True
                    if len(rest) > 0.3 * len(size):
                        both = np.add.reduceat(marked[number], starts[:-1], dtype=np.int64)[rest]
                    else:
                        both = np.array([np.count_nonzero(marked[number[starts[j]:starts[j + 1]]]) for j in rest])
                    marked[own] = False
                    return 100 * both >= percent * (size[i] + size[rest] - both)

                links += [(at + i, at + j) for i, j in spanning_links(end - at, matches)]
            yield _link_batch(ids, links)
    return link


def _link_batch(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = ids[np.array(links, dtype=np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` hundredths or more.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by links)
    and ``kept`` (whether that is the document itself). Texts that are null, empty
    or without words have no shingles and link with nothing. Repeated rows link
    with one another; rows without ``doc_id`` stay alone with a null component.

    Equal sets form one class first, so copies cost one row each. Documents that
    share a band of registers and whose sketches look similar form clusters, and
    within a cluster all full sets meet, in pieces of bounded size.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, print_a long, print_b long, sketch binary"), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("print_a", "print_b", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    members = stored(filled.select("doc_id", "print_a", "print_b", "n_shingles")
                     .join(classes, ["print_a", "print_b", "n_shingles"]).select("doc_id", "class_id"), "classes")
    leaders = members.where("doc_id = class_id").select("doc_id").distinct()
    sets = filled.join(leaders, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    width = 2 * BAND_REGISTERS
    banded = sets.select(F.col("doc_id").alias("id"), F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("sketch", 1 + i * width, width)) for i in range(BANDS)])).alias("band"))
    shared = in_pieces(banded, "band", "id").select("piece", "id").join(
        sets.select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), "id")
    likely = gathered(shared).mapInArrow(_likely(percent / 100 - MARGIN), "a long, b long")
    clusters = connected_components(likely)
    texts = docs.withColumnRenamed("doc_id", "id").join(clusters.withColumnRenamed("node", "id"), "id")
    compared = in_pieces(texts.dropDuplicates(["id"]), "component", "id").select("piece", "id", "text")
    found = connected_components(gathered(compared).mapInArrow(_confirmed(percent), "a long, b long"))

    placed = members.distinct().join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles").join(placed, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
