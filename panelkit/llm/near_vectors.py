"""Near-duplicate embeddings by lattice hashing.

Random projections take each vector to eight dimensions, where it is decoded to
the nearest point of the E8 lattice. Vectors that share a lattice cell in one of
several tables, or lie just across a cell's border, are compared by cosine.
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

#: Tables, lattice points that name a cell, and the width of the lattice against projections of unit vectors.
TABLES, POINTS, WIDTH = 12, 2, 2.4


def _decode_even(x: np.ndarray) -> np.ndarray:
    """Nearest points with integer coordinates of even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    gap = x[odd] - near[odd]
    worst = np.abs(gap).argmax(axis=1)
    near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's nearest E8 point, the nearest one of the other half of the lattice, and how much farther that is.

    Coordinates are doubled, so that half-integer points stay whole numbers.
    """
    whole, half = _decode_even(x), _decode_even(x - 0.5) + 0.5
    to_whole, to_half = ((x - whole) ** 2).sum(axis=1), ((x - half) ** 2).sum(axis=1)
    first = (to_whole <= to_half)[:, None]
    points = np.where(first, whole, half) * 2, np.where(first, half, whole) * 2
    return points[0].astype(np.int64), points[1].astype(np.int64), np.abs(to_whole - to_half)


def lattice_cells(unit: np.ndarray) -> np.ndarray:
    """Cell keys ``(vector, TABLES * 2)``: each table's own cell, then the neighbour across the nearest border."""
    rng = np.random.default_rng(8 * unit.shape[1])
    keys = []
    for table in range(TABLES):
        own, near, gaps = [], [], []
        for _ in range(POINTS):
            moved = unit @ rng.standard_normal((unit.shape[1], 8)) / WIDTH + rng.random(8) * 2
            code = rng.integers(1, 2**62, 8) | 1
            first, second, gap = lattice_points(moved)
            own.append((first * code).sum(axis=1))
            near.append((second * code).sum(axis=1))
            gaps.append(gap)
        closest = np.stack(gaps).argmin(axis=0)
        salt = np.int64(rng.integers(1, 2**62)) + unit.shape[1]
        total = sum(own) + salt
        neighbour = total + np.choose(closest, [b - a for a, b in zip(own, near)])
        keys += [total, neighbour]
    return np.stack(keys, axis=1)


def _unit(column: pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = pa.array(np.flatnonzero(sizes == size))
            own = batch.take(rows)
            keys = lattice_cells(_unit(own.column(1), int(size)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(own.column(0).to_numpy(), keys.shape[1])), pa.array(keys.reshape(-1))],
                ["id", "cell"])


def _piece_vectors(table: pa.Table, at: int, end: int) -> np.ndarray | None:
    """Unit vectors of one piece; None in the rare case that a key brings different dimensions together."""
    column = table.column("embedding").slice(at, end - at).combine_chunks()
    sizes = np.unique(column.value_lengths().to_numpy())
    return _unit(column, int(sizes[0])) if len(sizes) == 1 else None


def _linked(least: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in pieces(batches):
            ids, links = table.column("id").to_numpy(), []
            for at, end in zip(bounds[:-1], bounds[1:]):
                unit = _piece_vectors(table, at, end)
                if unit is not None:
                    found = spanning_links(end - at, lambda i, rest: unit[rest] @ unit[i] >= least)
                    links += [(at + i, at + j) for i, j in found]
            ends = ids[np.array(links, dtype=np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
    return link


def _counted(least: float):
    """Partial link counts: pairs across a piece's two blocks, and each block's own pairs in one of its pieces."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in pieces(batches):
            ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
            block, sums = table.column("block").to_numpy(), np.zeros(table.num_rows, dtype=np.int64)
            for at, end in zip(bounds[:-1], bounds[1:]):
                unit = _piece_vectors(table, at, end)
                if unit is None:
                    continue
                own = block[at:end]
                low, high = own.min(), own.max()
                close = unit @ unit.T >= least
                np.fill_diagonal(close, False)
                if low != high:
                    inside = own[:, None] == own
                    counted = (own == high) & (low == 0) | (own == low) & (low == 0) & (high == 1)
                    close &= ~inside | counted[:, None]
                sums[at:end] = close @ copies[at:end]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sums)], ["id", "links"])
    return count


def near_vector_groups(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least ``cosine``, in double precision.

    Reads ``vec_id`` and ``embedding``. Returns ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable) and ``kept``.
    Vectors that are null, empty or zero, or that hold null or non-finite components, link
    with nothing, nor do vectors of different lengths. Equal vectors are compared once
    and counted as often as they occur.

    Cells only have to connect a group: within each group found, all vectors meet in
    pieces of bounded size, which counts every link once.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    members = vectors.where(usable).withColumn("print", F.xxhash64("embedding"))
    classes = stored(members.groupBy("print", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    cells = classes.select("id", "embedding").mapInArrow(_cells, "id long, cell long").distinct()
    met = in_pieces(cells, "cell", "id").select("piece", "id").join(classes.select("id", "embedding"), "id")
    groups = connected_components(gathered(met).mapInArrow(_linked(cosine), "a long, b long"))

    whole = classes.join(groups.withColumnRenamed("node", "id"), "id")
    dealt = in_pieces(whole, "component", "id").select("piece", "block", "id", "copies", "embedding")
    links = (gathered(dealt).mapInArrow(_counted(cosine), "id long, links long")
             .groupBy("id").agg(F.sum("links").alias("links")))
    found = classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "embedding", "print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    placed = members.join(found, ["print", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                          F.col("vec_id").alias("component_id"))
    return placed.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
