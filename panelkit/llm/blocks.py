"""Comparing the members of large groups in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members compared together in one piece, about.
PIECE = 1000


def in_pieces(members: DataFrame, group: str, member: str, piece: int = PIECE) -> DataFrame:
    """Deal each group's members out so that any two of them meet in at least one piece.

    Returns ``members`` with a long column ``piece`` and the number of the row's own ``block``; :func:`gathered` brings the
    rows of each piece together. Groups of one member go. A group of up to ``piece`` members is one
    piece; a larger one is cut into blocks of half that size, and each pair of blocks
    is a piece, so no task ever holds a whole large group.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.when(F.col("_n") <= piece, F.lit(1)).otherwise(F.ceil(F.col("_n") * 2 / piece)).cast("int")
    dealt = members.join(sizes, group).withColumn("_blocks", blocks)
    own = F.pmod(F.xxhash64(F.lit(17), member), F.col("_blocks"))
    dealt = dealt.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (dealt.where("_blocks = 1 or _own != _other")
            .withColumn("piece", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .withColumnRenamed("_own", "block").drop("_n", "_blocks", "_other"))


def gathered(dealt: DataFrame) -> DataFrame:
    """Each piece's rows next to one another in one partition.

    They are dealt by a hash of the piece. Spark leaves out a repartitioning by the column that an earlier join was
    dealt by; if that join then turns into a broadcast at run time, its rows stay where they were and pieces are torn apart.
    """
    return dealt.repartition(F.xxhash64("piece")).sortWithinPartitions("piece")


def pieces(batches: Iterator[pa.RecordBatch], key: str = "piece") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole pieces with the bounds of each, from batches sorted by ``key``."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        keys = table.column(key).to_numpy()
        bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
        if bounds[-1]:
            yield table.slice(0, bounds[-1]), bounds
        held = table.slice(bounds[-1])
    if held is not None:
        yield held, np.array([0, held.num_rows])


def spanning_links(n: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect ``0 .. n-1`` exactly as all matching pairs would, fewer than ``n``.

    ``matches(i, rest)`` says which of ``rest`` match ``i``. Each member is compared
    with those that no link has reached yet.
    """
    rest, links = np.arange(n), []
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = matches(i, rest)
            found = rest[hit].tolist()
            links += [(i, j) for j in found]
            queue += found
            rest = rest[~hit]
    return links
