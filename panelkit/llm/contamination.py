"""Benchmark items inside documents, by size-partitioned MinHash containment search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import stored

#: Hash functions in an item's signature, and how many must hit to make a candidate. At a
#: containment of 0.75, fewer hits than that happen about once in 100,000 items.
SIGNATURE, NEEDED = 16, 4


def _with_words(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.filter(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+"), lambda w: w != "").alias("words"))


def with_shingles(df: DataFrame, key: str, short: Sequence[int] = ()) -> DataFrame:
    """``key`` and ``shingles``: hashes of all runs of five lower-cased words, or of all words where there are fewer.

    Runs of the lengths in ``short``, each below five, are added.
    """
    # The words are a column of their own: inlined below, they would be split again for every run.
    words = _with_words(df, key)

    def runs_of(n: int):
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(1))),
                           lambda i: F.xxhash64(F.slice("words", i, n)))

    # A text with fewer words than a run has is one run, whatever the length asked for.
    runs = F.concat(*map(runs_of, short), runs_of(5)) if short else runs_of(5)
    return words.where("size(words) > 0").select(key, F.array_distinct(runs).alias("shingles"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.75) -> DataFrame:
    """Pairs ``(doc_id, item_id, containment)`` where a document holds an item's shingles.

    A pair is returned when at least the given share of the item's distinct five-word
    shingles occurs in the document, wherever they stand. An item of fewer than five words
    is one shingle, found wherever its words follow one another. Reads ``doc_id`` and ``text``
    of ``docs``, ``item_id`` and ``text`` of ``benchmark``. Null, empty and wordless
    texts match nothing; repeated rows give a pair once.

    The share of an item's minimum hashes found in a document estimates how much of the
    item it contains, however long the document is. Items are partitioned by size: a
    signature of an item with more shingles than hash functions holds their minima, a
    smaller item is its own signature. Full shingle sets confirm every candidate.
    """
    items = stored(with_shingles(benchmark, "item_id").withColumnRenamed("shingles", "item_shingles").distinct(), "items")
    # At most four numbers: the lengths of items too short for a run of five words.
    short = sorted(r.n for r in _with_words(benchmark, "item_id").select(F.size("words").alias("n"))
                   .where("n between 1 and 4").distinct().collect())
    single = items.select("item_id", F.size("item_shingles").alias("n"), F.explode("item_shingles").alias("shingle"))
    small = single.where(F.col("n") <= SIGNATURE).select(
        "item_id", "shingle", F.lit(1).alias("hits"), F.ceil(F.col("n") * F.lit(containment)).alias("needed"))
    minima = single.where(F.col("n") > SIGNATURE).groupBy("item_id", "n").agg(F.array(*[
        F.min_by("shingle", F.xxhash64(F.lit(i), "shingle")) for i in range(SIGNATURE)]).alias("minima"))
    large = (minima.select("item_id", F.explode("minima").alias("shingle")).groupBy("item_id", "shingle")
             .agg(F.count(F.lit(1)).cast("int").alias("hits")).withColumn("needed", F.lit(NEEDED).cast("long")))
    index = stored(small.unionByName(large).coalesce(1), "item_signatures")

    # The outer form, since Spark would push the inner form's emptiness test below the word list.
    found = (with_shingles(docs, "doc_id", short).select("doc_id", F.explode_outer("shingles").alias("shingle"))
             .join(index, "shingle").groupBy("doc_id", "item_id")
             .agg(F.sum("hits").alias("hits"), F.max("needed").alias("needed")).where("hits >= needed"))
    candidates = stored(found.select("doc_id", "item_id"), "leak_candidates")
    suspects = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    held = with_shingles(suspects, "doc_id", short).join(candidates, "doc_id")
    share = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    return (held.join(items, "item_id").select("doc_id", "item_id", share.alias("containment"))
            .where(F.col("containment") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
