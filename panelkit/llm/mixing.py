"""Mixing sources to tempered weights, realised as budgeted passes over permuted blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import stored


def word_count(text: Column) -> Column:
    """Words of a text as its token count; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _temperature(shares: DataFrame, max_repeats: float, target_entropy: float | None) -> float:
    """The exponent between 0 and 1 that meets the target, by repeated section of the interval.

    Each pass evaluates several exponents in one aggregate over the source shares, so the
    shares stay in Spark however many sources there are.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        steps = [low + (high - low) * i / 16 for i in range(17)]
        terms = [F.min("share"), F.max("share")]
        for a in steps:
            tempered = F.pow("share", F.lit(a))
            terms += [F.sum(tempered), F.sum(tempered * F.log("share"))]
        least, most, *sums = shares.where("share > 0").agg(*terms).first()
        if least is None:
            return 1.0
        fits = []
        for a, z, moment in zip(steps, sums[::2], sums[1::2]):
            if target_entropy is None:
                fits.append((most / least) ** (1 - a) <= max_repeats)
            else:
                fits.append(math.log(z) - a * moment / z <= target_entropy)
        at = fits.index(True) if True in fits else len(steps) - 1
        low, high = steps[max(at - 1, 0)], steps[at]
    return high


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None,
                budget: int | None = None, tokens: Column | None = None) -> DataFrame:
    """Repeat or cut each source so that its tokens follow tempered weights.

    A source with token share ``p`` gets a weight in proportion to ``p ** a``. The
    exponent ``a`` is the smallest at which no source is used more than ``max_repeats``
    times as often as the largest one or, when ``target_entropy`` (in nats) is given,
    the smallest at which the weights' entropy is no higher. ``budget`` is the number of
    tokens to emit; by default the smallest at which every document is used at least once.

    Returns all columns of ``docs`` (``source`` and ``text`` are read) plus ``pass``, from
    0, and ``progress``, which replace columns of these names: ordering by it deals every source out evenly over the whole mix.
    The last pass over a source takes whole blocks in a random but fixed order, and of one
    block the documents that still fit. A null source is a source of its own; texts without
    words carry no tokens and follow their block; a source without tokens is used once.
    """
    docs = docs.drop("pass", "progress")
    tokens = word_count(F.col("text")) if tokens is None else tokens
    identity = [F.col(c) for c in ("doc_id", "text") if c in docs.columns]
    draw = F.xxhash64(F.lit(3), *identity)
    light = stored(docs.select("source", tokens.alias("_tokens"), draw.alias("_draw")), "draws")
    sources = light.groupBy("source").agg(F.sum("_tokens").alias("total"), F.count(F.lit(1)).alias("n"))
    whole = light.agg(F.sum("_tokens")).first()[0] or 0
    shares = stored(sources.withColumn("share", F.col("total") / F.lit(max(whole, 1))).coalesce(1), "sources")
    power = _temperature(shares, max_repeats, target_entropy)
    norm, most = shares.where("share > 0").agg(F.sum(F.pow("share", F.lit(power))), F.max("share")).first()
    # Tokens emitted per token of the corpus; at the default no source falls below one pass.
    scale = budget / max(whole, 1) if budget is not None else (norm or 1) * (most or 1) ** (1 - power)
    passes = F.when(F.col("share") > 0, F.round(scale * F.pow("share", F.lit(power - 1)) / (norm or 1), 9)).otherwise(1.0)
    # Square-root many blocks: a source's list of blocks and any one block both stay short.
    plan = shares.select("source", "total", passes.alias("passes"), F.ceil(F.sqrt("n")).alias("blocks"))

    def with_plan(df: DataFrame, table: DataFrame, *more: str) -> DataFrame:
        on = df["source"].eqNullSafe(table["source"])
        for name in more:
            on = on & (df[name] == table[name])
        return df.join(table, on).drop(table["source"], *[table[name] for name in more])

    block = F.pmod(F.col("_draw"), F.col("blocks")).alias("_block")
    dealt = with_plan(light, plan).select("*", block)
    order = Window.partitionBy("source").orderBy(F.xxhash64("_block"), "_block")
    left = (F.col("passes") - F.floor("passes")) * F.col("total")
    blocks = (dealt.groupBy("source", "_block", "total", "passes", "blocks").agg(F.sum("_tokens").alias("held"))
              .withColumn("before", F.sum("held").over(order) - F.col("held")).withColumn("left", left - F.col("before")))
    blocks = stored(blocks, "blocks")
    edge = blocks.where("left > 0 and left < held").select("source", "_block", "left")
    inside = Window.partitionBy("source").orderBy("_draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (with_plan(light.join(plan.select(F.col("source").alias("s"), "blocks"), F.col("source").eqNullSafe(F.col("s")))
                     .select("source", "_tokens", "_draw", block), edge, "_block")
           .withColumn("sum", F.sum("_tokens").over(inside)).where("sum <= left")
           .groupBy("source", "_block").agg(F.max("_draw").alias("cut")))
    on = blocks["source"].eqNullSafe(cut["source"]) & (blocks["_block"] == cut["_block"])
    last = F.when(F.col("left") > 0, F.when(F.col("left") >= F.col("held"), F.lit(2**63 - 1)).otherwise(F.col("cut")))
    chosen = stored(blocks.join(cut, on, "left").select(
        blocks["source"], blocks["_block"], "total", "passes", "before", last.alias("cut")).coalesce(1), "block_plan")

    # The number of blocks is all a document needs to find its own.
    # All columns travel as one, so that none can clash with those of the plan.
    whole_row = docs.select("source", draw.alias("_draw"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    placed = with_plan(whole_row, plan.select("source", "blocks")).select("*", block)
    placed = with_plan(placed, chosen, "_block")
    times = F.floor("passes").cast("int") + F.when(F.col("_draw") <= F.col("cut"), 1).otherwise(0)
    progress = (F.col("pass") + F.coalesce(F.try_divide("before", "total"), F.lit(0.0))) / F.col("passes")
    return (placed.withColumn("_times", times).where("_times > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .select("_row.*", "pass", progress.alias("progress")))
