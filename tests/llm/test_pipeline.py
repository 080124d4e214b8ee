"""The whole corpus pipeline on a small made-up corpus, and the source mix with awkward columns."""

from __future__ import annotations

import random

import corpus_pipeline
from panelkit.llm.mixing import mix_sources

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, blocks int, total string, passes int, before int, cut int"
COMMON = {"en": "the of and to in is that it was for on with as are this be at have from or one had by word but not what all were we when",
          "fr": "le la les de des et un une est dans que pour qui sur pas plus par avec ce il elle sont mais nous vous tout"}


def prose(rng: random.Random, lang: str, n: int = 80) -> str:
    return " ".join(rng.choices(COMMON[lang].split(), k=n))


def written(spark, folder, rows, items) -> str:
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    texts = [(prose(rng, lang), lang) for lang in ("en", "fr") for _ in range(60)]
    item = prose(rng, "en", 30)
    odd = [(texts[0][0], "en"), (texts[0][0] + " end", None), (f"{prose(rng, 'en')} {item} {prose(rng, 'en')}", "en"),
           (None, None), ("", "en"), ("12 34 !!", None)]
    rows = [(i, text, lang, "big" if i % 3 else None, None, 1, "t", 2, 3, 4) for i, (text, lang) in enumerate(texts + odd)]
    data = written(spark, tmp_path, rows, [(1, item), (2, None)])
    out = corpus_pipeline.run(spark, data)
    assert out.columns == [c.split()[0] for c in COLUMNS.split(", ")] + ["shard"]
    kept = out.collect()
    assert {r.doc_id for r in kept} == set(range(len(texts)))  # copies, the leaked item and texts without words are gone
    assert all((r.text, r.total, r.cut) == (texts[r.doc_id][0], "t", 4) for r in kept)
    assert {r.shard for r in kept} == set(range(8))


def test_empty_tables_pass_through(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [], [])).collect() == []


def test_any_column_name_survives_the_mix(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", 7, 8, 9, 10) for i in range(5)],
                                 "doc_id long, text string, source string, held int, left int, `_draw` int, `a.b` int")
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "pass", "progress"]
    assert sorted(tuple(r)[:7] for r in mixed.collect()) == sorted(map(tuple, docs.collect()))
