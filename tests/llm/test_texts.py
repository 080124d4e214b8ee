"""Word sets, near-duplicates, repeated strings, leaks and languages on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from panelkit.llm.blocks import gathered
from panelkit.llm.contamination import benchmark_leaks
from panelkit.llm.language_id import UNKNOWN, identify_languages
from panelkit.llm.near_duplicates import near_duplicate_groups
from panelkit.llm.repeated_text import _shared, remove_repeated_text
from panelkit.llm.suffix_order import suffix_order
from panelkit.llm.word_hashes import _cuts, text_bytes, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n long, component string"


def prose(seed: int, n: int) -> list[str]:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    changed = base[:60] + ["other"] + base[61:]
    far = base[:60] + prose(2, 60)
    texts = [" ".join(base), " ".join(changed), " ".join(far), " ".join(base).upper(), None, "", " \t\n", "one two",
             "ONE  two", "two one", " ".join(prose(3, 3000)), " ".join(prose(3, 3000)[:2900]), "aaaa " * 300,
             "x" * 450, "é" * 150 + " ".join(base[:60]), "!!! 123"]
    return spark.createDataFrame([(i + 1, t, "en", None, None, "clash") for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    reach = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    assert {i: r.component_id for i, r in found.items()} == reach
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("together", [1500, 1, 2])
def test_repeated_strings_match_a_count_of_all_windows(docs, together):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    counts = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in remove_repeated_text(docs, together).collect():
        text = texts[row.doc_id]
        gone = [False] * (len(text) + 1)
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (
            len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest())


def test_a_segment_in_two_pieces_does_not_match_itself():
    a, b, c = (" ".join(prose(seed, 100))[:300].encode() for seed in (21, 22, 23))
    columns = {"piece": [1, 1, 2, 2, 3], "segment": [10, 11, 10, 12, 13], "lead": [0] * 5, "bytes": [a, b, a, c, c]}
    found = [row for batch in _shared(iter([pa.RecordBatch.from_pydict(columns)])) for row in batch.to_pylist()]
    assert not found


def test_suffix_order_is_lexicographic():
    rng = random.Random(4)
    for _ in range(300):
        symbols = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_order(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_leaks_are_found_in_long_documents(spark, docs):
    base, item, short = prose(3, 3000), prose(9, 40), prose(10, 7)
    more = spark.createDataFrame([(50, " ".join(base[:1500] + item + base[1500:])),
                                  (51, " ".join(base[:9] + short)), (52, " ".join(item[:20])), (None, "q w e r t")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, ""), (1, " ".join(item))],
                                  "item_id long, text string")
    found = benchmark_leaks(docs.select("doc_id", "text").unionByName(more), items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(50, 1, 1.0), (51, 2, 1.0)]
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    words = {"en": "the of and with that this from have there which", "de": "der die und nicht mit sich auf eine ist dem",
             "fr": "les des est pour dans une que avec sur pas"}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i in range(90) for lang in [rng.choice(list(words))]]
    odd = [(100, None, "en"), (101, "", None), (102, "12 34 !", "fr"), (103, "the of and with", None)]
    found = {r.doc_id: r for r in identify_languages(
        spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    held = [(i, lang) for i, _, lang in rows if found[i].held_out]
    assert len(held) > 10 and all(found[i].lang_pred == lang for i, lang in held)
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == [UNKNOWN] * 3 + ["en"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_texts_in_languages_never_learned_are_dropped(spark):
    words = {"en": "the of and with that this from have there which", "de": "der die und nicht mit sich auf eine ist dem"}
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=40)), lang) for i in range(60) for lang in ["en" if i % 2 else "de"]]
    other = [(100, "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему.", None),
             (101, "学而时习之不亦说乎有朋自远方来不亦乐乎人不知而不愠不亦君子乎", None), (102, "12 34 !", None), (103, None, None),
             (104, "there and with the", None)]
    docs = spark.createDataFrame(rows + other, "doc_id long, text string, lang string")
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {*range(60), 104}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in known_language(spark, unlabelled, "").collect()} == {*range(60), 100, 101, 104}


def test_items_below_five_words_are_found_in_longer_documents(spark):
    texts = ["we met at the Old  harbour gate again", "old harbour", "the harbour old gate is shut today", "gate", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "old harbour gate"), (2, "Gate"), (3, "")], "item_id long, text string")
    found = benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(0, 1, 1.0), (0, 2, 1.0), (2, 2, 1.0), (3, 2, 1.0)]


def test_very_long_texts_have_the_words_of_their_parts():
    words = prose(12, 50_000)
    text = " ".join(words * 12 + ["x" * 3_000_000] + words)
    column = pa.array(["a b", text, "", "c"])
    data, offsets = text_bytes(column)
    hashes, first, row = word_hashes(data[:offsets[-1]], offsets)
    short = dict(zip(words, word_hashes(np.frombuffer(" ".join(words).encode(), np.uint8), np.array([0, len(" ".join(words))]))[0]))
    assert len(_cuts(data)) > 3
    assert Counter(row.tolist()) == {0: 2, 1: len(words) * 13 + 1, 3: 1}
    assert hashes[2:len(words) * 12 + 2].tolist() == [short[w] for w in words] * 12
    assert bytes(data[first[-1]:first[-1] + 1]) == b"c"


def test_pieces_stay_whole_after_a_join_that_turns_into_a_broadcast(spark):
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 8000, 1, 8).selectExpr("id % 100 as key", "id")
        few = rows.join(spark.range(60).withColumnRenamed("id", "key"), "key", "left_anti").withColumnRenamed("key", "piece")
        places = gathered(few).mapInArrow(lambda batches: batches, "piece long, id long").select("piece", F.spark_partition_id().alias("task"))
        assert places.distinct().count() == 40
    finally:
        for name in limits:
            spark.conf.unset(name)
