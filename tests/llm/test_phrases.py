"""Phrase counts and collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from panelkit.llm import phrases
from panelkit.llm.phrases import PhraseAutomaton, collocations, phrase_counts


def counted(rows) -> dict[str, Counter]:
    """All phrases of up to five words, by language."""
    found: dict[str, Counter] = {}
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            counts[()] += len(words)
            counts.update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    return found


def best(rows, least: int, top: int) -> set:
    result = set()
    for lang, f in counted(rows).items():
        chosen = []
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in phrases.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                continue
            score, k = min((1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            chosen.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result |= {(lang, i + 1, p.decode(), -a, l, r, f[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(chosen)[:top])}
    return result


def texts(n: int) -> list[tuple[str | None, str | None]]:
    """Made-up texts in which some words like each other's company."""
    rng = random.Random(5)
    words = ["New", "york", "the", "é", "a", "b", "a b", "z\x1fz", "of the", "city of new york", "tea. Tea", "x,\ty", "end\n"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(n)]
    return rows + [("en", None), ("en", ""), (None, "   "), ("de", "one Word"), ("fr", rows[0][1]), ("fr", rows[0][1])]


def test_collocations_match_plain_counting(spark, monkeypatch):
    rows = texts(400)
    docs = spark.createDataFrame([Row(lang=a, text=b, n="clash", phrase=1, rank=2) for a, b in rows]).repartition(5)
    want = best(rows, 12, 25)
    assert want and {tuple(r) for r in collocations(docs, least=12, top=25).collect()} == want
    monkeypatch.setattr(phrases, "RANGE", 1500)  # many ranges, whose borders cut through phrases
    assert len(phrases._range_starts(docs.select("lang", "text").na.fill("und", ["lang"]))) > 10
    assert {tuple(r) for r in collocations(docs, least=12, top=25).collect()} == want


def test_counts_hold_every_frequent_phrase(spark):
    rows = texts(100)
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(docs, least=3).collect()}
    want = {(lang, " ".join(p)): n for lang, f in counted(rows).items() for p, n in f.items() if n >= 3 or not p and n}
    assert got == want


def test_automata_survive_being_cut_and_united():
    rng = np.random.default_rng(1)
    words = pa.array([b"b", b"a", b"c", b"ab"], pa.binary())
    runs = rng.integers(1, 5, (500, 5)).astype(np.uint32)
    runs[np.arange(5) >= rng.integers(1, 6, 500)[:, None]] = 0
    whole = PhraseAutomaton(words, runs, np.ones(500, np.int64))
    cuts = [0, 1, 90, 200, len(whole.runs)]
    again = PhraseAutomaton.union([whole.to_bytes(a, b) for a, b in zip(cuts[:-1], cuts[1:])] + [whole.to_bytes(5, 60)])
    doubled = whole.weights.copy()
    doubled[5:60] *= 2
    assert [again.run(i) for i in range(len(again.runs))] == sorted(whole.run(i) for i in range(len(whole.runs)))
    assert (again.weights == doubled).all() and (again.shared == whole.shared).all()


def test_many_words_need_wider_places():
    words = pa.array([str(i).encode() for i in range(50_000)], pa.binary())
    runs = np.zeros((50_000, 5), np.uint32)
    runs[:, 0] = np.arange(1, 50_001)
    part = PhraseAutomaton(words, runs, np.ones(50_000, np.int64)).to_bytes(0, 50_000)
    other = PhraseAutomaton(pa.array([b"x%d" % i for i in range(50_000)], pa.binary()), runs, np.ones(50_000, np.int64))
    both = PhraseAutomaton.union([part, other.to_bytes(0, 50_000), part])
    assert len(both.words) == 100_000 and both.weights.sum() == 150_000 and both.run(0) == (b"0",)


def test_long_texts_are_cut_between_pieces():
    raw = np.frombuffer(b"one two three. " * 1_000_000, np.uint8)
    blocks = list(phrases._blocks(phrases._KIND[raw], np.array([0, len(raw)])))
    assert len(blocks) > 2 and blocks[0][0] == 0 and blocks[-1][1] == len(raw)
    assert all(raw[end] == ord(".") for _, end in blocks[:-1]) and all(b - a < 7 << 20 for a, b in blocks)


def test_an_empty_table_gives_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
