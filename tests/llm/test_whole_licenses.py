"""Whole license texts: one match each, whatever they quote."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

from panelkit.llm import licenses
from panelkit.llm.licenses import TEMPLATES, WHOLE_TEXTS, license_matches

INSTALLED = "/usr/share/common-licenses"
NAMES = {"GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
         "Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0", "GFDL-1.2": "GFDL-1.2", "GFDL-1.3": "GFDL-1.3",
         "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "BSD": "BSD-3-Clause"}


@pytest.mark.skipif(not os.path.isdir(INSTALLED), reason="no license texts installed")
def test_installed_license_texts_give_their_own_name(spark):
    files = [name for name in NAMES if os.path.exists(os.path.join(INSTALLED, name))]
    texts = []
    for name in files:
        with open(os.path.join(INSTALLED, name), encoding="utf-8") as file:
            texts.append(file.read())
    rows = [*enumerate(texts), (100, "\n\n".join(texts))]
    found = sorted(license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=lambda r: (r.doc_id, r.start))
    assert [(r.doc_id, r.license) for r in found] == [
        *((i, NAMES[name]) for i, name in enumerate(files)), *((100, NAMES[name]) for name in files)]


def test_a_text_reaches_from_its_beginning_to_its_end(spark):
    """The terms between are made up."""
    begin, end, advice = WHOLE_TEXTS["AGPL-3.0"]
    notice = TEMPLATES["GPL-3.0-or-later"]
    whole = f"{begin}\n\nSome terms.\n{notice}\n{end}"
    texts = [f"Intro. {whole} Outro.", f"{whole} How to apply: {notice} {advice}", f"{begin} cut off here", f"{end} alone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(license_matches(docs).collect())
    assert [(r.doc_id, r.license, r.coverage) for r in found] == [(0, "AGPL-3.0", 1.0), (1, "AGPL-3.0", 1.0)]
    assert found[0].matched == whole and found[1].matched == texts[1]


def test_many_notices_in_one_text_take_seconds(spark):
    text = "Released under the MIT License. And so on. " * 20_000
    start = time.monotonic()
    assert license_matches(spark.createDataFrame([(1, text)], "doc_id long, text string")).count() == 20_000
    assert time.monotonic() - start < 60


def test_alignments_match_plain_dynamic_programming():
    """The best score that ends at each word, computed cell by cell."""
    rng = np.random.default_rng(4)
    for _ in range(200):
        template, words = rng.integers(0, 5, rng.integers(1, 8)), rng.integers(0, 6, rng.integers(1, 15))
        score = [0] * (len(words) + 1)
        best = 0
        for word in template:
            own = list(score)
            for i, other in enumerate(words):
                if word == other:
                    own[i + 1] = max(own[i + 1], score[i] + licenses.GAIN)
            for i in range(len(words)):
                own[i + 1] = max(own[i + 1], own[i] - 1, 0)
            score = own
            best = max(best, *score)
        found = licenses.align(template, words)
        assert max((licenses.GAIN * n - (last - first + 1 - n) for n, first, last in found), default=0) == best
