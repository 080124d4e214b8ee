"""Shards, mixes, token files, vectors, pages and license notices."""

from __future__ import annotations

import math
import os
import sys
import tempfile
import zlib

import numpy as np
import pytest

from panelkit.llm.licenses import TEMPLATES, license_matches
from panelkit.llm.main_text import main_text, minimum_cut
from panelkit.llm.mixing import mix_sources
from panelkit.llm.near_vectors import near_vector_groups
from panelkit.llm.sharding import balanced_shards, with_shard
from panelkit.llm.token_files import Encoder, read_token_counts, write_token_shards
from panelkit.llm.wavelet import STEP, WaveletMatrix


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(i * 3, "é" * (i % 50) if i % 7 else None) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = sorted(balanced_shards(docs, 8).collect())
    sizes = [0] * 8
    for row, (doc_id, text) in zip(found, rows):
        raw = (text or "").encode()
        assert (row.doc_id, row.size, row.text_crc32) == (doc_id, len(raw) + 1, zlib.crc32(raw))
        sizes[row.shard] += row.size
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    assert max(abs(s - sum(sizes) / 8) for s in sizes) <= 101
    for shard in range(8):
        own = [r.slot for r in found if r.shard == shard]
        assert own == list(range(len(own)))
    assert {r.doc_id: r.shard for r in with_shard(docs).collect()} == {r.doc_id: r.shard for r in found}
    assert balanced_shards(docs.limit(0)).count() == 0


def test_mix_repeats_small_sources_within_the_limit(spark):
    rows = [(i, "w " * 10, "big" if i < 400 else "small" if i < 500 else None) for i in range(550)]
    docs = spark.createDataFrame(rows + [(900, None, "empty")], "doc_id long, text string, source string")
    mixed = mix_sources(docs, max_repeats=2.0).collect()
    count = {s: sum(r.source == s for r in mixed) for s in ("big", "small", None, "empty")}
    assert count["big"] == 400 and count["empty"] == 1 and count[None] in (99, 100) and 100 < count["small"] < 200
    assert len({(r.doc_id, r["pass"]) for r in mixed}) == len(mixed)
    assert {r.doc_id for r in mixed} == {r[0] for r in rows} | {900}
    half = mix_sources(docs, budget=2750).collect()
    assert math.isclose(len(half) * 10, 2750, rel_tol=0.05)
    assert mix_sources(docs.limit(0)).count() == 0


def test_wavelet_matrix_answers_like_the_sequence():
    ids = np.random.default_rng(2).integers(0, 40, STEP * 2 + 77)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (matrix.ids() == ids).all()
    for at in (0, 1, STEP - 1, STEP, len(ids) - 1):
        assert matrix.access(at) == ids[at] and matrix.rank(7, at) == (ids[:at] == 7).sum()
    places = np.flatnonzero(ids == 7)
    assert matrix.rank(7) == len(places) and matrix.select(7, 5) == places[5] and matrix.rank(1000) == 0
    assert len(WaveletMatrix.from_bytes(WaveletMatrix.build(ids[:0]).to_bytes()).ids()) == 0


def test_token_shards_hold_the_tokenizers_ids(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's  two   blanks \n\n then ünïcode 漢字 ", None, "", " lead", "tab\t x\r\n y<|endoftext|>z", "a\0 b", "word " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "shards")
    write_token_shards(docs, path, vocabulary)
    start, tokenizer = 0, Tokenizer.from_file(vocabulary)
    for row, text in zip(sorted(read_token_counts(spark, path).collect()), texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_encoded_once_give_the_ids_of_whole_texts():
    """The texts are random mixes of characters that meet at word boundaries."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = Encoder(os.path.join(folder, "byte_bpe_50k.json"))
    parts = [*" \t\n\r\x1c\x85\xa0\u3000'\"_-.,()abstmdé中²5٣\u0301\0😀", "'s", "'re", " '", "  ", "\n\n", "<|endoftext|>"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(parts, size=n)) for n in rng.integers(0, 15, size=3000)]
    texts += [f" a{letter}b" for letter in map(chr, range(0, sys.maxunicode, 37)) if letter.isalpha()]  # every script
    for text, ids in zip(texts, encoder.encode(texts)):
        plain = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, encoder.kind).tolist() == plain, repr(text)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 16))
    vectors = [*base, *(base[:10] * 3), *(base[:8] + rng.standard_normal((8, 16)) * 0.1), *([base[0]] * 4)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0, None]), (104, []), (105, [1.0, 2.0])]
    found = {r.vec_id: r for r in near_vector_groups(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(len(unit))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in odd)
    assert found[30].component_id == 0 and not found[30].kept


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href="/">Home</a></header>
      <nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="cookie-notice">We use cookies. Accept all of them?</div>
      <main><article><h1>A  title</h1><p>First &amp; <b>bold</b>\n text.<p>Second paragraph, a < b.
      <script>var x = "</p>";</script><div class='ad'>Buy this now, it is a very good thing to own, really.</div><p>Third.</p>
      <form><label>Your mail</label><input></form></article>
      <section id="comments"><p>I liked this article very much, thank you for writing it.</p></section></main>
      <aside><p>Read our other long and interesting stories about everything.</p></aside><footer>&copy; us</footer>"""
    assert main_text(page) == "A title\n\nFirst & bold text.\n\nSecond paragraph, a < b.\n\nThird."
    assert main_text(None) == main_text("") == main_text("<div></div>") == ""
    assert minimum_cut([-5, 1, -5], [(0, 1, 1), (1, 2, 1)]) == [True] * 3
    assert minimum_cut([-5, 3, -5], [(0, 1, 1), (1, 2, 1)]) == [True, False, True]


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar">{}</div>', '<div class="content-sidebar-wrap">{}</div>',
    '<div class="content-sidebar-wrap"><main class="content"><article>{}</article></main></div>',
    '<article class="post category-social">{}</article>', '<div class="post tag-advertising">{}</div>',
    '<div id="social"><div class="comments-open"><article class="advertising">{}</article></div></div>',
    '<form id="search"><main>{}</main></form>'])
def test_names_around_an_article_do_not_hide_it(page):
    text = "<h1>A title</h1><p>The first paragraph of the article.</p><p>The second one is here.</p>"
    rest = """<div class="sidebar"><article><p>Another story that you may like to read.</p></article></div>
      <section id="comments"><article><p>I liked this very much, thank you.</p></article></section>"""
    assert main_text(page.format(text) + rest) == (
        "A title\n\nThe first paragraph of the article.\n\nThe second one is here.")


def test_license_notices_are_located(spark):
    text = "Some é words.\nreleased under  the MIT License.\nMore. " + TEMPLATES["ISC"].replace("copies", "all copies")
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "A license to print money.")], "doc_id long, text string")
    found = sorted(license_matches(docs).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.license, r.coverage >= 0.9) for r in found] == [(1, "MIT notice", True), (1, "ISC", True)]
    assert all(text.encode()[r.start:r.end].decode() == r.matched for r in found)
    assert found[0].matched == "released under  the MIT License."


def test_long_licenses_are_found_in_comments_and_with_changes(spark):
    words = TEMPLATES["MIT"].split()
    lines = [" ".join(words[i:i + 10]) for i in range(0, len(words), 10)]
    half = len(words) // 2
    texts = ["/*\n" + "".join(f" * {line}\n" for line in lines) + " */\nint x;", "".join(f"# {line}\n" for line in lines),
             "".join(f"REM {line}\n" for line in lines), " ".join(words[:half] + ["new"] * 30 + words[half:]),
             " ".join(words[:half - 10] + words[half + 10:]), " ".join(words * 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_matches(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, "MIT") for i in (0, 1, 2, 3, 4, 5, 5, 5)]
    assert all(texts[r.doc_id][r.start:r.end] == r.matched for r in found)
    assert all(r.matched.startswith("Permission is") and r.matched.endswith("THE SOFTWARE.") for r in found)


def test_deciding_words_tell_licenses_apart(spark):
    gpl, cc = "This work is licensed under the GNU {}", "This work is licensed under a Creative Commons Attribution{} License."
    texts = {gpl.format("General Public License, version 2."): "GPL-2.0 notice",
             gpl.format("General Public License, version 3.0."): "GPL-3.0 notice",
             gpl.format("Lesser General Public License, version 2.1."): "LGPL-2.1 notice",
             gpl.format("General Public License."): "GPL notice", cc.format(" 4.0 International"): "CC-BY-4.0 notice",
             cc.format("-ShareAlike 4.0 International"): "CC-BY-SA-4.0 notice",
             cc.format("-NonCommercial-NoDerivs 3.0 Unported"): "CC-BY-NC-ND-3.0 notice",
             "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0 notice", "Released under the BSD License.": "BSD notice"}
    texts |= {TEMPLATES[name]: name for name in TEMPLATES if "notice" not in name}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in license_matches(docs).collect())
    assert found == list(enumerate(texts.values()))
