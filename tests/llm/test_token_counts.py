"""Token counts of prefixes against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from panelkit.llm.token_counts import PrefixCounter, count_tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")

#: Made up to meet every rule of the cut: endings, gaps, digits, marks, several scripts and an added token.
PARTS = ["a", "aa", "b", "ing", " the", " ", "  ", "\n", "\t", "\x1c", "\x85", "'", "'re", "'ll", "'s", "s", "r", "1", "22",
         "²", "é", "é", "日本", "😀", "_", "--", "==", "!", "<|endoftext|>", "<|endo", "text|>"]


@pytest.fixture(scope="module")
def tools():
    from tokenizers import Tokenizer
    return PrefixCounter(VOCABULARY), Tokenizer.from_file(VOCABULARY)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(PARTS), max_size=14).map("".join),
                 st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=12)))
def test_every_prefix_counts_as_the_library_encodes_it(tools, text):
    counter, library = tools
    prefixes = [text[:i] for i in range(len(text) + 1)]
    assert counter.counts(text).tolist() == [
        len(x.ids) for x in library.encode_batch(prefixes, add_special_tokens=False)]


def test_long_texts_are_cut_between_words(tools):
    counter, library = tools
    text = "some words, and  12 more of them\n" * 70_000 + "x" * 3000
    counts = counter.counts(text)
    assert len(counts) == len(text) + 1
    assert counts[-1] == len(library.encode(text, add_special_tokens=False).ids)


def test_documents(spark, tools):
    library = tools[1]
    texts = [None, "", "   ", "one two three four", "one two three four", "it's <|endoftext|> here"]
    docs = spark.createDataFrame([Row(doc_id=i, text=t, n_tokens="clash") for i, t in enumerate(texts)])
    rows = {r.doc_id: r for r in count_tokens(docs, VOCABULARY, limit=3, prefixes=True).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, row = text or "", rows[i]
        size = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), size, size > 3)
        fits = np.array(row.prefix_tokens) <= 3
        assert row.fitting_chars == max(np.flatnonzero(fits)) and row.prefix_tokens[-1] == size


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, VOCABULARY).collect() == []
