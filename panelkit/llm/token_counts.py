"""Exact token counts of every prefix of a text, for truncation and budgets.

A byte-level vocabulary splits a string in exactly one way, and the last token of a
prefix follows from shorter prefixes: it is the only token that ends there and can stand
after the last token of the prefix before it. One pass over a word therefore gives the
count at each of its characters, and a running sum over the words gives it for the text.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from panelkit.llm.token_files import WHITE_SPACE, WORDS, byte_letters

#: Characters of distinct words, a hundred for each word at least, that a worker remembers before it starts anew.
REMEMBERED = 130_000_000
#: Characters of a text cut into words at once.
BLOCK = 1 << 20
#: Pairs of tokens whose fit a worker remembers.
PAIRS = 2_000_000

_LETTERS_OR_DIGITS = regex.compile(r" ?\p{L}+| ?\p{N}+| ?[^\p{L}\p{N}]+")
_ENDINGS = {"'s", "'t", "'m", "'d", "'re", "'ve", "'ll"}
_GAPS = re.compile(rf"[{WHITE_SPACE}]{{2,}}(?=[^{WHITE_SPACE}])")
_BETWEEN_WORDS = re.compile(rf"(?<=[^{WHITE_SPACE}]) (?=[^{WHITE_SPACE}])")


class _Known(dict):
    """What ``steps`` returns for each word asked for, computed once."""

    def __init__(self, steps: Callable[[str], bytes]):
        self.steps, self.chars = steps, 0

    def __missing__(self, word: str) -> bytes:
        self.chars += max(len(word), 100)
        self[word] = found = self.steps(word)
        return found


class PrefixCounter:
    """Token counts of all prefixes of texts under one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], cut.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None) or cut["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        ids: dict[str, int] = model["vocab"]
        #: Finds every token that ends at each place of a piece.
        self.endings = ahocorasick.Automaton()
        for token, number in ids.items():
            self.endings.add_word(token, (len(token) - 1, number))
        self.endings.make_automaton()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {(ids[a], ids[b]): i for i, (a, b) in enumerate(pairs)}
        #: For each merged token, its two parts and when they merge.
        self.parts = {ids[a + b]: (ids[a], ids[b], i) for i, (a, b) in enumerate(pairs)}
        self.letters = byte_letters()
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.split = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.known = _Known(self._steps)
        self.fits: dict[int, bool] = {}

    def _side(self, token: int, part: int) -> list[tuple[int, float]]:
        """The pieces that stand at one end of a token while it is merged, and when each disappears."""
        found, until = [(token, float("inf"))], self.parts.get(token)
        while until:
            found.append((until[part], until[2]))
            until = self.parts.get(until[part])
        return found

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded."""
        first = self._side(right, 0)
        for a, a_until in self._side(left, 1):
            for b, b_until in first:
                at = self.rank.get((a, b))
                # Of equal merges the leftmost comes first.
                if at is not None and at < a_until and at <= b_until:
                    return False
        return True

    def _piece(self, piece: str) -> list[int]:
        """Token counts after each character of a piece that no token crosses."""
        raw = piece.encode("utf-8", "replace")
        text = "".join(map(self.letters.__getitem__, raw))
        last, count = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        fits = self.fits
        for end, (before, token) in self.endings.iter(text):
            if count[end + 1]:
                continue
            start = end - before
            if start:
                pair = last[start] << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._fit(last[start], token)
                if not fit:
                    continue
            last[end + 1], count[end + 1] = token, count[start] + 1
        if len(fits) > PAIRS:
            fits.clear()
        if len(raw) == len(piece):
            return count[1:]
        return [count[i + 1] for i in range(len(raw)) if i + 1 == len(raw) or raw[i + 1] & 0xC0 != 0x80]

    def _steps(self, word: str) -> bytes:
        """How the count changes with each character of a word, as 32-bit integers."""
        if word in _ENDINGS:
            counts = self._piece(word)
            if len(word) == 3:
                counts[1] = 2  # cut short, the apostrophe and the letter are two pieces
        elif word.isalpha():
            counts = self._piece(word)
        else:
            counts = []
            for piece in _LETTERS_OR_DIGITS.findall(word):
                before = counts[-1] if counts else 0
                counts += [before + n for n in self._piece(piece)]
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        """Counts at ``0 .. len(text)`` for a text without added tokens."""
        parts, at = [np.zeros(1, np.int32)], 0
        while at < len(text):
            cut = _BETWEEN_WORDS.search(text, at + BLOCK) if len(text) - at > BLOCK else None
            words = WORDS.findall(text, at, cut.start() if cut else len(text))
            at = cut.start() if cut else len(text)
            parts.append(np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32))
            if self.known.chars > REMEMBERED:
                self.known = _Known(self._steps)
        counts = np.cumsum(np.concatenate(parts), dtype=np.int64)
        for gap in _GAPS.finditer(text):  # a gap that ends the prefix is one piece, its last blank included
            counts[gap.end()] = counts[gap.start()] + self._piece(gap.group())[-1]
        return counts

    def counts(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:i]`` for every ``i`` from 0 to the text's length."""
        found, at, base = [np.zeros(1, np.int64)], 0, 0
        for token in self.split.finditer(text):
            # Until it is complete, an added token is ordinary text.
            counts = base + self._plain(text[at:token.end()])[1:]
            base = int(counts[token.start() - at - 1] if token.start() > at else base) + 1
            counts[-1] = base
            found.append(counts)
            at = token.end()
        found.append(base + self._plain(text[at:])[1:])
        return np.concatenate(found)


_counters: dict[str, PrefixCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, prefixes: bool = False) -> DataFrame:
    """Token counts of whole texts, and how much of each fits a limit.

    Reads ``doc_id`` and ``text``; a null text counts as empty. ``tokenizer`` is a byte-level
    vocabulary file that every executor can read; no begin, end or other tokens are added.
    Returns ``doc_id, n_bytes, n_tokens, over_limit, fitting_chars``: the last is the length in
    code points of the longest prefix of at most ``limit`` tokens. With ``prefixes`` an
    array ``prefix_tokens`` holds the count at every prefix, from the empty one on.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(tokenizer) or _counters.setdefault(tokenizer, PrefixCounter(tokenizer))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sizes, totals, fitting, arrays = [], [], [], []
                for text in rows.column(1):
                    text = text.as_py() or ""
                    counts = counter.counts(text)
                    sizes.append(len(text.encode()))
                    totals.append(int(counts[-1]))
                    fitting.append(len(text) if counts[-1] <= limit else int(np.flatnonzero(counts <= limit)[-1]))
                    if prefixes:
                        arrays.append(counts)
                columns = [rows.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()),
                           pa.array([n > limit for n in totals], pa.bool_()), pa.array(fitting, pa.int64())]
                names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"]
                if prefixes:
                    columns.append(pa.array(arrays, pa.list_(pa.int64())))
                    names.append("prefix_tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    return docs.select("doc_id", "text").mapInArrow(counted, schema + (", prefix_tokens array<long>" if prefixes else ""))
