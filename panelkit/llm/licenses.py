"""License notices in documents: fingerprints find candidates, alignment measures them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.llm.word_hashes import mix, row_blocks, text_bytes, word_hashes

#: Words in a fingerprint, and fingerprints among which the smallest is kept.
RUN, WINDOW = 3, 2
#: What a word in common is worth in an alignment, when each word that only the text has costs 1.
GAIN = 3

_MARK = np.ones(256, dtype=bool)
_MARK[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[[*b"0123456789"]] = True
#: What may follow a match's last word and still belong to it.
_CLOSING = re.compile(rb"""(?:\.0(?!\d))?[.,;:!?)\]"'/>]*""")

#: Notices by license, as projects print them. What follows a colon in a name tells wordings apart and is not reported.
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        "GNU General Public License for more details."),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
        '"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
        "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
        "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
        "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
        "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
        "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF "
        "THE POSSIBILITY OF SUCH DAMAGE."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
}


def _siblings() -> dict[str, str]:
    """Notices that differ from those above in a few deciding words."""
    found = {f"{name} notice": f"Released under the {name} License." for name in ("BSD", "ISC", "Apache")}
    found |= {f"BSD-{n}-Clause notice": f"Released under the BSD {n}-Clause License." for n in (2, 3)}
    found["Apache notice: licensed"] = "Licensed under the Apache License."
    found["BSD-3-Clause"] = TEMPLATES["BSD-2-Clause"].replace(
        "THIS SOFTWARE IS PROVIDED", "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission. "
        "THIS SOFTWARE IS PROVIDED")
    start, end = (TEMPLATES["MIT"].index(x) for x in (", subject to", " THE SOFTWARE IS"))
    found["MIT-0"] = TEMPLATES["MIT"][:start] + "." + TEMPLATES["MIT"][end:]
    header = TEMPLATES["GPL-3.0-or-later"]
    later = header[header.index(", either version"):header.index(" This program is distributed")]
    for short, kind, versions in (("GPL", "", "123"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3"),
                                  ("LGPL", "Library ", "2")):
        public = f"GNU {kind}General Public License"
        found[f"{short} notice: {kind}"] = f"This work is licensed under the {public}."
        for version in versions:
            name = f"{short}-{version}" + ".0" * ("." not in version)
            found[f"{name} notice"] = f"This work is licensed under the {public}, version {version}."
            own = header.replace("GNU General Public License", public)
            found[f"{name}-or-later"] = own.replace("version 3", f"version {version}")
            found[f"{name}-only"] = own.replace(later, ".").replace(f"{public} as", f"{public} version {version} as")
    for kind, words in {"BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial",
                        "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}.items():
        work = f"This work is licensed under a Creative Commons Attribution{words}"
        found[f"CC-{kind} notice"] = f"{work} License."
        for version, scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            found[f"CC-{kind}-{version} notice: in full"] = f"{work} {version} {scope} License."
            found[f"CC-{kind}-{version} notice: in short"] = f"Licensed under CC {kind} {version}."
    return {name: text for name, text in found.items() if text not in TEMPLATES.values()}


TEMPLATES |= _siblings()

_GNU_END, _GNU_ADVICE = "END OF TERMS AND CONDITIONS", "That's all there is to it!"
#: How whole license texts begin, and how they may end: with their terms or with the advice after them.
WHOLE_TEXTS = {
    "GPL-1.0": ("GNU GENERAL PUBLIC LICENSE Version 1, February 1989", _GNU_END, _GNU_ADVICE),
    "GPL-2.0": ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", _GNU_END,
                "use the GNU Lesser General Public License instead of this License.",
                "use the GNU Library General Public License instead of this License."),
    "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GNU_END,
                "use the GNU Lesser General Public License instead of this License. But first, please read why-not-lgpl.html"),
    "LGPL-2.0": ("GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991", _GNU_END, _GNU_ADVICE),
    "LGPL-2.1": ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", _GNU_END, _GNU_ADVICE),
    "LGPL-3.0": ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
                 "permanent authorization for you to choose that version for the Library."),
    "AGPL-3.0": ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", _GNU_END,
                 "For more information on this, and how to apply and follow the GNU AGPL, see"),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2, November 2002", "to permit their use in free software."),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3, 3 November 2008", "to permit their use in free software."),
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", _GNU_END,
                   "See the License for the specific language governing permissions and limitations under the License."),
    "MPL-1.1": ("MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions.",
                "You should use the text of this Exhibit A rather than the text found in the Original Code Source Code "
                "for Your Modifications."),
    "MPL-2.0": ("Mozilla Public License Version 2.0 1. Definitions",
                'Exhibit B - "Incompatible With Secondary Licenses" Notice This Source Code Form is "Incompatible With '
                'Secondary Licenses", as defined by the Mozilla Public License, v. 2.0.'),
    "Artistic-1.0": ('The "Artistic License" Preamble The intent of this document is to state the conditions',
                     "THE IMPLIED WARRANTIES OF MERCHANTIBILITY AND FITNESS FOR A PARTICULAR PURPOSE. The End"),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal",
                "has no duty or obligation with respect to this CC0 or use of the Work."),
}

#: Names that a match must share with its template, and terms that it must share and may not add.
_NAMES = frozenset("mit bsd isc apache mozilla gnu creative cc".split())
_TERMS = frozenset("lesser affero noncommercial sharealike noderivatives noderivs nc sa nd".split())


def _spellings(word: str) -> list[str]:
    """A deciding word as texts write it."""
    return [word, "v" + word] if word[0].isdigit() else [word, "noderivs"] if word == "noderivatives" else [word]


def _runs(words: np.ndarray) -> np.ndarray:
    """Hash of the run of words that starts at each word, as far as whole runs go."""
    n = max(len(words) - RUN + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(RUN):
        total = mix(total + words[j:j + n])
    return total


def _unmarked(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts with blanks for punctuation and comment marks, but for points within numbers; 2.0 becomes 2."""
    mark = _MARK[raw]
    points = np.flatnonzero(raw[1:-1] == ord(".")) + 1
    points = points[_DIGIT[raw[points - 1]] & _DIGIT[raw[points + 1]]]
    points = points[~np.isin(points, np.append(offsets, offsets - 1))]
    after = np.minimum(points + 2, len(raw) - 1)
    more = _DIGIT[raw[after]] & (after == points + 2) & ~np.isin(after, offsets)
    whole = (raw[points + 1] == ord("0")) & ~more
    mark[points[~whole]] = False
    mark[points[whole] + 1] = True
    return np.where(mark, np.uint8(32), raw)


def _words(text: str) -> np.ndarray:
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    offsets = np.array([0, len(raw)])
    return word_hashes(_unmarked(raw, offsets), offsets)[0]


class Templates:
    """Word hashes of each template, what decides for it, and an inverted index of their winnowed fingerprints.

    The beginnings and ends of ``whole`` texts are templates too. ``ends`` names, for each beginning, the ends that may follow it.
    """

    def __init__(self, texts: Mapping[str, str], whole: Mapping[str, Sequence[str]] | None = None):
        whole = whole or {}
        ends = list(dict.fromkeys(end for _, *own in whole.values() for end in own))
        names, wordings = [*texts, *whole, *ends], [*texts.values(), *(begin for begin, *_ in whole.values()), *ends]
        self.names = [name.split(":")[0] for name in names[:len(texts)]] + names[len(texts):]
        self.ends = {len(texts) + i: {len(texts) + len(whole) + ends.index(end) for end in own}
                     for i, (_, *own) in enumerate(whole.values())}
        self.notices = len(texts)
        self.words = [_words(text) for text in wordings]
        self.deciding, self.barred = [], []
        for text in wordings:
            own = {w for w in re.findall(r"\d+(?:\.\d+)*|[a-z]+\d*", text.lower())}
            self.deciding.append([_words(" ".join(_spellings(w))) for w in sorted(own)
                                  if w in _NAMES or w in _TERMS or w[0].isdigit()])
            known = {x for w in own for x in _spellings(w)}
            self.barred.append(_words(" ".join(sorted(_TERMS - known))))
        self.index: dict[int, list[tuple[int, int]]] = {}
        for t, words in enumerate(self.words):
            runs = _runs(words)
            kept = {a + int(runs[a:a + WINDOW].argmin()) for a in range(max(len(runs) - WINDOW + 1, min(len(runs), 1)))}
            for at in sorted(kept):
                self.index.setdefault(int(runs[at]), []).append((t, at))
        self.prints = np.array(sorted(self.index), dtype=np.uint64)

    def decided(self, t: int, words: np.ndarray) -> bool:
        """Whether the words hold the template's license name, version and terms."""
        return all((words[:, None] == spellings).any() for spellings in self.deciding[t])

    def barring(self, t: int, words: np.ndarray) -> bool:
        """Whether the words hold terms that only other licenses have."""
        return bool(np.isin(words, self.barred[t]).any())


def align(template: np.ndarray, words: np.ndarray) -> list[tuple[int, int, int]]:
    """The template's places in a text as ``(matched, first, last)`` words, the best for each first word.

    Words of the template may be missing anywhere. Words may be inserted anywhere too, as
    long as those in common beyond them are worth it.
    """
    column = np.arange(len(words) + 1)
    # Score, first word and words in common of the best alignment that ends before each word.
    score, first, matched = np.zeros_like(column), column, np.zeros_like(column)
    for word in template:
        hits = np.flatnonzero(words == word)
        if not len(hits):
            continue
        own, begin, n = score.copy(), first.copy(), matched.copy()
        better = hits[score[hits] + GAIN > score[hits + 1]]
        own[better + 1] = score[better] + GAIN
        begin[better + 1] = first[better]
        n[better + 1] = matched[better] + 1
        # Carried on over inserted words, each alignment loses 1 a word.
        level = own + column
        best = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == best, column, 0))
        score = best - column
        gone = score <= 0
        score[gone] = 0
        first, matched = np.where(gone, column, begin[source]), np.where(gone, 0, n[source])
    ends = np.flatnonzero(matched)
    ends = ends[np.lexsort((ends, -score[ends], first[ends]))]
    ends = ends[np.append(True, first[ends][1:] != first[ends][:-1])] if len(ends) else ends
    return [(int(matched[e]), int(first[e]), int(e) - 1) for e in ends]


def license_matches(docs: DataFrame, texts: Mapping[str, str] = TEMPLATES, coverage: float = 0.8,
                    whole: Mapping[str, Sequence[str]] = WHOLE_TEXTS) -> DataFrame:
    """License texts and notices found in documents, one row for each place.

    Returns ``doc_id, license, coverage, start, end, matched``: the share of the template's
    words found in order, the byte span in the UTF-8 text and its wording. Case, white
    space, punctuation and comment marks do not matter. A license's name, version and terms
    must be there whatever the coverage. Where matches overlap, the one with most words
    stays, and of equal ones that of the shorter template. A license text that is too long for a
    template is found by its beginning and end, which are what its coverage counts; it counts as one match, whatever notices it quotes. Null and
    empty texts have no matches; other columns are ignored.

    Every text is searched whole. Winnowed runs of three words name the places; a template
    that shares four words in a row with the text is always a candidate there.
    """
    templates = Templates(texts, whole)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = np.zeros(1 << 16, dtype=bool)
        small[templates.prints >> np.uint64(48)] = True
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = []
            for low, high in row_blocks(offsets):
                own = offsets[low:high + 1]
                raw = data[own[0]:own[-1]]
                plain = _unmarked(raw, own - own[0])
                words, first, row = word_hashes(plain, own - own[0])
                runs = _runs(words)
                likely = np.flatnonzero(small[runs >> np.uint64(48)])
                likely = likely[np.isin(runs[likely], templates.prints)]
                likely = likely[row[likely] == row[likely + RUN - 1]]
                bounds = np.searchsorted(row, np.arange(high - low + 1))
                for r in np.unique(row[likely]):
                    a, b = bounds[r], bounds[r + 1]
                    text = slice(own[r] - own[0], own[r + 1] - own[0])
                    rows += [(low + int(r), *match) for match in _matches(
                        templates, words[a:b], likely[(likely >= a) & (likely < b)] - a, runs[a:b], coverage,
                        first[a:b] - text.start, raw[text], plain[text])]
            at, names, shares, starts, ends, spans = zip(*rows) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()),
                 pa.array(shares, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                 pa.array(spans, pa.string())], ["doc_id", "license", "coverage", "start", "end", "matched"])

    return docs.select("doc_id", "text").mapInArrow(
        found, "doc_id long, license string, coverage double, start long, end long, matched string")


def _regions(hits: list[tuple[int, int]], size: int, end: int) -> Iterator[tuple[int, int]]:
    """Stretches of text that hold whole alignments of a template through its hits ``(word, word of the template)``."""
    low = high = 0
    for p, at in hits:
        # So many words may be inserted before those that remain no longer make up for them.
        begin, until = max(p - (GAIN + 1) * at, 0), min(p + (GAIN + 1) * (size - at), end)
        if begin > high:
            if high:
                yield low, high
            low, high = begin, until
        elif not high:
            low, high = begin, until
        else:
            low, high = min(low, begin), max(high, until)
    if high:
        yield low, high


def _apart(matches: list[tuple], templates: Templates) -> list[tuple]:
    """The matches that stay where some overlap, in the order of the text."""
    kept: list[tuple[int, tuple]] = []
    for match in sorted(matches, key=lambda m: (-m[0], len(templates.words[m[3]]), m[2] - m[1], m[1], m[3])):
        at = bisect_left(kept, match[1], key=lambda k: k[0])
        if (at == 0 or kept[at - 1][1][2] < match[1]) and (at == len(kept) or kept[at][0] > match[2]):
            kept.insert(at, (match[1], match))
    return [match for _, match in kept]


def _whole_texts(templates: Templates, matches: list[tuple]) -> list[tuple]:
    """License texts from their beginning to the last of their ends before another license begins.

    Returns their length in words, first and last word, template of the beginning and share of beginning and end found.
    """
    begins = _apart([m for m in matches if m[3] in templates.ends], templates)
    ends = sorted((m for m in matches if m[3] >= templates.notices + len(templates.ends)), key=lambda m: m[1])
    found = []
    for i, (n, a, b, t) in enumerate(begins):
        limit = begins[i + 1][1] if i + 1 < len(begins) else float("inf")
        own = [m for m in ends[bisect_left(ends, b, key=lambda m: m[1]):] if m[1] < limit and m[3] in templates.ends[t]]
        if own:
            last = max(own, key=lambda m: (m[2], m[0]))
            share = (n + last[0]) / (len(templates.words[t]) + len(templates.words[last[3]]))
            found.append((last[2] - a + 1, a, last[2], t, share))
    return found


def _matches(templates: Templates, words: np.ndarray, places: np.ndarray, runs: np.ndarray, coverage: float,
             first: np.ndarray, raw: np.ndarray, plain: np.ndarray) -> list[tuple]:
    """The matches in one text, from the words where known runs start."""
    hits: dict[int, list[tuple[int, int]]] = {}
    for p in places.tolist():
        for t, at in templates.index[int(runs[p])]:
            hits.setdefault(t, []).append((p, at))
    matches = []
    for t, found in hits.items():
        template = templates.words[t]
        for low, high in _regions(found, len(template), len(words)):
            near = words[low:high]
            if templates.decided(t, near) and np.isin(template, near).sum() >= coverage * len(template):
                matches += [(n, low + a, low + b, t) for n, a, b in align(template, near)
                            if n >= coverage * len(template) and templates.decided(t, near[a:b + 1])
                            and not templates.barring(t, near[a:b + 1])]
    whole = _whole_texts(templates, matches)
    notices = [m for m in matches if m[3] < templates.notices]
    shares = {(a, t): share for _, a, _, t, share in whole}
    kept = _apart([*(m[:4] for m in whole), *notices], templates)
    out = []
    for n, a, b, t in kept:
        last = int(first[b])
        end = int(first[b + 1]) if b + 1 < len(first) else len(raw)
        gap = np.flatnonzero(plain[last:end] == 32)
        end = last + int(gap[0]) if len(gap) else end
        end = _CLOSING.match(raw[end:end + 8].tobytes()).end() + end
        span = raw[first[a]:end].tobytes()
        out.append((templates.names[t], shares.get((a, t), n / len(templates.words[t])), int(first[a]), int(first[a]) + len(span),
                    span.decode("utf-8")))
    return out
