"""Main text of web pages by minimum-cut labelling of their text blocks.

Each block of text costs something to call content and something to call
boilerplate, judged by its markup, links and wording. Neighbouring blocks and
blocks of one parent element cost something to label differently. A minimum cut
gives the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+)/?>|</?[a-zA-Z][^<>]*+>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ATTRIBUTES = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
#: Lines about rights, and headings of lists whose links are part of the text.
_RIGHTS = re.compile(r"\W*(?:©|copyright\b|\(c\)\s*\d{4})|.*(?:all rights reserved|alle rechte vorbehalten|tous droits réservés"
                     r"|todos los derechos reservados)", re.I | re.S)
_SOURCES = re.compile(r"\W*(?:references|sources|bibliography|further reading|works cited|literature|quellen|literatur|"
                      r"einzelnachweise|références|sources et références|bibliographie|referencias|fuentes|bibliografía)\W*", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements that stay inside the text around them.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr input".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Cost, in the units below, that an element adds against its text being content (less than 0: for it).
_ELEMENTS = {"nav": 8, "footer": 8, "aside": 8, "form": 8, "menu": 8, "dialog": 8, "head": 8, "header": 3,
             "fieldset": 8, "article": -4, "main": -4, "h1": -2}
#: The same for words in class, id, role and itemprop names.
_LABELS = {word: 8 for word in (
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer comment comments comentarios kommentare disqus reply replies cookie "
    "cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social related recommended pagination pager toolbar widget copyright disclaimer complementary "
    "contentinfo search masthead skip").split()} | {
    "article": -4, "articlebody": -4, "content": -2, "main": -3, "post": -2, "entry": -2, "story": -3, "body": -1}
#: Elements whose articles are teasers for other pages.
_APART = frozenset("nav footer aside menu dialog head".split())
_COMMENTS = frozenset("comment comments comentarios kommentare disqus reply replies".split())
#: Names that also head chapters of an article, where they hold prose instead of links.
_DOUBTFUL = frozenset("related social search recommended promotion alert banner reply replies notice notices share sharing "
                      "subscription menu skip".split())
#: Words of a name after which it says what the element has, and others that make it a state, a topic or a frame.
_HAVING, _STATES = frozenset("has have with without no".split()), frozenset("enabled disabled open closed".split())
_TOPICS, _FRAMES = frozenset("category cat tag topic format".split()), frozenset("wrap wrapper container layout".split())
_ADJACENT, _SAME_PARENT, _HEADER_IN_ARTICLE = 0.8, 0.8, -1
#: Characters without links that make a doubtful name's element prose.
_PROSE = 140


def _hidden(attributes: str) -> bool:
    """Whether an element's own attributes keep it from being shown."""
    for name, value in _ATTRIBUTES.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" and value != "false" or name == "aria-hidden" and value == "true" or name == "style" and _NOT_SHOWN.search(value):
            return True
    return False


class _Block:
    __slots__ = ("text", "linked", "against", "element", "parent", "heading", "source")

    def __init__(self, text: str, linked: int, element: int, parent: int, heading: bool = False):
        self.text, self.linked, self.against, self.element, self.parent = text, linked, 0.0, element, parent
        self.heading, self.source = heading, False


class _Element:
    __slots__ = ("tag", "parent", "hidden", "label", "weak", "comments", "doubtful", "apart", "main", "size", "linked", "titled")

    def __init__(self, tag: str, parent: int, attributes: str, above: _Element | None):
        self.tag, self.parent = tag, parent
        named = attributes if tag not in ("html", "body") else ""
        self.hidden = bool(named) and _hidden(named)
        self.label, self.weak, comments, self.doubtful = _labels(named) if named else (0, 0, False, False)
        self.comments = comments or above is not None and above.comments
        self.apart = self.hidden or tag in _APART or above is not None and above.apart
        self.main = tag == "main" or above is not None and above.main
        self.size, self.linked, self.titled = 0, 0, tag == "h1"


@lru_cache(maxsize=4096)
def _labels(attributes: str) -> tuple[float, float, bool, bool]:
    """What an element's names add to its cost, what they add as weak evidence, and whether they mean comments or are doubtful."""
    good, bad, sure, comments, doubtful = 0.0, 0.0, False, False, True
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = [w.lower() for w in _WORD.findall(name)]
            words = words[:next((i for i, w in enumerate(words) if w in _HAVING), len(words))]
            costs = [_LABELS[w] for w in words if w in _LABELS]
            if not costs or max(costs) > 0 and words[-1] in _STATES:
                continue
            if max(costs) < 0 or costs[0] < 0 and "sidebar" in words and words[-1] in _FRAMES:
                good = min(good, *costs)
                continue
            bad = max(bad, *costs)
            doubtful = doubtful and all(w in _DOUBTFUL for w in words if _LABELS.get(w, 0) > 0)
            # Beside a name for content, these tell its topic or the page's layout.
            sure = sure or not (words[0] in _TOPICS or "sidebar" in words and len(words) > 1)
            comments = comments or words[0] in _COMMENTS or words[-1] in _COMMENTS
    weak = good + (bad > 0)
    return bad if bad and (sure or not good) else weak, weak, comments, bad > 0 and doubtful


def _levels(elements: list[_Element], articles: set[int], around: set[int]) -> list[float]:
    """What each element adds, with all around it, to the cost of calling its text content.

    Names are weak evidence on ``articles`` and on the elements ``around`` them, and what
    surrounds an article does not count against it.
    """
    levels = [0.0]
    for i, element in enumerate(elements[1:], 1):
        above = levels[element.parent]
        if i in articles:
            above = min(above, 0)
        own = _HEADER_IN_ARTICLE if element.tag == "header" and above < 0 else _ELEMENTS.get(element.tag, 0)
        if element.tag == "form" and element.size * 2 > elements[0].size:
            own = 0  # around the whole page
        prose = element.doubtful and above < 0 and element.size - element.linked > max(_PROSE, element.size / 2)
        own += 8 * element.hidden + (element.weak if i in articles or i in around or prose else element.label)
        # What sets boilerplate apart holds for everything inside, however good its surroundings.
        levels.append(max(above, 0) + own if own > 1 else above if above > 3 else above + own)
    return levels


def _judge(elements: list[_Element], blocks: list[_Block]) -> None:
    """Set what speaks against each block, by the elements it stands in."""
    for block in blocks:
        elements[block.element].size += len(block.text)
        elements[block.element].linked += block.linked
    for element in reversed(elements[1:]):
        elements[element.parent].size += element.size
        elements[element.parent].linked += element.linked
        elements[element.parent].titled |= element.titled
    levels = _levels(elements, set(), set())
    # Comments may be articles too, but have no main heading.
    own = [i for i, e in enumerate(elements) if e.tag in ("article", "main") and not e.apart and (e.titled or not e.comments)]
    articles = {i for i in own if elements[i].tag == "main"}
    inside = [i for i in own if elements[i].tag == "article" and (elements[i].main or not articles)]
    if inside:
        articles.add(max(inside, key=lambda i: elements[i].size))
    if any(levels[i] > -4 for i in articles):
        # An article in doubtful surroundings is the page's own unless more text stands elsewhere without doubt.
        plain = sum(len(b.text) - b.linked for b in blocks if levels[b.element] <= 0)
        articles = {i for i in articles if levels[i] <= 0 or elements[i].size > plain}
        around = set()
        for i in articles:
            while i := elements[i].parent:
                around.add(i)
        levels = _levels(elements, articles, around)
    listed = False
    for block in blocks:
        block.against = levels[block.element]
        if block.heading:
            listed = bool(_SOURCES.fullmatch(block.text))
        block.source = listed and block.against < 0


def text_blocks(page: str) -> list[_Block]:
    """The page's blocks of text in order, without scripts, styles and comments."""
    elements = [_Element("", 0, "", None)]
    stack: list[tuple[str, int]] = [("", 0)]
    blocks: list[_Block] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            heading = stack[-1][0] in ("h1", "h2", "h3", "h4", "h5", "h6")
            blocks.append(_Block(text, linked, stack[-1][1], stack[-2][1] if len(stack) > 1 else 0, heading))
        parts.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at:found.start()])
            linked += (found.start() - at) * in_link
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not found[2]
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in _EMPTY:
            if stack[-1][0] == tag and tag in ("p", "li", "dt", "dd", "td", "th", "tr", "option"):
                stack.pop()  # these end where the next one begins
            elif stack[-1][0] == "p":
                stack.pop()
            above = stack[-1][1]
            stack.append((tag, len(elements)))
            elements.append(_Element(tag, above, found[4] or "", elements[above]))
    if at < len(page):
        parts.append(page[at:])
    close()
    _judge(elements, blocks)
    return blocks


def _costs(block: _Block) -> float:
    """Cost of calling the block content minus that of calling it boilerplate."""
    n = len(block.text)
    score = block.against + (0 if block.source else 6 * min(block.linked / n, 1)) - 0.5
    if block.against > -3 and n < 300 and _RIGHTS.match(block.text):  # an article may speak of rights
        score += 8
    if n > 80:
        score -= 1
    if block.text[-1] in ".!?:;…。\"'":
        score -= 1
    return score


def minimum_cut(leaning: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes fall on the source side of a minimum cut.

    A node leaning by less than 0 is tied to the source by that much, one above 0 to the
    sink; ``edges`` cost their weight when cut, in either direction. Each round finds how far
    every node is from the source and then sends all flow that only moves away from it.
    """
    supply, demand = [max(-x, 0.0) for x in leaning], [max(x, 0.0) for x in leaning]
    room: list[dict[int, float]] = [{} for _ in leaning]
    for i, j, weight in edges:
        room[i][j] = room[i].get(j, 0) + weight
        room[j][i] = room[j].get(i, 0) + weight
    near = [list(r) for r in room]
    while True:
        reached = [i for i, x in enumerate(supply) if x > 1e-9]
        distance = dict.fromkeys(reached, 0)
        for i in reached:  # grows while it is read
            for j, free in room[i].items():
                if free > 1e-9 and j not in distance:
                    distance[j] = distance[i] + 1
                    reached.append(j)
        if not any(demand[i] > 1e-9 for i in reached):
            return [i in distance for i in range(len(leaning))]
        tried = [0] * len(leaning)
        for start in [i for i in reached if not distance[i]]:
            path = [start]
            while path and supply[start] > 1e-9:
                i = path[-1]
                if demand[i] > 1e-9:
                    flow = min(demand[i], supply[start], *(room[a][b] for a, b in zip(path, path[1:])))
                    demand[i] -= flow
                    supply[start] -= flow
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    full = next((k for k, (a, b) in enumerate(zip(path, path[1:])) if room[a][b] <= 1e-9), len(path) - 1)
                    del path[full + 1:]
                    continue
                while tried[i] < len(near[i]):
                    j = near[i][tried[i]]
                    if room[i][j] > 1e-9 and distance.get(j) == distance[i] + 1:
                        path.append(j)
                        break
                    tried[i] += 1
                else:
                    path.pop()
                    if path:
                        tried[path[-1]] += 1


def main_text(page: str | None) -> str:
    """The page's main text: its content blocks in order, with an empty line between them."""
    blocks = text_blocks(page or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, _ADJACENT))
        if block.parent in last:
            edges.append((last[block.parent], i, _SAME_PARENT))
        last[block.parent] = i
    content = minimum_cut([_costs(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Rows ``(page_id, url, text, n_chars)``, one for each page.

    ``text`` holds the article's blocks joined by two line ends, white space within a block
    reduced to single spaces and character references decoded. It is empty for a null or
    empty ``html`` and for pages without content. Repeated rows are kept; other columns
    are ignored.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long")
