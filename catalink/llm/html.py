"""Main text of web pages by tag-path ratios.

Text on a page is grouped by its path of block elements from the root. Articles have paths whose
text nodes are long and hold punctuation; menus, lists of links and notices don't. Per path the
mean length of text outside links and the mean number of punctuation marks are computed, smoothed
over the page and multiplied; paths above a share of the page's mean are content. The element that
holds most of the content is the article, and its content is returned without the parts whose element
or class name marks them as something else; a single telling word within an id, or one that topics have
too, counts only where the paths agree. Short text beside content, such as lists and captions,
belongs to an article element too; links to other pages and what stands only among them does not.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
             " math mrow mi mn mo mtext msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle mpadded semantics".split())
RAW = set("script style noscript template title textarea iframe svg annotation object select noframes".split())
#: Of these, elements whose missing end tag doesn't turn the rest of the page into their text.
UNCLOSED = set("noscript template svg annotation object select noframes".split())
NEVER = RAW | set("head nav aside footer menu dialog button video audio canvas map".split())
CONTAINERS = set("html body div section article main td center form table tbody tr blockquote".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("html body div section article main td th ul ol dl table nav aside footer header form blockquote".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*+)>|</?[a-zA-Z][^>]*(?:>|\Z)""", re.S
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_OTHER_PARTS = (
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|header|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|recommended|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|alert|complementary|contentinfo"
)
_BOILERPLATE = re.compile(rf"(?:^|[\s_-])(?:{_OTHER_PARTS})(?:$|[\s_-])", re.I)
#: Words that also begin names made from a topic, such as share-prices; the paths must confirm them.
_TOPICS = r"ads?|alert|banner|footer|header|menu|nav|notices?|recommended|related|replies|respond|share|sharing|social|subscribe|toolbar|widget"
_CERTAIN = re.compile(rf"(?:^|[\s_-])(?!(?:{_TOPICS})(?:$|[\s_-]))(?:{_OTHER_PARTS})(?:$|[\s_-])", re.I)
#: Names made only of such words and of words for places and shapes on a page. Names made from a title have others too.
_WHOLLY_BOILERPLATE = re.compile(
    rf"(?:^|\s)(?=\S*?(?<![^\s_-])(?:{_OTHER_PARTS})(?![^\s_-]))(?:(?:{_OTHER_PARTS}|site|page|post|posts|article|articles|stories|links?|list|items?|area|section|wrap|wrapper|container|content|inner|outer"
    r"|box|block|bar|buttons?|icons?|form|signup|slot|unit|left|right|top|bottom|main|primary|secondary|[0-9]+)(?:[_-]+|(?=\s|$)))+(?=\s|$)", re.I
)
_WITHIN_PAGE = re.compile(r"""\bhref\s*=\s*["']?#""", re.I)
_HEADING = re.compile("h[1-6]")
_PUNCTUATION = re.compile(r"[.,;:!?、。，？！]")


class Element:
    __slots__ = ("name", "parent", "block", "label", "path", "depth", "dropped", "holds", "score", "link", "heading", "marked", "doubtful", "size", "titled", "flag")

    def __init__(self, name: str, parent: Element | None, label: str = "", own_id: str = ""):
        self.name, self.parent, self.label = name, parent, label
        self.holds, self.score, self.path = False, 0.0, 0
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if parent and name in INLINE else self
        self.titled = self.flag = False
        self.link = name == "a" or parent is not None and parent.link
        self.heading = bool(_HEADING.fullmatch(name)) or parent is not None and parent.heading
        # Ids are often made from titles, and so are all names of headings and sections: one word in them tells little.
        titled = name in ("article", "section") or bool(_HEADING.fullmatch(name))
        self.marked = bool(_WHOLLY_BOILERPLATE.search(f"{label} {own_id}") or not titled and _CERTAIN.search(label))
        self.doubtful, self.size = not (self.marked or titled) and name not in ("html", "body", "main") and bool(_BOILERPLATE.search(f"{label} {own_id}")), 0.0
        marked = self.marked and name not in ("html", "body", "main")
        self.dropped = "always" if name in NEVER else "unless it holds the article" if marked or name in ("form", "header") else ""


def spread(elements: list[Element], starts: Callable[[Element], bool]) -> None:
    """Set ``flag`` where an element or one around it fulfils a condition; parents come first."""
    for x in elements:
        x.flag = x.parent is not None and x.parent.flag or starts(x)


def blocks_of(html: str) -> tuple[list[tuple[Element, str, int]], list[Element]]:
    """The page's text blocks in order, as (element, text, characters inside links), and its elements.

    Open elements are also listed by name, so that an end tag or a new block finds what it closes without
    looking through all of them; deeply nested pages take linear time.
    """
    root = Element("#", None)
    stack, found, parts, linked = [root], [], [], 0
    elements, paths, unending = [root], {}, set()
    places: dict[str, list[int]] = defaultdict(list)

    def close_down_to(size: int) -> None:
        while len(stack) > size:
            places[stack.pop().name].pop()

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((stack[-1].block, text, linked))
        parts, linked = [], 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and stack[-1].name not in RAW:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            if stack[-1].link:
                linked += len(text.strip())

    at = 0
    while m := _MARKUP.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            close_block()
        if m["end"]:
            if places[name]:
                close_down_to(places[name][-1])
            continue
        if name not in INLINE:
            closes = CLOSED_BY.get(name, set()) | {"p"}
            if any(places[x] for x in closes):
                scope = max((places[x][-1] for x in SCOPES - closes if places[x]), default=0)
                inner = [places[x][bisect_right(places[x], scope)] for x in closes if places[x] and places[x][-1] > scope]
                close_down_to(min(inner, default=len(stack)))
        if name in VOID or m["rest"].endswith("/") and name in RAW:
            continue
        named = [(x[0].lower() == "id", "".join(x[1:])) for x in _NAMED.findall(m["rest"])] if m["rest"] else []
        own = Element(name, stack[-1], *(" ".join(x for is_id, x in named if is_id == k) for k in (False, True)))
        own.path = stack[-1].path if name in INLINE else paths.setdefault((stack[-1].path, name, own.label), len(paths) + 1)
        places[name].append(len(stack))
        stack.append(own)
        elements.append(own)
        if name == "a" and _WITHIN_PAGE.search(m["rest"]) and stack[-1].heading:
            stack[-1].link = False  # a heading's link to itself
        if name in ("article", "main", "h1") and not stack[-1].marked:
            x = own.parent
            while x and not x.holds:
                x.holds, x = True, x.parent
        if name in RAW:
            end = None if name in unending else re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            if not end:
                unending.add(name)
            at = end.end() if end else at if name in UNCLOSED else len(html)
            close_down_to(len(stack) - 1)
    add(html[at:])
    close_block()
    return found, elements


def _belongs(path: np.ndarray, content: np.ndarray, links: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Which blocks of an article element belong to the article.

    Blocks of links cut it into stretches. A path belongs to it if it is content or stands mostly in
    stretches that hold content; a heading, of a level above 0, if something below it does.
    """
    cut = links & ~content
    stretch = np.cumsum(cut)
    beside = (np.bincount(stretch, content & (level == 0)) > 0)[stretch] & ~cut
    kept = content | ~cut & (np.bincount(path, beside) > 0.5 * np.bincount(path))[path]
    any_text, any_kept = np.zeros(7, bool), np.zeros(7, bool)
    for k in range(len(kept) - 1, -1, -1):
        if own := level[k]:
            kept[k] = own == 1 or any_kept[own] or not any_text[own]
            any_text[own:] = any_kept[own:] = False
        else:
            any_text[:] = True
            any_kept |= kept[k]
    return kept


def main_text(html: str, share: float = 0.25) -> str:
    """The article's text, one line per block, or an empty text."""
    found, elements = blocks_of(html)
    spread(elements, lambda x: x.dropped == "always" or x.dropped != "" and not x.holds)
    found = [b for b in found if not b[0].flag]
    if not found:
        return ""
    at = np.unique([b[0].path for b in found], return_inverse=True)[1]
    mean = lambda x: np.bincount(at, x) / np.bincount(at)
    free = np.array([max(0, len(text) - linked) for _, text, linked in found], float)
    marks = np.array([len(_PUNCTUATION.findall(text)) for _, text, _ in found], float)
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
    smooth = lambda x: np.convolve(np.pad(x, 2, "edge"), kernel / kernel.sum(), "valid")
    fused = mean(np.sqrt(smooth(mean(free)[at]) * (1 + smooth(mean(marks)[at]))) * (mean(free)[at] > 0))
    content = fused[at] >= share * np.average(fused[at], weights=free + 1)
    for (element, _, _), good, size in zip(found, content, free.tolist(), strict=True):
        element.size += size
        element.score += size * bool(good)
        element.titled |= element.name == "h1"
    for x in reversed(elements[1:]):
        x.parent.size += x.size
        x.parent.score += x.score
        x.parent.titled |= x.titled
    total = elements[0].score
    if not total:
        return ""
    inner = [x for x in elements if x.name in CONTAINERS and x.score >= 0.6 * total]
    semantic = [x for x in inner if x.name in ("article", "main")]
    article = max([x for x in semantic if x.name == "article"] or semantic or inner or [found[0][0]], key=lambda x: x.depth)
    whole = article.name in ("article", "main")
    if not whole and elements[0].titled:
        while not article.titled:
            article = article.parent
    level = np.array([int(b[0].name[1]) if _HEADING.fullmatch(b[0].name) else 0 for b in found])
    spread(elements, lambda x: x is article)
    inside = np.array([b[0].flag for b in found])
    links = np.bincount(at, [linked for _, _, linked in found]) > np.bincount(at, free)
    spread(elements, lambda x: x.doubtful and not x.holds and x.score <= 0.5 * x.size)
    other = np.array([b[0].flag for b in found])
    kept = np.flatnonzero(inside & ~other)
    kept = kept[_belongs(at[kept], content[kept], links[at[kept]], level[kept]) if whole else content[kept] | (level[kept] > 0)]
    return "\n".join(found[k][1] for k in kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` (article blocks joined by line feeds) and ``n_chars``.

    Character references are decoded and white space inside a block becomes one space. NULL, empty
    and textless pages give an empty text. Broken markup is read as far as it goes. Repeated rows
    stay repeated; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(x.as_py() or "") for x in b.column(2)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array([*map(len, texts)], pa.int64())], ["id", "url", "text", "n_chars"])

    kind, url_kind = (pages.schema[c].dataType.simpleString() for c in (id_col, url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, f"id {kind}, url {url_kind}, text string, n_chars bigint").withColumnsRenamed({"id": id_col, "url": url_col})
