"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import ship_package

#: Elements whose text is never read.
UNREAD = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "select", "button",
          "textarea", "title", "audio", "video"}
#: Page furniture.
FURNITURE = {"nav", "footer", "aside", "menu", "dialog"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
#: Words that mark furniture in a class or id.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner", "cookie",
         "cookies", "consent", "gdpr", "notice", "notices", "sidebar", "widget", "menu", "nav", "navbar", "navigation",
         "breadcrumb", "breadcrumbs", "footer", "header", "masthead", "comment", "comments", "respond", "disqus", "related",
         "share", "sharing", "social", "newsletter", "subscribe", "popup", "modal", "login", "signup", "search"}
#: Words of a class that is about furniture without being any, as in ``has-sidebar``.
ABOUT = {"has", "with", "no", "without"}
#: What a header or footer can belong to instead of the page, and what can hold it all, as in ``content-sidebar-wrap``.
CONTENT = {"content", "main", "article", "post", "entry", "page", "story"}
HOLDERS = {"wrap", "wrapper", "container", "layout"}
#: Marks that an article's section can also be about; there an id with such a word is only an anchor.
TOPICS = {"search", "social", "share", "sharing", "login", "signup", "notice", "notices", "consent", "cookie", "cookies", "gdpr",
          "menu", "newsletter", "advertising", "sponsor", "banner", "navigation", "related", "promo"}
LINES = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
         "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
         "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "caption", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end an open element of these kinds when they start beside it.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
#: Types of input elements that have no label beside them.
UNLABELLED = re.compile(r"""\btype\s*=\s*["']?(?:hidden|submit|button|image|reset)""", re.I)
#: Lines in a window, and the letters from which a line is prose and no label.
WINDOW = 3
PROSE = 60
SENTENCE_ENDS = ".!?:\u2026\u3002\uff01\uff1f"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>|<[!?][^>]*>|</?[a-z!][^<>]*\Z""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_LETTER = re.compile(r"\w")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)


def _is_mark(name: str, anchor: bool) -> bool:
    """Whether a class, or an id, says that its element is furniture."""
    words = re.split(r"[-_]+", name)
    marks = MARKS.intersection(words)
    if anchor:
        marks -= TOPICS
    if not marks or ABOUT.intersection(words):
        return False
    if marks <= {"header", "footer"} and CONTENT.intersection(words):
        return False
    return not (words[0] in CONTENT and words[-1] in HOLDERS)


def _furniture(tag: str, attributes: str, inside: bool) -> str:
    """``furniture``, ``named`` if only a class or id says so, ``form``, or nothing."""
    if tag in UNREAD or tag in FURNITURE or (tag == "header" and not inside):
        return "furniture"
    kind = "form" if tag == "form" else ""
    if not attributes or tag in ("html", "body", "main", "article"):
        return kind
    values = {name.lower(): "".join(value) for name, *value in reversed(_ATTRIBUTE.findall(attributes))}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or _UNSEEN.search(values.get("style", "")):
        return "furniture"
    roles = values.get("role", "").lower().split()
    if ROLES.intersection(roles):
        return "furniture"
    if any(_is_mark(x, False) for x in values.get("class", "").lower().split()) or any(
            _is_mark(x, inside) for x in values.get("id", "").lower().split()):
        return "named"
    return "form" if "form" in roles else kind


@dataclass
class Area:
    """An element of furniture or a form, the area around it, and its first line."""

    kind: str
    outer: int
    start: int
    closed: bool = False


@dataclass
class Line:
    """A line's text, its length outside links, its links, and the innermost area and article around it (0 is none)."""

    text: str
    size: int
    links: int
    area: int
    article: int
    label: bool
    lead: bool

    def is_short_label(self) -> bool:
        return len(self.text) < PROSE and self.text[-1] not in SENTENCE_ENDS and not self.lead


class _Reader:
    """Splits a page into lines; a line ends where a block element starts or ends.

    An element that nothing closes ends with the element around it.
    """

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.areas = [Area("", 0, 0, True)]
        self.open: list[tuple[str, int, int]] = []  # tag, and the area and article around it
        self.count: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.links = self.area = self.article = self.articles = 0
        self.label = self.lead = self.title = False

    def end_line(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            size = len(text) if self.title else max(0, len(text) - self.linked)
            self.lines.append(Line(text, size, self.links, self.area, self.article, self.label, self.lead))
            self.lead = False
        self.parts.clear()
        self.linked = self.links = 0
        self.label = self.title = False

    def close(self, at: int, by_page: bool = False) -> None:
        """End the open elements from the given one on."""
        self.end_line()
        while len(self.open) > at:
            tag, area, self.article = self.open.pop()
            self.count[tag] -= 1
            if area != self.area:
                self.areas[self.area].closed = not by_page
                self.area = area

    def end_tag(self, tag: str) -> None:
        if not self.count[tag]:
            return
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if tag not in LINES and self.open[at][0] in LINES:
                return
            at -= 1
        if tag in ("body", "html"):
            self.close(at + 1, True)
        self.close(at)

    def start_tag(self, tag: str, attributes: str, empty: bool) -> None:
        if self.count["head"] and (tag in ("body", "main", "article") or tag in LINES and self.open[-1][0] == "head"):
            self.close(next(i for i, x in enumerate(self.open) if x[0] == "head"))
        ends = ENDS.get(tag, ())
        for at in range(len(self.open) - 1, -1, -1) if ends else ():
            if self.open[at][0] in ends:
                self.close(at)
                break
            if self.open[at][0] in UNREAD or self.open[at][0] in LINES and self.open[at][0] != "p":
                break
        if tag in LINES:
            self.end_line()
            if self.open and self.open[-1][0] == "p":
                self.close(len(self.open) - 1)
        if tag in ("input", "select", "textarea") and not UNLABELLED.search(attributes):
            self.control()
        self.label |= tag in ("label", "legend")
        if empty:
            return
        kind = _furniture(tag, attributes, self.article > 0)
        if kind:
            self.end_line()
        if kind or tag in LINES or self.count[tag]:
            self.open.append((tag, self.area, self.article))
            self.count[tag] += 1
        if kind:
            self.areas.append(Area(kind, self.area, len(self.lines)))
            self.area = len(self.areas) - 1
        if tag in ("article", "main"):
            self.articles += 1
            self.article = self.articles
        self.lead |= tag in ("article", "main", "h1")
        self.title |= tag == "h1"

    def control(self) -> None:
        """The text on the line of a control, or else the line before it, is its label."""
        if not "".join(self.parts).strip() and self.lines and self.lines[-1].area == self.area:
            self.lines[-1].label |= self.lines[-1].is_short_label()
        self.label = True

    def read(self, page: str) -> None:
        at = links = 0
        for token in _TOKEN.finditer(page):
            if token.start() > at:
                text = page[at:token.start()]
                self.parts.append(text)
                if links or not _LETTER.search(text):
                    self.linked += len(text)
            at, tag = token.end(), (token[3] or "").lower()
            if not tag:
                if (token[1] or "").lower() == "textarea":
                    self.control()
                continue
            if tag == "a":
                links = 0 if token[2] else 1
                self.links += links
            elif tag in ("br", "td", "th", "img"):
                self.parts.append(" ")
            if token[2]:
                if tag in LINES:
                    self.end_line()
                self.end_tag(tag)
            else:
                self.start_tag(tag, token[4], tag in VOID or token[4].endswith("/") and tag not in LINES)
        self.parts.append(page[at:])
        self.close(0, True)


def _kept_from(lines: list[Line], areas: list[Area], named: bool) -> list[int]:
    """The line from which each area's lines can be text of the page; furniture has none.

    A form with prose in it is part of the page.  Furniture that is open to the end of the page
    ends where an article, a main heading or prose starts, unless prose was read before it.
    """
    never = len(lines)
    prose = [False] * len(areas)
    for line in lines:
        prose[line.area] |= not line.label and (line.lead or line.size >= PROSE)
    for i in range(len(areas) - 1, 0, -1):
        if areas[i].kind == "form" or areas[i].kind == "named" and not named:
            prose[areas[i].outer] |= prose[i]
    own = [0]
    for i, area in enumerate(areas[1:], 1):
        plain = area.kind == "form" and prose[i] or area.kind == "named" and not named
        own.append(0 if plain else never if area.closed or area.kind == "form" else -1)
    shut = [False]
    for area, first in zip(areas[1:], own[1:]):
        shut.append(first == never or shut[area.outer])
    starts = [i for i, x in enumerate(lines) if not shut[x.area] and not x.label and (x.lead or x.size >= PROSE)]
    kept, seen, read = [0], 0, False
    for area, first in zip(areas[1:], own[1:]):
        if first < 0:
            read = read or any(x.size >= PROSE and i >= kept[x.area] for i, x in enumerate(lines[seen:area.start], seen))
            seen, after = area.start, bisect_left(starts, area.start)
            first = never if read or after == len(starts) else starts[after]
        kept.append(max(first, kept[area.outer]))
    return kept


def _in_form(area: int, areas: list[Area]) -> bool:
    while area and areas[area].kind != "form":
        area = areas[area].outer
    return area > 0


def page_lines(page: str) -> list[tuple[Line, bool]]:
    """Each line that holds text, and whether it can be text of the page; lines of furniture can't.

    In an article that is not mostly links, links count as text.
    """
    reader = _Reader()
    reader.read(page)
    lines = reader.lines
    for named in (True, False):
        kept = _kept_from(lines, reader.areas, named)
        stays = [i >= kept[x.area] and not (x.label and x.is_short_label() and _in_form(x.area, reader.areas))
                 for i, x in enumerate(lines)]
        # Names that would leave nothing of a page with an article or a main heading are no sign of furniture.
        if any(stays) or not any(x.lead for x in lines):
            break
    balance = Counter()
    for line, stay in zip(lines, stays):
        balance[line.article] += (2 * line.size - len(line.text)) * stay
    for line in lines:
        if line.article and balance[line.article] > 0:
            line.size = len(line.text)
    return list(zip(lines, stays))


def _links(lines: list[Line]) -> int:
    return sum(max(1, x.links) for x in lines)


def main_text(page: str | None) -> str:
    """The text of a page without its furniture, one line per block; empty for null or for a page without text.

    Text outside links is summed over windows of three lines; a line of several links counts as
    several lines, and removed furniture as lines without text.  A passage begins where the sum
    surges from nothing and ends where it dives to nothing again.  What surrounds a passage
    decides, not its length: three or more links in a row are a menu unless longer passages stand on both
    sides, and the first or last passage is furniture only if it is a single label, shorter than the
    furniture that parts it from the others.
    """
    passages: list[list[Line]] = [[]]
    gaps: list[tuple[list[Line], int]] = []  # links between two passages, and the length of all that parts them
    for quiet, group in groupby(page_lines(page or ""), lambda x: not x[1] or not x[0].size):
        run = list(group)
        left = [x for x, stays in run if stays]
        if not quiet or _links(left) + len(run) - len(left) < WINDOW:
            passages[-1] += left
            continue
        before, after = [], []
        if len(left) < len(run):
            # A link or two right beside a passage belong to it.
            before = [x for x, _ in takewhile(lambda x: x[1], run)]
            after = [x for x, _ in takewhile(lambda x: x[1], reversed(run))][::-1]
            before, after = (x if _links(x) < WINDOW else [] for x in (before, after))
        passages[-1] += before
        gaps.append((left[len(before):len(left) - len(after)], sum(len(x.text) for x, _ in run)))
        passages.append(after)
    sizes = [sum(x.size for x in p) for p in passages]
    first, last = 0, len(passages) - 1
    while first < last and not sizes[first]:
        first += 1
    while first < last and not sizes[last]:
        last -= 1

    def furniture(passage: list[Line], beside: int) -> bool:
        return len(passage) == 1 and passage[0].is_short_label() and not passage[0].article and len(passage[0].text) < beside

    while first < last and furniture(passages[first], gaps[first][1]):
        first += 1
    while first < last and furniture(passages[last], gaps[last - 1][1]):
        last -= 1
    text = []
    for i in range(first, last + 1):
        text += passages[i]
        if i < last and sum(len(x.text) for x in gaps[i][0]) < min(sizes[i], sizes[i + 1]):
            text += gaps[i][0]
    return "\n".join(x.text for x in text)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` for every row; other columns are left out and repeated rows stay."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "html")
    return rows.mapInArrow(run, f"{kinds}, text string")
