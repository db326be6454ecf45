"""The main text of web pages, by composite text density.

A page becomes a tree of elements. What its tags, classes or roles mark as menu,
footer, advert, form, comment and the like is left out, except where a class or id alone
marks an element that holds most of the page's text. Every other element gets a density: characters outside links for each tag. An element's score is the sum of
its children's densities, so a container of long paragraphs scores high and a list
of links low. The element with the highest score holds the article. Parts of the
article beside it are found with a threshold, the lowest density on the path from
that element up to the body.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Elements that are never part of an article's text.
LEFT_OUT = frozenset(
    "head title script style noscript template nav header footer aside form button select "
    "textarea input iframe object svg canvas audio video dialog menu".split())
RAW_TEXT = frozenset("script style textarea title iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot "
    "thead tr ul caption".split())
# Elements that can hold an article; a single paragraph is never chosen by itself.
CONTAINERS = frozenset("html body main article section div td center".split())
# An element of the first kind ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# A class or id marks such an element if it begins or ends with one of these words.
_WORDS = (r"ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|"
          r"notice|notification|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|"
          r"menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|toolbar|skip|sidebar|widgets?|related|"
          r"recommended|share|sharing|social|"
          r"header|masthead|footer|copyright|legal|disclaimer|search|form|hidden")
_COMMENT_WORDS = r"comments?|commentlist|disqus|respond|replies|discussion"


def _named(words: str, not_before: str = "(?!)") -> re.Pattern:
    return re.compile(rf"(?:^|\s)(?!(?:has|with|no|is)[-_])(?:(?:{words})(?!{not_before})(?:[-_][^\s]*)?|[^\s]*[-_](?:{words}))(?=\s|$)",
                      re.IGNORECASE)


_MARKED = _named(_WORDS)
# Readers' comments can be longer than the article, so their length proves nothing.
_COMMENTS = _named(_COMMENT_WORDS, "[-_](?:open|closed|enabled|disabled)")
# What a class or id alone marks stays if it has this many characters outside links, and so
# many times those of the rest of the page.
LEAST_RESTORED, TIMES_REST = 500, 4
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'<]++|\"[^\"<]*+\"|'[^'<]*+')*+>|[^>]*+>)|<[!?][^>]*+>",
    re.DOTALL)


class Element:
    __slots__ = ("tag", "parent", "left_out", "marked", "region", "linked", "chars", "link_chars", "tags", "score",
                 "article", "chosen")

    def __init__(self, tag: str, parent: Element | None, left_out: bool, marked: bool, article: bool):
        self.tag, self.parent, self.left_out, self.marked, self.article = tag, parent, left_out, marked, article
        # The marked element that this one is in or is itself; the root if there is none.
        self.region = self if marked or parent is None else parent.region
        self.linked = tag == "a" or parent is not None and parent.linked
        self.chars = self.link_chars = self.score = 0
        self.tags = 1
        self.chosen = False

    @property
    def density(self) -> float:
        return (self.chars - self.link_chars) / self.tags


def extract_text(html: str | None) -> str:
    """The article of a page: one line for each block, white space collapsed."""
    elements, pieces = _parse(html or "")
    for element, text in pieces:
        if text and not element.left_out:
            element.chars += len(" ".join(text.split()))
    _leave_out_marked(elements)
    for element in elements:
        element.score = element.chars = 0 if element.left_out else element.chars
    # Children stand after their parents, so this reaches them first.
    for element in reversed(elements):
        if element.tag == "a":
            element.link_chars, element.score = element.chars, 0
        parent = element.parent
        if parent is not None and not element.left_out:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags
            parent.score += element.density
    _choose(elements)
    lines, line = [], []
    for element, text in pieces:
        if text is None:
            lines.append("".join(line))
            line = []
        elif element.chosen and not element.left_out:
            line.append(text)
    lines.append("".join(line))
    return "\n".join(filter(None, (" ".join(line.split()) for line in lines)))


def _leave_out_marked(elements: list[Element]) -> None:
    """Leaves out what classes and ids mark, unless it holds most of the page's text."""
    sizes = defaultdict(int)
    for element in elements:
        if not element.left_out and not element.linked:
            sizes[element.region] += element.chars
    rest = sizes.pop(elements[0], 0)
    for region in sorted(sizes, key=sizes.get, reverse=True):
        if region.marked and sizes[region] >= max(LEAST_RESTORED, TIMES_REST * rest):
            # The marks around it are wrong as well.
            while region.marked:
                region.marked = False
                rest += sizes.get(region, 0)
                region = region.parent.region
    for element in elements[1:]:
        element.left_out = element.left_out or element.marked or element.parent.left_out


def _choose(elements: list[Element]) -> None:
    """Marks the elements whose text belongs to the article."""
    best = max((e for e in elements if e.tag in CONTAINERS and not e.left_out), key=lambda e: e.score)
    path, article = [], None
    at = best
    while at is not None:
        path.append(at)
        article = at if at.article else article
        at = at.parent
    if article is not None:
        article.chosen = True
    else:
        best.chosen = True
        threshold = min(e.density for e in path)
        inside, around = set(path), set(path[1:])
        for element in elements:
            if element.parent in around and element not in inside and not element.left_out:
                element.chosen = element.chars > 0 and element.density >= threshold
    for element in elements:
        if element.parent is not None and element.parent.chosen:
            element.chosen = True


def _parse(html: str) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """All elements in page order, and the texts with their elements; None parts two blocks."""
    root = Element("html", None, False, False, False)
    elements, pieces, opened = [root], [], OpenElements(root)
    at, end = 0, len(html)
    while at < end:
        tag = _TAG.search(html, at)
        text = html[at:tag.start() if tag else end]
        if text:
            pieces.append((opened.stack[-1], unescape(text)))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in BLOCKS:
            pieces.append((opened.stack[-1], None))
        elif name in ("br", "td", "th"):
            pieces.append((opened.stack[-1], " "))
        if tag[1]:
            opened.close({name}, ())
            continue
        if name in BLOCKS:
            opened.close({"p"}, ("table", "button"))
        if name in ENDS:
            opened.close(ENDS[name], ("ul", "ol", "dl", "table", "select"))
        parent = opened.stack[-1]
        element = Element(name, parent, *_marks(name, tag[3]))
        element.left_out = element.left_out or parent.left_out
        elements.append(element)
        if name in RAW_TEXT:
            close = re.compile(rf"</{name}\b", re.IGNORECASE).search(html, at)
            at = close.start() if close else end
        if name not in VOID:
            opened.add(element)
    return elements, pieces


class OpenElements:
    """The elements that are open, outermost first, and where those of each tag are."""

    def __init__(self, root: Element):
        self.stack, self.places = [root], defaultdict(list)

    def add(self, element: Element) -> None:
        self.places[element.tag].append(len(self.stack))
        self.stack.append(element)

    def close(self, tags: set[str], within: tuple[str, ...]) -> None:
        """Ends the innermost open element with one of `tags`, unless one of `within` is nearer."""
        at = self._innermost(tags)
        if at > self._innermost(within):
            for element in self.stack[at:]:
                self.places[element.tag].pop()
            del self.stack[at:]

    def _innermost(self, tags) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)


def _marks(name: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element is left out, marked by its class or id only, and marked as the main text."""
    main = name in ("article", "main")
    if name in LEFT_OUT:
        return True, False, False
    if name in ("html", "body") or "=" not in attributes:
        return False, False, main
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    role, names = values.get("role", "").lower(), (values.get("class", ""), values.get("id", ""))
    left_out = (role in ROLES or values.get("aria-hidden") == "true"
                or bool(_HIDDEN.search(values.get("style", "")))
                or name != "main" and any(map(_COMMENTS.search, names)))
    marked = not left_out and name != "main" and any(map(_MARKED.search, names))
    return left_out, marked, (main or role == "main") and not left_out


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of `pages` (page_id, url, html).

    Returns page_id, url, text (empty if there is none, also for a NULL page) and
    n_chars, its code points.
    """
    def extract(batches):
        for batch in batches:
            texts = [extract_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"].cast(pa.int64()), batch["url"].cast(pa.string()), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def run_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every row of the `pages` table."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet"))
