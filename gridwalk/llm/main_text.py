"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line per block element. The lengths of the lines are
summed over sliding windows; at the first surge of a sum the main text starts,
and where the sums dive for good it ends. Elements that never hold main text
(menus, forms, adverts, comments and the like) leave no lines. Marks only weigh
the lines: where a page marks its article or main part, each line there counts as
a whole surge and the others count nothing. On other pages paragraphs and headings
count as at least ``PARAGRAPH`` characters, which sets them off from menu lines.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

WINDOW = 3
# Characters in a window that make a surge on a page without a marked article.
SURGE = 90
PARAGRAPH = 30

# Quotes hold a > only right after an equals sign; elsewhere they are plain characters.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
# For what follows a quote that never ends.
_PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_TAG_START = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg math".split())
_BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_LISTED = set("li dt dd td th".split())
# Labels that mark the article on pages without an article element.
_CONTENT_LABELS = set("""article article-body article-content articlebody content entry entry-content main main-content
    post post-body post-content story story-body""".split())
_NEVER_TEXT = set("head nav aside footer form menu button select dialog object audio video canvas".split())
_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
# Words in a class or id that mark a part of a page as no main text.
_ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notices notification pager pagination popup promo promotion recommended related replies search share
    sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
_HEADER_WORDS = {"header", "topbar"}


def _attributes(raw: str) -> tuple[dict[str, str], list[str]]:
    """An element's attributes, and the labels in its class and id."""
    values = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(raw)}
    return values, f"{values.get('class', '')} {values.get('id', '')}".split()


def _content_mark(name: str, values: dict, labels: list[str]) -> int:
    """2 for an article, 1 for what else a page marks as its main part, or 0."""
    if name == "article" or values.get("itemprop") == "articlebody":
        return 2
    return int(name == "main" or values.get("role") == "main" or bool(_CONTENT_LABELS.intersection(labels)))


def _is_aside(name: str, values: dict, labels: list[str], in_content: bool) -> bool:
    """Whether an element holds no main text, by its name and attributes."""
    if name in ("html", "body"):
        return False
    if name in _NEVER_TEXT or name == "header" and not in_content or values.get("role") in _ROLES:
        return True
    if "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", ""):
        return True
    marks = _ASIDE_WORDS if in_content else _ASIDE_WORDS | _HEADER_WORDS
    for label in labels:
        first, *_, last = re.split(r"[-_:]+", label) * 2
        if last in marks and first not in ("has", "with", "no", "without"):
            return True
        if first in marks and last not in ("layout", "page", "left", "right"):
            return True
    return False


def _tags(page: str, position: Callable[[], int]) -> Iterator[re.Match]:
    """Each tag and comment after the place that the reader has got to. What looks
    like the start of a tag but has no end is text."""
    pattern, last = _TAG, page.rfind(">")
    while start := _TAG_START.search(page, position()):
        at = start.start()
        if at > last and (at := page.find("<!--", at)) < 0:
            return
        tag = pattern.match(page, at)
        if not tag:
            pattern = _PLAIN_TAG
            tag = pattern.match(page, at)
        yield tag


def text_lines(page: str) -> Iterator[tuple[str, int, int, bool]]:
    """One line per block that holds text: (text, its length for the
    distribution, how the page marks the place: 2 article, 1 main part, 3 both,
    0 none, and whether it is in a list or table)."""
    stack: list[tuple[str, bool, int]] = []  # open elements, whether each is an aside, and its content mark
    opened: Counter[str] = Counter()  # how many of them have each name
    asides = links = 0
    marks = [0, 0, 0]
    pieces: list[str] = []
    linked = 0
    at = 0

    def close(name: str) -> None:
        nonlocal asides, links
        while stack:
            top, aside, mark = stack.pop()
            opened[top] -= 1
            asides -= aside
            marks[mark] -= 1
            links -= top == "a"
            if top == name:
                return

    def line():
        nonlocal linked
        text = " ".join("".join(pieces).split())
        length = max(0, len(text) - linked)
        if length and any(opened[x] for x in _PARAGRAPHS):
            length = max(length, PARAGRAPH)
        out = (text, length, 2 * (marks[2] > 0) + (marks[1] > 0), any(opened[x] for x in _LISTED))
        pieces.clear()
        linked = 0
        return out

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not asides:
            text = html.unescape(raw)
            pieces.append(text)
            linked += len(text) * (links > 0)

    for tag in _tags(page, lambda: at):
        add(page[at:tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in _RAW and not tag[1]:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "br":
            add(" ")
            continue
        if name in _BLOCKS and (done := line())[0]:
            yield done
        if tag[1]:
            if opened[name]:
                close(name)
        elif name not in _VOID:
            if name in _BLOCKS and opened["p"]:
                close("p")
            if name == "body" and opened["head"]:
                close("head")
            values, labels = _attributes(tag[3])
            aside, mark = _is_aside(name, values, labels, marks[1] + marks[2] > 0), _content_mark(name, values, labels)
            stack.append((name, aside, mark))
            opened[name] += 1
            asides += aside
            marks[mark] += 1
            links += name == "a"
    add(page[at:])
    if (done := line())[0]:
        yield done


def surge_and_dive(lengths: list[int], surge: int, window: int = WINDOW) -> tuple[int, int]:
    """The lines from the first surge point to the last dive point, as (start, end).

    A surge is a window of lines whose lengths sum to at least ``surge``. Short
    lines between two surges belong to the text; lines under a third of the surge
    are cut from both ends.
    """
    surges = [i for i in range(len(lengths)) if sum(lengths[i:i + window]) >= surge]
    if not surges:
        return 0, 0
    dense = [k for k in range(surges[0], min(surges[-1] + window, len(lengths))) if 3 * lengths[k] >= surge]
    return dense[0], dense[-1] + 1


def line_weights(lines: list[tuple[str, int, int, bool]]) -> list[int]:
    """What each line counts in the windows. Articles with less text than the main
    part has beside them are teasers, or parts of it."""
    article = sum(len(text) for text, _, mark, _ in lines if mark & 2)
    beside = sum(len(text) for text, _, mark, _ in lines if mark == 1)
    if not (article or beside):
        return [length for _, length, _, _ in lines]
    chosen = 2 if article >= beside else 1
    return [max(length, SURGE) if mark & chosen else 0 for _, length, mark, _ in lines]


def main_text(page: str | None) -> str:
    """The main text of one page: its blocks in page order, one per line. A null
    or empty page, and one without main text, gives an empty text."""
    lines = list(text_lines(page or ""))
    weights = line_weights(lines)
    start, end = surge_and_dive(weights, min(SURGE, max(weights, default=1) or 1))
    # A list or table right after the text ends it, unless it is a menu of links.
    while 0 < end < len(lines) and lines[end][3] and weights[end]:
        end += 1
    marked = any(mark for _, _, mark, _ in lines)
    return "\n".join(line[0] for line, weight in zip(lines[start:end], weights[start:end]) if weight or not marked)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and its length ``n_chars``.

    All rows stay, repeated ones too, and all columns but those named text and
    n_chars, which are replaced. Pages are read whole.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    fields = [pages.schema[c] for c in kept]

    def extract(batches):
        for batch in batches:
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*kept, "text", "n_chars"])

    return pages.select(*kept, "html").mapInArrow(
        extract, StructType([*fields, StructField("text", StringType()), StructField("n_chars", LongType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages: page_id, url, text, n_chars."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
