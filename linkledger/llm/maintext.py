"""The main text of web pages, found by agreement among the pages of a host.

The pages of a host share a template.  Each page scores its containers and
votes for the smallest one that holds nearly all of its prose, widened to the
whole article around it, by the path of tags and classes that leads there,
numbers left out.  Spark adds up the votes
of each host, and every page is read again inside the winning path.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.llm.storage import stored

#: The share of a page's prose that its main container must hold.
MAIN_SHARE = 0.9

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>|\Z)|[^>]*)(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# Elements whose content is no text of the page.
_RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "select", "button"}
# Elements that group others.
_CONTAINER = {"html", "body", "main", "article", "section", "div", "table", "ul", "ol", "dl", "td", "figure", "blockquote", "details", "center"}
# Containers that are no part of an article.
_ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "header"}
# Elements that end a block of text without grouping others.
_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "th", "caption", "figcaption", "pre", "hr", "address", "summary", "head"}
# Words in the class, id or role of elements that are no part of an article.
_NOISE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disclaimer footer gdpr masthead menu nav navbar navigation newsletter notice notification popup promo promotion related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Those that also mark a single paragraph or span inside an article, and the elements asked for them.
_INSERTED = set("ad ads advert adverts advertisement advertising consent cookie cookies newsletter notice notification popup promo sponsor sponsored".split())
_MAY_INSERT = {"p", "li", "address", "figcaption", "span", "a", "small", "strong", "em", "b", "i"}
_NEXT_BLOCK = "|".join(sorted(_BLOCK | _CONTAINER | _ASIDE))


@dataclass
class Element:
    """A container met while reading a page: where it stands, whether it counts, and the prose in it."""

    name: str
    path: str
    noise: bool
    parent: Element | None = None
    prose: int = 0
    depth: int = 0
    size: int = 0  # characters of text
    linked: int = 0  # those in links, the page's heading aside


@dataclass
class Page:
    """The containers of a page and its blocks of text, each with the container around it."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[Element, str]] = field(default_factory=list)


def _opened(name: str, attributes: str, parent: Element) -> Element:
    found = {a.lower(): b or c or d for a, b, c, d in _ATTRIBUTE.findall(attributes)}
    classes = re.sub(r"\d+", "#", " ".join(sorted(found.get("class", "").lower().split())))
    words = set(re.split(r"[^a-z]+", f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}".lower()))
    hidden = "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", ""))
    heading = name == "header" and ("/article" in parent.path or "/main" in parent.path)  # an article's own heading
    noise = parent.noise or bool(hidden) or (name in _ASIDE and not heading) or (name not in ("html", "body", "main", "article") and bool(words & _NOISE))
    return Element(name, f"{parent.path}/{name}" + (f".{classes.replace(' ', '.')}" if classes else ""), noise, parent, depth=parent.depth + 1)


def _inserted_end(page: str, at: int, name: str, attributes: str) -> int:
    """Where a paragraph or span ends that is an advert or notice by its class; ``at`` for any other."""
    words = set(re.split(r"[^a-z]+", " ".join(b or c or d for a, b, c, d in _ATTRIBUTE.findall(attributes) if a.lower() in ("class", "id")).lower()))
    if not words & _INSERTED:
        return at
    end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)|<(?=/?(?:{_NEXT_BLOCK})\b)", re.I).search(page, at)
    return len(page) if not end else end.end() if end[0] != "<" else end.start()


def read_page(page: str) -> Page:
    """Read the tags of a page; unclosed and misplaced tags are put up with."""
    top = Element("", "", False)
    out, here, parts, linked, links, at, heading = Page([top]), top, [], 0, 0, 0, False

    def end_block() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text and not here.noise:
            out.blocks.append((here, text))
            prose, up = max(0, len(text) - linked), here
            while up:
                up.prose += prose
                up.size += len(text)
                up.linked += 0 if heading else len(text) - prose
                up = up.parent
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(entities.unescape(text))
            linked += len(text) if links else 0

    while tag := _TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        if not (name := (tag[2] or "").lower()):
            continue
        if name in _RAW:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name in _CONTAINER or name in _ASIDE:
            end_block()
            if not tag[1]:
                here = _opened(name, tag[3], here)
                out.elements.append(here)
            else:
                up = here
                while up and up.name != name:
                    up = up.parent
                here = up.parent if up else here
        elif name in _BLOCK:
            end_block()
            heading = name == "h1" and not tag[1]
        elif name == "a":
            links = 0 if tag[1] else 1
        elif name == "br":
            parts.append(" ")
        if name in _MAY_INSERT and not tag[1] and tag[3]:
            after = _inserted_end(page, at, name, tag[3])
            if after != at and name == "a":
                links = 0
            at = after
    add(page[at:])
    end_block()
    return out


def whole_article(part: Element) -> Element:
    """The container of the article that ``part`` holds most of: an <article> around it, or what adds text rather than links.

    The page's body is never taken, as it also has what stands around an article.
    """
    around = []
    while part.parent and part.name not in ("html", "body"):
        around.append(part)
        part = part.parent
    if not around:
        return part
    best = next((e for e in reversed(around) if e.name == "article"), around[0])
    for element in around[around.index(best) + 1 :]:
        if 2 * (element.linked - best.linked) > element.size - best.size:
            break
        best = element if element.size > best.size else best
    return best


def main_part(page: Page) -> Element:
    """The article around the deepest container that holds nearly all prose of a page."""
    best = page.elements[0]
    for element in page.elements:
        if element.depth > best.depth and not element.noise and element.prose >= max(1, MAIN_SHARE * page.elements[0].prose):
            best = element
    return whole_article(best)


def _within(element: Element | None, part: Element) -> bool:
    while element and element.depth > part.depth:
        element = element.parent
    return element is part


def text_within(page: Page, path: str | None) -> str:
    """The blocks of the article, one a line: in the container at ``path`` with the most prose, others there being its neighbours.

    Where that holds less than half of the page's prose the page is built in another way, and its own choice counts.
    """
    part = max((e for e in page.elements if e.path == path), key=lambda e: e.prose, default=None)
    if part is None or not part.prose or 2 * part.prose < page.elements[0].prose:
        part = main_part(page)
    return "\n".join(text for element, text in page.blocks if _within(element, part))


def extract_main_text(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text) for every row of ``pages``.

    ``text`` has the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts, markup
    and reader comments: one line for each block, white space inside it turned into one space.  It is empty
    for a null or empty page and for one without prose.  Pages without a host in their url, null urls included,
    vote as one host.  Ids may be null or repeat, each row being a page of its own; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    read = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_part(read_page(x.as_py())) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([e.path for e in found], pa.string()), pa.array([e.prose for e in found], pa.int64())], ["host", "path", "prose"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_within(read_page(x.as_py()), p.as_py()) for x, p in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    votes = read.select("host", "html").mapInArrow(vote, "host string, path string, prose bigint").where("prose > 0")
    best = Window.partitionBy("host").orderBy(F.desc("prose"), "path")
    paths = votes.groupBy("host", "path").agg(F.sum("prose").alias("prose")).withColumn("place", F.row_number().over(best))
    won = stored(paths.where("place = 1").select("host", "path"), "main-paths")
    kind = pages.schema[page_id].dataType.simpleString()
    return read.join(won, "host", "left").select("page_id", "url", "html", "path").mapInArrow(extract, f"page_id {kind}, url string, text string")
