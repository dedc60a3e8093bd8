"""Text of web pages as a reader sees it.

A small tree builder reads the tags, adds the end tags that HTML implies and leaves out
what a browser doesn't show. The renderer then lays the tree out: blocks stand on lines of
their own, paragraphs have a blank line between them, list items get a mark and their
depth, preformatted text keeps its spacing, and the cells of a table line up in columns.
All visible text is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.sources.tables import read_table

# A quote that is never closed is a character like any other.
TOKEN = re.compile(r"<!--(?:.*?-->|.*\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/]++)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
SPACE = re.compile(r"[ \t\n\r\f]+")
# Elements without content, elements whose text is never shown, and those whose content isn't markup.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNDRAWN = frozenset("annotation annotation-xml defs desc metadata symbol".split())  # parts of formulas and drawings
HIDDEN = UNDRAWN | frozenset("head script style template noscript iframe object datalist title select".split())
RAW = frozenset("script style textarea title iframe noscript template".split())
# What a head can hold; any other tag or text ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title head html".split())
SECTIONS = frozenset(("thead", "tbody", "tfoot"))
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tr ul".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
# An opening tag ends these open elements, up to the nearest listed container.
LISTS, TABLE = frozenset(("ul", "ol", "menu")), frozenset(("table",))
IMPLIED = {"li": (frozenset(("li",)), LISTS), "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
           "dd": (frozenset(("dt", "dd")), frozenset(("dl",))), "tr": (frozenset(("tr", "td", "th")), TABLE),
           "td": (frozenset(("td", "th")), TABLE | {"tr"}), "th": (frozenset(("td", "th")), TABLE | {"tr"}),
           "tbody": (frozenset(("tr", "td", "th", "thead", "tbody", "tfoot")), TABLE),
           "tfoot": (frozenset(("tr", "td", "th", "thead", "tbody", "tfoot")), TABLE),
           "thead": (frozenset(("tr", "td", "th", "thead", "tbody", "tfoot")), TABLE)}
NO_TEXT = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Table cells up to this length line up in columns.
ALIGNED = 40
# Deeper elements are kept as children of the last level, so that rendering can recurse.
MOST_DEPTH = 200


@dataclass
class Node:
    tag: str
    visible: bool = True
    children: list[Node | str] = field(default_factory=list)


def build_tree(page: str) -> Node:
    """The page's elements and texts; never fails, whatever the markup."""
    root = Node("html")
    open_, at, end = [root], 0, len(page)
    last = page.rfind(">")

    def add_text(text: str) -> None:
        if open_[-1].tag == "head" and text.strip():
            open_.pop()
        open_[-1].children.append(html.unescape(text))

    while at < end:
        if at > last:  # no tag ends here any more, but a comment may begin
            add_text(page[at:].partition("<!--")[0])
            break
        m = TOKEN.search(page, at)
        if m is None:
            add_text(page[at:])
            break
        if m.start() > at:
            add_text(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if open_[-1].tag == "head" and tag not in IN_HEAD:
            open_.pop()
        if tag in BLOCKS and open_[-1].tag == "p":
            open_.pop()
        if tag in IMPLIED:
            ended, within = IMPLIED[tag]
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag in within:
                    break
                if open_[i].tag in ended:
                    del open_[i:]
        given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m[3])} if m[3].strip(" /") else {}
        shown = tag not in HIDDEN and "hidden" not in given and not NO_TEXT.search(given.get("style", ""))
        node = Node(tag, shown)
        open_[-1].children.append(node)
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if shown:
                node.children.append(html.unescape(page[at:close.start() if close else end]))
            at = close.end() if close else end
        elif tag not in VOID and len(open_) < MOST_DEPTH and not (tag in UNDRAWN and m[3].endswith("/")):
            open_.append(node)
    return root


class Layout:
    """Lines of text with pending breaks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.blank, self.lead = "", False, ""

    def text(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        self.line += text.lstrip(" ") if not self.line or self.line.endswith(" ") else text

    def end_line(self) -> None:
        if line := self.line.rstrip(" "):
            self.put(line)
        self.line = ""

    def put(self, line: str) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        self.lines.append(self.lead + line)
        self.lead = " " * len(self.lead)


def _plain(node: Node) -> str:
    inner = Layout()
    render(node, inner)
    inner.end_line()
    return " ".join(x.strip() for x in inner.lines if x)


def _rows(node: Node, loose: list[Node | str]) -> Iterator[Node]:
    """Rows of a table or of what wraps them; cells without a row form one. The rest goes to ``loose``."""
    row = None
    for child in node.children:
        if isinstance(child, Node) and child.tag in ("td", "th"):
            if row is None:
                row = Node("tr")
            row.children.append(child)
            continue
        if row is not None and (isinstance(child, Node) or child.strip()):
            yield row
            row = None
        if isinstance(child, str):
            loose.append(child)
        elif child.visible:
            if child.tag == "tr":
                yield child
            elif child.tag in SECTIONS or child.tag == "form":
                yield from _rows(child, loose)
            else:
                loose.append(child)
    if row is not None:
        yield row


def _table(node: Node, out: Layout) -> None:
    """Cells in columns of equal width, but for very long ones; text outside cells stands before the rows."""
    loose: list[Node | str] = []
    rows = list(_rows(node, loose))
    render(Node("div", True, loose), out)
    out.end_line()
    cells = [[_plain(c) for c in row.children if isinstance(c, Node) and c.visible or isinstance(c, str) and c.strip()]
             if not any(isinstance(c, str) and c.strip() for c in row.children)
             else [_plain(c if isinstance(c, Node) else Node("td", True, [c])) for c in row.children if not isinstance(c, Node) or c.visible]
             for row in rows]
    widths = [max((len(r[i]) for r in cells if i < len(r) - 1 and len(r[i]) <= ALIGNED), default=0) for i in range(max(map(len, cells), default=0))]
    for row in cells:
        if line := "  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip():
            out.put(line)


def render(node: Node, out: Layout, depth: int = 0) -> None:
    """Write the visible text below ``node``; ``depth`` counts the lists around it."""
    number = 0
    for child in node.children:
        if isinstance(child, str):
            if node.tag == "pre":
                *full, rest = child.split("\n")
                for line in full:
                    out.put(out.line + line.rstrip())
                    out.line = ""
                out.line += rest
            else:
                out.text(child)
            continue
        tag = child.tag
        if not child.visible:
            continue
        if tag == "br":
            out.end_line()
            continue
        if tag in BLOCKS:
            out.end_line()
            out.blank = out.blank or tag in SPACED and not (tag in LISTS and depth)
        if tag == "table":
            _table(child, out)
        elif tag == "li":
            number += 1
            lead, out.lead = " " * len(out.lead), "  " * max(0, depth - 1) + (f"{number}. " if node.tag == "ol" else "- ")
            render(child, out, depth)
            out.end_line()
            out.lead = lead
        else:
            if tag in ("td", "th"):
                out.text(" ")
            render(child, out, depth + (tag in LISTS))
        if tag in BLOCKS:
            out.end_line()
            out.blank = out.blank or tag in SPACED and not (tag in LISTS and depth)


def page_text(page: str | None) -> str:
    """All visible text of a page, laid out in lines."""
    out = Layout()
    render(build_tree(page or ""), out)
    out.end_line()
    return "\n".join(out.lines)


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add the text of each page as column ``out``, which replaces a column of that name.

    A null or empty page has an empty text; repeated rows and all other columns stay.
    """

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_text(p) for p in batch], dtype="object")

    return pages.withColumn(out, text(F.col(html_col)))


def run_html_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, source_dir, "pages")).select("page_id", "url", "text", F.length("text").alias("n_chars"))
