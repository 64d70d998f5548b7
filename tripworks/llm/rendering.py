"""Render web pages as text the way they are laid out.

A page is parsed into a tree, closing elements that HTML lets authors leave open, and then laid out:
blocks on lines of their own with blank lines where browsers leave a margin, list items with bullets or
numbers, table cells in aligned columns. All visible text is kept, in order; scripts, styles, comments and
hidden elements are not visible.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripworks.llm.tables import read

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(?:[!?]|(/?)([a-zA-Z][^\s/>]*+))", re.S)
_TAG_REST = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+>")
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_SPACES = re.compile(r"[ \t\n\r\f]+")
_UNSEEN_STYLE = re.compile(r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
UNSEEN = {"head", "script", "style", "template", "title", "noscript", "iframe", "object", "datalist", "noembed", "noframes"}
#: Blocks with a blank line before and after, and those that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr", "menu"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
                   "footer", "form", "header", "hgroup", "html", "legend", "li", "main", "nav", "option", "search", "section", "summary", "tr"}
#: What an opening tag closes, and the elements inside which the search for it ends.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, {"html"}),
}
#: What is inside deeper elements moves to the one at this depth, as browsers do at theirs, unless it is hidden.
MAX_DEPTH = 120
#: Columns that a cell can span, and that cells can reach down into; columns are padded to a limited width.
MAX_SPAN = 100
MAX_PADDING = 1000


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        for found in _ATTRIBUTE.finditer(self.attributes):
            if found[1].lower() == name:
                return html.unescape(found[2] or found[3] or found[4] or "")
        return None

    def visible(self) -> bool:
        if self.tag in UNSEEN:
            return False
        if not self.attributes:
            return True
        return self.attribute("hidden") is None and not _UNSEEN_STYLE.search(self.attribute("style") or "")


def parse(page: str) -> Node:
    """The tree of a page; text nodes are strings.

    A tag ends at the first ``>`` outside quoted values. From a tag on that has none, quotes no longer count, and
    from a tag without any ``>`` on, the page is text. Time grows with the length of the page.
    """
    root = Node("html")
    # Open elements with the node that takes their content, and by tag where they lie in that list.
    stack, places = [("html", root)], defaultdict(list)
    last = lambda tags: max((places[t][-1] for t in tags if places[t]), default=0)

    def close(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop()[0]].pop()

    at, quotes = 0, True
    while found := _MARKUP.search(page, at):
        end = found.end()
        if not found[0].startswith("<!--"):
            rest = _TAG_REST.match(page, end) if quotes and found[2] else None
            quotes = quotes and (rest is not None or not found[2])
            end = rest.end() if rest else page.find(">", end) + 1
            if not end:
                break
        if found.start() > at:
            stack[-1][1].children.append(html.unescape(page[at:found.start()]))
        at = end
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            depth = last([tag])
            if depth and (tag in ("tr", "tbody", "thead", "tfoot", "table") or last(("td", "th", "table")) <= depth):
                close(depth)
            continue
        ended, within = CLOSES.get(tag, ({"p"}, {"td", "th", "button", "object"}) if tag in BLOCKS else (set(), set()))
        if (depth := last(ended)) > last(within):
            close(depth)
        node, parent = Node(tag, page[found.end():end - 1]), stack[-1][1]
        parent.children.append(node)
        if tag in RAW:
            closing = re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(page, at)
            inside = page[at:closing.start() if closing else len(page)]
            node.children.append(html.unescape(inside) if tag in ("textarea", "title") else inside)
            at = closing.end() if closing else len(page)
        elif tag not in VOID:
            places[tag].append(len(stack))
            stack.append((tag, node if len(stack) < MAX_DEPTH or not node.visible() else parent))
    if at < len(page):
        stack[-1][1].children.append(html.unescape(page[at:]))
    return root


class Layout:
    """Lines of text so far; ``gap`` asks for a blank line before the next text."""

    def __init__(self):
        self.lines, self.line, self.gap = [], [], False

    def text(self, text: str) -> None:
        if self.gap and text.strip():
            if self.lines:
                self.lines.append("")
            self.gap = False
        self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        text = _SPACES.sub(" ", "".join(self.line)).strip(" ")
        if text or always:
            self.lines.append(text)
        self.line = []

    def add(self, lines: list[str]) -> None:
        self.end_line()
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines += lines

    def show(self, node: Node) -> None:
        for child in node.children:
            if isinstance(child, str):
                self.text(child)
            elif child.tag == "br":
                self.end_line(always=True)
            elif child.visible():
                self.element(child)

    def element(self, node: Node) -> None:
        if node.tag not in BLOCKS:
            if node.tag == "img":
                self.text(node.attribute("alt") or "")
            self.show(node)
            return
        self.end_line()
        self.gap |= node.tag in SPACED
        if node.tag == "table":
            self.add(table_lines(node))
        elif node.tag == "pre":
            self.add(plain_text(node).strip("\n").split("\n"))
        elif node.tag in ("ul", "ol", "menu"):
            self.add(list_lines(node))
        else:
            self.show(node)
        self.end_line()
        self.gap |= node.tag in SPACED


def plain_text(node: Node) -> str:
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else plain_text(c) if c.visible() else "" for c in node.children)


def lines_of(node: Node) -> list[str]:
    inside = Layout()
    inside.show(node)
    inside.end_line()
    return inside.lines


def list_lines(node: Node) -> list[str]:
    """Items behind bullets or numbers, further lines indented; other content as it stands."""
    lines, number = [], 0
    if node.tag == "ol" and re.fullmatch(r"\s*-?\d{1,9}\s*", start := node.attribute("start") or ""):
        number = int(start) - 1
    for child in node.children:
        if isinstance(child, str):
            lines += [text] if (text := _SPACES.sub(" ", child).strip(" ")) else []
        elif child.visible():
            if child.tag != "li":
                around = Node("div")
                around.children.append(child)
                lines += lines_of(around)
                continue
            number += 1
            mark = f"{number}. " if node.tag == "ol" else "- "
            item = lines_of(child) or [""]
            lines += [(mark + item[0]).rstrip(), *(" " * len(mark) + line if line else "" for line in item[1:])]
    return lines


def _span(cell: Node, name: str) -> int:
    digits = re.match(r"\s*0*([0-9]{1,9})", cell.attribute(name) or "")
    return max(1, int(digits[1])) if digits else 1


def table_lines(table: Node) -> list[str]:
    """Rows with their cells in columns as wide as the widest cell; a caption or stray text comes first."""
    rows, other = [], Node("div")
    queue = list(reversed(table.children))
    while queue:
        child = queue.pop()
        if isinstance(child, str) or child.tag not in ("thead", "tbody", "tfoot", "tr", "td", "th"):
            other.children.append(child)
        elif child.visible():
            if child.tag in ("td", "th"):
                if not rows:
                    rows.append([])
                rows[-1].append(child)
            else:
                if child.tag == "tr":
                    rows.append([])
                queue += reversed(child.children)
    cells, covered = [], {}
    for n, row in enumerate(rows):
        cells.append(line := [])
        for cell in row:
            while covered.get(len(line), 0) > n:
                line.append([])
            width, height = _span(cell, "colspan"), _span(cell, "rowspan")
            if height > 1:
                covered.update((column, n + height) for column in range(len(line), min(len(line) + width, MAX_SPAN)))
            line += [lines_of(cell)] + [[]] * (min(width, MAX_SPAN) - 1)
    single = {}
    for row in cells:
        for column, cell in enumerate(row[:-1]):
            single[column] = min(MAX_PADDING, max(single.get(column, 0), max(map(len, cell), default=0)))
    lines = lines_of(other)
    for row in cells:
        for n in range(max(map(len, row), default=0)):
            parts = [(cell[n] if n < len(cell) else "").ljust(single.get(column, 0)) for column, cell in enumerate(row)]
            lines.append("  ".join(parts).rstrip())
    return lines


def render(page: str | None) -> str:
    """The visible text of a page, laid out; empty for a null."""
    return "\n".join(lines_of(parse(page or ""))).strip("\n")


def rendered(pages: DataFrame) -> DataFrame:
    """(page_id, text) per row of ``pages`` (page_id, html). Repeated rows are rendered alike; no rows give none."""
    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(page.as_py()) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page_id", "text"])

    return pages.select("page_id", F.col("html").cast("string")).mapInArrow(
        render_all, f"page_id {pages.schema['page_id'].dataType.simpleString()}, text string")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of a folder's pages."""
    return rendered(read(spark, folder, "pages"))
