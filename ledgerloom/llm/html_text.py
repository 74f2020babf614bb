"""Visible text of web pages, laid out as a browser would break it.

A tree is built from the tags, with the elements that HTML lets authors leave
open closed where the next tag implies it.  Rendering walks the tree: hidden
elements are skipped, blocks stand on lines of their own, list items carry
bullets or numbers, and the cells of a table are padded to aligned columns.  A
table with several lines in a cell arranges the page; its cells are blocks.
As in browsers, a cell outside a row opens one, and what stands in a table
but in none of its cells comes before the table.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>(.*?)(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas "
                   "desc defs metadata symbol annotation annotation-xml".split())
# Blocks with an empty line around them, and blocks on lines of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html "
    "legend li main menu nav search section summary tr".split()
)
# Elements that start a line but may stand within a paragraph.
LINES = BLOCKS | frozenset("option optgroup textarea text foreignobject".split())
# Where the parts of a table belong; whatever else is open there ends.
PLACES = {
    "tr": frozenset(["table", "thead", "tbody", "tfoot"]), **dict.fromkeys(("td", "th"), frozenset(["table", "thead", "tbody", "tfoot", "tr"])),
    **dict.fromkeys(("caption", "colgroup", "col", "thead", "tbody", "tfoot"), frozenset(["table"])),
}
ROWS = frozenset("table thead tbody tfoot tr colgroup".split())
CELLS = frozenset("td th caption".split())
# What an opening tag closes, and the elements beyond which it does not look.
CLOSES = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "td", "th", "p", "caption"}, {"table"}), "td": ({"td", "th", "p"}, {"tr", "table"}),
    "th": ({"td", "th", "p"}, {"tr", "table"}), "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    **{t: ({"tr", "td", "th", "p", "thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
}
CLOSES_P = ({"p"}, {"table", "td", "th", "li", "div", "article", "section", "blockquote", "button"})

# Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 512
# Longer cells of a table are not waited for by the columns after them.
WIDEST = 40


class Node:
    __slots__ = ("tag", "shown", "start", "children")

    def __init__(self, tag: str, shown: bool = True, start: int = 1):
        self.tag, self.shown, self.start, self.children = tag, shown, start, []


def _open(tag: str, attributes: str) -> Node:
    shown, start = tag not in HIDDEN, 1
    if attributes.strip(" /"):
        named = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
        style = re.sub(r"\s", "", named.get("style", "")).lower()
        if "hidden" in named or "display:none" in style or "visibility:hidden" in style:
            shown = False
        if tag == "input" or named.get("aria-hidden", "").lower() == "true":
            shown = False
        if tag == "ol" and named.get("start", "").isdecimal():
            start = int(named["start"])
    return Node(tag, shown, start)


def _innermost(stack: list[Node], tags: frozenset) -> int:
    """The depth of the innermost open element with one of the tags, or 0."""
    return next((depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag in tags), 0)


def _place(stack: list[Node], child: Node | str) -> None:
    """Add a child to the open element; in a table outside its cells, only the
    table's own parts and blanks stay, and the rest goes before the table."""
    parent = stack[-1]
    if isinstance(child, str):
        stays = not child.strip()
        if parent.tag in ("svg", "g"):  # drawings show the text of their text elements only
            return
    else:
        stays = child.tag in PLACES
    table = 0 if stays or parent.tag not in ROWS else _innermost(stack, frozenset(["table"]))
    if table:
        stack[table - 1].children.insert(-1, child)
    else:
        parent.children.append(child)


def parse(source: str) -> Node:
    """The tree of a page; text is held as strings among the children."""
    root = Node("html")
    stack = [root]
    at = 0
    for m in TOKEN.finditer(source):
        if m.start() > at:
            _place(stack, html.unescape(source[at : m.start()]))
        at = m.end()
        tag = (m.group(5) or "").lower()
        if not tag:  # a comment, a doctype, or an element whose content is not markup
            if (m.group(1) or "").lower() == "textarea":
                node = _open("textarea", m.group(2))
                node.children.append(html.unescape(m.group(3)))
                _place(stack, node)
            continue
        if m.group(4):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag == "table" or stack[depth].tag in CELLS and tag not in PLACES and tag != "table":
                    break  # an end tag does not reach out of a cell
            continue
        closes, until = CLOSES.get(tag) or (CLOSES_P if tag in BLOCKS else ((), ()))
        if closes:
            depth = len(stack) - 1
            cut = len(stack)
            while depth > 0 and stack[depth].tag not in until:
                if stack[depth].tag in closes:
                    cut = depth
                depth -= 1
            del stack[cut:]
        if tag in PLACES and (depth := _innermost(stack, PLACES[tag])):
            del stack[depth + 1 :]
            if tag in ("td", "th") and stack[-1].tag != "tr":
                row = Node("tr")
                stack[-1].children.append(row)
                stack.append(row)
        elif tag == "table" and (depth := _innermost(stack, CELLS | {"table"})) and stack[depth].tag == "table":
            del stack[depth:]
        if tag == "html":
            continue
        node = _open(tag, m.group(6))
        _place(stack, node)
        if len(stack) < DEEPEST and tag not in VOID and not (m.group(6).endswith("/") and tag not in BLOCKS):
            stack.append(node)
    if at < len(source):
        _place(stack, html.unescape(source[at:]))
    return root


class Page:
    """Lines of text as they grow; ``gap`` is how many breaks are owed."""

    def __init__(self):
        self.parts, self.gap, self.blank, self.indent = [], 0, False, ""

    def text(self, words: str) -> None:
        body = " ".join(words.split())
        if not body:
            self.blank |= bool(words)
            return
        if self.gap or not self.parts:
            self.begin_line()
        elif self.blank or words[0].isspace():
            self.parts.append(" ")
        self.parts.append(body)
        self.gap, self.blank = 0, words[-1].isspace()

    def begin_line(self) -> None:
        """The owed breaks and the indent; a list mark is written once."""
        self.parts += ["\n" * self.gap if self.parts else "", self.indent]
        self.indent = " " * len(self.indent)

    def verbatim(self, line: str) -> None:
        self.broken(1)
        if line.strip():
            self.begin_line()
            self.parts.append(line.rstrip())
            self.gap, self.blank = 1, False
        elif self.parts:
            self.gap = 2

    def broken(self, lines: int) -> None:
        self.gap, self.blank = max(self.gap, lines), False


def _leaves(node: Node, tags: frozenset, stop: str = "table") -> list[Node]:
    """Shown descendants with one of the tags, not those of inner tables."""
    found, waiting = [], list(reversed(node.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, str) or not child.shown:
            continue
        if child.tag in tags:
            found.append(child)
        elif child.tag != stop:
            waiting += reversed(child.children)
    return found


def _table(node: Node, page: Page) -> None:
    for caption in _leaves(node, frozenset(["caption"])):
        _render(caption, page)
        page.broken(1)
    rows = [[render(cell) for cell in _leaves(row, frozenset(["td", "th"]))] for row in _leaves(node, frozenset(["tr"]))]
    if any("\n" in cell for row in rows for cell in row):  # it arranges blocks, not values
        for row in rows:
            for cell in filter(None, row):
                for line in cell.split("\n"):
                    page.verbatim(line)
        return
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], min(len(cell), WIDEST))
    for row in rows:
        if any(row):
            page.verbatim(" | ".join(cell.ljust(width) for cell, width in zip(row, widths)))


def _render(root: Node, page: Page) -> None:
    """Depth first, with a stack of its own: pages may nest without limit."""
    waiting: list = [child for child in reversed(root.children)]
    lists: list[list] = []
    while waiting:
        node = waiting.pop()
        if callable(node):
            node()
            continue
        if isinstance(node, str):
            page.text(node)
            continue
        if not node.shown:
            continue
        tag = node.tag
        if tag == "br":
            page.broken(min(2, page.gap + 1))
            continue
        lines = 2 if tag in SPACED else 1 if tag in LINES else 0
        if lines and not (lists and tag in ("ul", "ol")):
            page.broken(lines)
        elif lines:
            page.broken(1)
        if tag == "table":
            _table(node, page)
            page.broken(2)
            continue
        if tag in ("pre", "textarea"):
            for line in "".join(_strings(node)).strip("\n").split("\n"):
                page.verbatim(line)
            page.broken(lines)
            continue
        before = page.indent
        if tag in ("ul", "ol", "menu"):
            lists.append([tag, node.start])
        elif tag == "li":
            kind = lists[-1] if lists else ["ul", 1]
            mark = f"{kind[1]}. " if kind[0] == "ol" else "- "
            kind[1] += 1
            page.indent = "  " * max(0, len(lists) - 1) + mark

        def close(tag=tag, lines=lines, before=before):
            page.indent = before
            if tag in ("ul", "ol", "menu"):
                lists.pop()
            if lines:
                page.broken(1 if lists else lines)

        waiting.append(close)
        waiting += reversed(node.children)


def _strings(node: Node) -> list[str]:
    found, waiting = [], list(reversed(node.children))
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            found.append(child)
        elif child.tag == "br":
            found.append("\n")
        elif child.shown:
            waiting += reversed(child.children)
    return found


def render(node: Node) -> str:
    page = Page()
    _render(node, page)
    return "".join(page.parts)


def extract_text(pages: DataFrame, id: str = "page_id", source: str = "html") -> DataFrame:
    """``page_id`` and the visible ``text`` of every row.

    A NULL or empty page has an empty text.  Markup that is broken or never
    closed still yields its text.  Repeated rows stay, an empty table gives an
    empty result, and other columns are not read.
    """

    def task(batches):
        for batch in batches:
            texts = [render(parse(page)) if page else "" for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    rows = pages.select(F.col(id).cast("long").alias("page_id"), F.col(source).alias("html"))
    return rows.mapInArrow(task, "page_id long, text string")
