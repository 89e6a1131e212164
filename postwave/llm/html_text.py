"""The text that a reader of a web page sees, laid out as a browser would.

Tags are read and elements opened and closed by the rules of HTML parsing, so
that unclosed paragraphs, list items and cells end where a browser ends them.
Hidden elements give no text; blocks start on lines of their own, list items
get their markers and table cells are aligned in columns.  Visibility comes from
the element's kind and attributes: scripts aren't run and style sheets aren't
applied.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.sources.tables import read_table, spread

SPACES = re.compile(r"[ \t\n\f]+")
MARKUP = re.compile(r"<(?=[a-zA-Z!?/])")
COMMENT_END = re.compile(r"--!?>")
ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s"'>][^\s>]*+)?+)?+"""
ATTRIBUTES = re.compile(ATTRIBUTE)
TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{ATTRIBUTE})*+)>")
# Attributes that matter to the layout.
LAYOUT = re.compile(r"hidden|style|span|start|value|open", re.I)
DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*([a-z-]+)", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*([a-z]+)", re.I)
WHITE_SPACE = re.compile(r"(?:^|;)\s*white-space\s*:\s*([a-z-]+)", re.I)
NUMBER = re.compile(r"\s*([+-]?\d{1,9})")
LONG_REFERENCE = re.compile(r"&#0*([0-9]*);?")

VOID = frozenset("area base basefont bgsound br col embed frame hr img image input keygen link meta param source track wbr".split())
# Their content has no tags; that of the first group is hidden.
RAW_HIDDEN = frozenset("script style title iframe noembed noframes".split())
RAW_SHOWN = frozenset("textarea xmp".split())
HIDDEN = frozenset("template datalist rp audio video canvas annotation annotation-xml".split()) | RAW_HIDDEN
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PREFORMATTED = frozenset("pre listing textarea xmp plaintext".split())
LISTS = frozenset("ul ol menu dir".split())
# Elements that end an open paragraph.
CLOSE_PARAGRAPH = HEADINGS | LISTS | frozenset(
    "address article aside blockquote center details dialog dd div dl dt fieldset figcaption figure footer form header hgroup hr li "
    "listing main nav p plaintext pre search section summary table xmp".split())
BLOCKS = CLOSE_PARAGRAPH | frozenset("caption legend optgroup option".split())
# Blocks with an empty line before and after them.
SPACED = HEADINGS | LISTS | frozenset("blockquote dl figure hr listing p plaintext pre xmp".split())
INDENTS = {"blockquote": 4, "dd": 4, "ul": 2, "menu": 2, "dir": 2, "ol": 3}
SCOPE = frozenset("applet caption table td th marquee object template foreignobject".split())
TABLE_PARTS = {"caption": ("table",), "colgroup": ("table",), "thead": ("table",), "tbody": ("table",), "tfoot": ("table",),
               "tr": ("table", "thead", "tbody", "tfoot"), "td": ("tr",), "th": ("tr",)}
SPECIAL = BLOCKS | SCOPE | frozenset(TABLE_PARTS) | {"button", "select"}
# An item ends the open one of these kinds.
ITEMS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt")}
ITEM_STOPS = SPECIAL - {"address", "div", "p"}
CLOSE_CURRENT = {"option": ("option",), "optgroup": ("option", "optgroup"), "rt": ("rt", "rp"), "rp": ("rt", "rp")}
# Deeper elements become siblings, as in browsers.
MOST_DEPTH = 512
# A longer line in a cell doesn't widen its column, but moves what follows on its row.
MOST_COLUMN_WIDTH = 60
# Columns further right start here, or after what precedes them on their row.
MOST_OFFSET = 400
COLUMN_GAP = "  "


class _Box:
    """Lines of text under construction: those of the page or of a table cell."""

    __slots__ = ("gap", "line", "lines", "marker", "space")

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap, self.space, self.marker = 0, False, ""

    def write(self, text: str, indent: int, pre: bool) -> None:
        if pre:
            for i, part in enumerate(text.split("\n")):
                if i:
                    self.break_line()
                if part:
                    self.put(part, indent)
            return
        text = SPACES.sub(" ", text)
        body = text.strip(" ")
        if text[:1] == " ":
            self.space = True
        if body:
            self.put(" " + body if self.space and self.line else body, indent)
            self.space = text[-1] == " "

    def put(self, text: str, indent: int) -> None:
        if not self.line:
            if self.lines:
                self.lines.extend([""] * self.gap)
            self.gap = 0
            self.line.append(self.marker.rjust(indent))
            self.marker = ""
        self.line.append(text)
        self.space = False

    def end_line(self) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.space = False

    def break_line(self) -> None:
        if self.line:
            self.end_line()
        else:
            self.gap += 1

    def block(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)


class _Element:
    __slots__ = ("block", "box", "count", "gap", "indent", "name", "place", "pre", "rows", "shown", "visible")

    def __init__(self, name: str, parent: _Element | None) -> None:
        self.name, self.block, self.gap, self.count = name, False, 0, 0
        self.rows: list[list] = []
        self.place = (1, 1)
        if parent:
            self.box, self.indent, self.pre = parent.box, parent.indent, parent.pre
            self.shown, self.visible = parent.shown, parent.visible
        else:
            self.box, self.indent, self.pre, self.shown, self.visible = _Box(), 0, False, True, True


def _table_lines(rows: list[list]) -> Iterator[str]:
    """The lines of a table from its rows of cells ``(columns, rows, lines)``."""
    placed, spans, widths = [], [], defaultdict(int)
    for n, row in enumerate(rows):
        column, cells, at = 0, [], 0
        # Columns that cells of earlier rows reach down to, as sorted, separate ranges.
        spans = [x for x in spans if x[2] > n]
        begun = []
        for columns, deep, lines in row:
            while at < len(spans) and spans[at][0] < column + columns:
                column = max(column, spans[at][1])
                at += 1
            cells.append((column, lines))
            widths[column] = max([widths[column], *(len(x) for x in lines if columns == 1 and len(x) <= MOST_COLUMN_WIDTH)])
            if deep > 1:
                begun.append((column, column + columns, min(n + deep, len(rows))))
            column += columns
        placed.append(cells)
        if begun:
            merged: list[tuple[int, int, int]] = []
            for start, end, last in sorted(spans + begun):
                if merged and merged[-1][1:] == (start, last):
                    start = merged.pop()[0]
                merged.append((start, end, last))
            spans = merged
    offsets, at = {}, 0
    for column in sorted(widths):
        offsets[column] = min(at, MOST_OFFSET)
        at += widths[column] + len(COLUMN_GAP) if widths[column] else 0
    for cells in placed:
        for i in range(max((len(lines) for _, lines in cells), default=0)):
            line = ""
            for column, lines in cells:
                if i < len(lines) and lines[i]:
                    line = (line + COLUMN_GAP if line else "").ljust(offsets[column]) + lines[i]
            yield line


class _Page:
    """The open elements of a page, innermost last."""

    def __init__(self) -> None:
        self.open = [_Element("html", None)]
        self.number: dict[str, int] = defaultdict(int)
        # Open formatting elements outlast the blocks around them, up to the cell they are in: whether each hides its text.
        self.formatting: list[dict[str, list[bool]]] = [defaultdict(list)]
        self.hiding = 0

    def text(self, text: str) -> None:
        top = self.open[-1]
        if text and top.shown and top.visible and not self.hiding:
            if "&" in text:
                if "&#" in text:
                    text = LONG_REFERENCE.sub(lambda m: m[0] if len(m[0]) < 12 else f"&#{m[1]};" if len(m[1]) < 9 else "\ufffd", text)
                text = html.unescape(text)
            top.box.write(text, top.indent, top.pre)

    def find(self, names: tuple[str, ...] | frozenset[str], stops: frozenset[str]) -> int:
        """Place of the innermost open element of ``names`` inside the innermost of ``stops``, or 0."""
        if any(self.number[n] for n in names):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].name in names:
                    return i
                if self.open[i].name in stops:
                    break
        return 0

    def close(self, at: int) -> None:
        """Close the element at place ``at``, if that isn't 0, and all inside it."""
        while 0 < at < len(self.open):
            done = self.open.pop()
            self.number[done.name] -= 1
            if done.name in ("td", "th", "caption"):
                self.hiding -= sum(map(sum, self.formatting.pop().values()))
            if not done.shown:
                continue
            if done.name in ("td", "th"):
                done.box.end_line()
                table = next(e for e in reversed(self.open) if e.name == "table")
                table.rows[-1].append((*done.place, done.box.lines))
            elif done.name == "table":
                done.box.block(0)
                for line in _table_lines(done.rows):
                    if line:
                        done.box.put(line, done.indent)
                    done.box.break_line()
            if done.block:
                done.box.block(done.gap)
            if done.name == "li":
                done.box.marker = ""

    def start(self, name: str, attributes: str) -> None:
        found = {}
        if attributes and LAYOUT.search(attributes):
            for key, value in ATTRIBUTES.findall(attributes):
                found.setdefault(key.lower(), html.unescape(value.strip("\"'")) if len(value) < 10_000 else value)
        style = found.get("style", "")
        display = (DISPLAY.findall(style) or ["none" if "hidden" in found or name in HIDDEN else ""])[-1].lower()
        if name == "dialog" and "open" not in found and not DISPLAY.search(style):
            display = "none"

        if name in FORMATTING:
            own = self.formatting[-1][name]
            if name in ("a", "nobr") and own:
                self.hiding -= own.pop()
            own.append(display == "none" or (VISIBILITY.findall(style) or [""])[-1].lower() in ("hidden", "collapse"))
            self.hiding += own[-1]
            return
        if name in CLOSE_PARAGRAPH:
            self.close(self.find(("p",), SCOPE | {"button"}))
        if name in HEADINGS and self.open[-1].name in HEADINGS:
            self.close(len(self.open) - 1)
        if name in ITEMS:
            self.close(self.find(ITEMS[name], ITEM_STOPS))
        while self.open[-1].name in CLOSE_CURRENT.get(name, ()):
            self.close(len(self.open) - 1)
        if name == "button":
            self.close(self.find(("button",), SCOPE))
        if name == "table" and self.open[-1].name in ("table", "tbody", "thead", "tfoot", "tr"):
            self.close(self.find(("table",), frozenset()))
        if name in TABLE_PARTS:
            table = self.find(("table",), frozenset({"template"}))
            if not table:
                return
            context = self.find(TABLE_PARTS[name], frozenset({"table"}))
            if not context:
                self.start("tr", "")
                context = len(self.open) - 1
            self.close(context + 1)
        top = self.open[-1]
        if name in VOID:
            if top.shown and display != "none":
                if name == "br":
                    top.box.break_line()
                elif name == "hr":
                    top.box.block(1)
            return

        if len(self.open) >= MOST_DEPTH and name not in TABLE_PARTS:
            self.close(MOST_DEPTH - 1)
            top = self.open[-1]
        new = _Element(name, top)
        new.shown = top.shown and display != "none"
        if seen := VISIBILITY.findall(style):
            new.visible = seen[-1].lower() == "visible"
        if spacing := WHITE_SPACE.findall(style):
            new.pre = spacing[-1].lower() in ("pre", "pre-wrap", "pre-line", "break-spaces")
        elif name in PREFORMATTED:
            new.pre = True
        if new.shown:
            self._lay_out(new, top, display, found)
        if name in ("td", "th", "caption"):
            self.formatting.append(defaultdict(list))
        self.open.append(new)
        self.number[name] += 1

    def _lay_out(self, new: _Element, parent: _Element, display: str, found: dict[str, str]) -> None:
        name = new.name
        number = lambda key, default: int(m[1]) if (m := NUMBER.match(found.get(key, ""))) else default
        if name in ("td", "th"):
            new.box, new.indent = _Box(), 0
            new.place = (min(max(number("colspan", 1), 1), 1000), number("rowspan", 1) or 65534)
            return
        if name == "tr":
            next(e for e in reversed(self.open) if e.name == "table").rows.append([])
            return
        new.block = name in BLOCKS and not display.startswith("inline") or display in ("block", "flex", "grid", "list-item", "table", "flow-root")
        if new.block:
            nested = name in LISTS and any(self.number[n] for n in LISTS)
            new.gap = int(name in SPACED and not nested)
            new.box.block(new.gap)
        new.indent += INDENTS.get(name, 0)
        if name == "ol":
            new.count = number("start", 1) - 1
        if name == "li" and new.block:
            group = next((e for e in reversed(self.open) if e.name in LISTS), parent)
            group.count = number("value", group.count + 1)
            new.box.marker = f"{group.count}. " if group.name == "ol" else "* "

    def end(self, name: str) -> None:
        if name in FORMATTING:
            own = self.formatting[-1][name]
            if own:
                self.hiding -= own.pop()
        elif name == "br":
            self.start("br", "")
        elif name in HEADINGS:
            self.close(self.find(HEADINGS, SCOPE))
        elif name == "p" and not self.find(("p",), SCOPE | {"button"}):
            self.start("p", "")
            self.close(len(self.open) - 1)
        elif name == "table" or name in TABLE_PARTS:
            self.close(self.find((name,), frozenset({"table", "template"})))
        elif name == "li":
            self.close(self.find(("li",), SCOPE | LISTS))
        elif name in SPECIAL:
            self.close(self.find((name,), SCOPE))
        else:
            self.close(self.find((name,), SPECIAL))


def _script_end(page: str, at: int) -> int:
    """Where a script's end tag begins; one inside a commented script doesn't count."""
    commented = inner = False
    for mark in re.compile(r"<!--|-->|<(/?)script(?=[\s/>])", re.I).finditer(page, at):
        if mark[0] == "<!--":
            commented = True
        elif mark[0] == "-->":
            commented = inner = False
        elif not mark[1]:
            inner = commented
        elif inner:
            inner = False
        else:
            return mark.start()
    return len(page)


def visible_text(page: str) -> str:
    """The visible text of an HTML page, without empty lines at its ends."""
    page = page.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    tree, at, size = _Page(), 0, len(page)
    while at < size:
        mark = MARKUP.search(page, at)
        tree.text(page[at:mark.start() if mark else size])
        if not mark:
            break
        at = mark.start()
        if page.startswith("<!--", at):
            short = re.compile("-?>").match(page, at + 4)
            end = short or COMMENT_END.search(page, at + 4)
            at = end.end() if end else size
            continue
        if not page[at + 1:at + 3].strip("/")[:1].isalpha():
            at = page.find(">", at) + 1 or size
            continue
        tag = TAG.match(page, at)
        if not tag:
            # The page ends inside a tag.
            break
        at, name, attributes = tag.end(), tag[2].lower(), tag[3]
        if name in ("html", "head", "body"):
            continue
        if tag[1]:
            tree.end(name)
            continue
        foreign = tree.number["svg"] or tree.number["math"] or name in ("svg", "math")
        if foreign and attributes.endswith("/"):
            continue
        tree.start(name, attributes)
        if name in PREFORMATTED and page.startswith("\n", at) and name != "xmp":
            at += 1
        if name == "plaintext":
            tree.text(page[at:].replace("&", "&amp;"))
            break
        if name in RAW_HIDDEN or name in RAW_SHOWN:
            if name == "script":
                end = _script_end(page, at)
            else:
                found = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
                end = found.start() if found else size
            if name in RAW_SHOWN:
                tree.text(page[at:end] if name == "textarea" else page[at:end].replace("&", "&amp;"))
            tree.close(len(tree.open) - 1)
            at = end
    tree.close(1)
    box = tree.open[0].box
    box.end_line()
    return "\n".join(box.lines)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The id and the visible ``text`` of each row of ``pages``; null for a null page.  Other columns are ignored."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if page is None else visible_text(page) for page in batch["page"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], [id_col, "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("page")).mapInArrow(extract, f"`{id_col}` {kind}, text string")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spread(read_table(spark, table_dir, "pages")))
