"""Selector matching over captured HTML, run inside Spark tasks.

Spark has no HTML parser, and captured pages are rarely well-formed XML, so
the one step that needs Python is turning a page body into the raw matches of
a set of declared fields.  Everything after that (reducing, cleaning, casting,
keying, merging) is done with native column expressions.

A field is declared as data, not as selector text: a path of ``Step`` objects
(tag, id, classes, attribute tests, position among same-tag siblings) joined
by descendant or child combinators, plus what to take from each matched
element.  A ``Scope`` groups fields relative to each element matched by its
own path, giving one record per matched element (listing entries, table rows,
images).

Parsing uses the standard library's ``html.parser`` with a small set of
implied-end-tag rules, so unclosed ``p``/``li``/``td`` and stray end tags
behave as browsers treat them.  Script and style bodies are raw text.  A
document cut off mid-way leaves its open elements running to the end of the
body.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Block-level start tags that end an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote dd div dl dt fieldset figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)

# Start tag -> open tags it ends (list items, table cells and rows, options).
CLOSES_SIBLINGS = {
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "tr": frozenset({"tr", "td", "th"}),
    "td": frozenset({"td", "th"}),
    "th": frozenset({"td", "th"}),
    "option": frozenset({"option"}),
    "thead": frozenset({"thead", "tbody", "tfoot", "tr", "td", "th"}),
    "tbody": frozenset({"thead", "tbody", "tfoot", "tr", "td", "th"}),
    "tfoot": frozenset({"thead", "tbody", "tfoot", "tr", "td", "th"}),
}

# Open elements that stop the search for an element to end implicitly.
BOUNDARY = frozenset({"table", "ul", "ol", "dl", "select", "div", "body", "html", "td", "th", "button"})


class Document:
    """Flat element table of one parsed page, in document order."""

    __slots__ = ("tags", "parents", "attrs", "classes", "starts", "ends", "texts", "nth")

    def __init__(self):
        self.tags: list[str] = []
        self.parents: list[int] = []
        self.attrs: list[dict] = []
        self.classes: list[frozenset] = []
        self.starts: list[int] = []
        self.ends: list[int] = []
        self.texts: list[list[str]] = []
        self.nth: list[int] = []

    def outer_html(self, body: str, el: int) -> str:
        return body[self.starts[el]:self.ends[el]]

    def text(self, el: int) -> str:
        return "".join(self.texts[el])


class _TreeBuilder(HTMLParser):
    def __init__(self, body: str):
        super().__init__(convert_charrefs=True)
        self.body = body
        self.doc = Document()
        self.stack: list[int] = []
        self.counts: list[dict] = [{}]
        self.last_text_owner = -2
        starts = [0]
        pos = body.find("\n")
        while pos >= 0:
            starts.append(pos + 1)
            pos = body.find("\n", pos + 1)
        self.line_starts = starts

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _pop_to(self, depth: int, at: int) -> None:
        while len(self.stack) > depth:
            self.doc.ends[self.stack.pop()] = at
            self.counts.pop()
        self.last_text_owner = -2

    def _implied_close(self, tag: str, at: int) -> None:
        tags = self.doc.tags
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, -1, -1):
                t = tags[self.stack[i]]
                if t == "p":
                    self._pop_to(i, at)
                    break
                if t in BOUNDARY or t == "li":
                    break
        closes = CLOSES_SIBLINGS.get(tag)
        if closes:
            for i in range(len(self.stack) - 1, -1, -1):
                t = tags[self.stack[i]]
                if t in closes:
                    self._pop_to(i, at)
                    break
                if t in BOUNDARY:
                    break

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        raw = self.get_starttag_text() or ""
        self._implied_close(tag, start)
        doc = self.doc
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        counts = self.counts[-1]
        counts[tag] = counts.get(tag, 0) + 1
        el = len(doc.tags)
        doc.tags.append(tag)
        doc.parents.append(self.stack[-1] if self.stack else -1)
        doc.attrs.append(amap)
        doc.classes.append(frozenset(amap.get("class", "").split()))
        doc.starts.append(start)
        doc.ends.append(start + len(raw))
        doc.texts.append([])
        doc.nth.append(counts[tag])
        self.last_text_owner = -2
        if tag not in VOID_TAGS and not raw.endswith("/>"):
            self.stack.append(el)
            self.counts.append({})

    def handle_endtag(self, tag):
        start = self._offset()
        close = self.body.find(">", start)
        end = len(self.body) if close < 0 else close + 1
        for i in range(len(self.stack) - 1, -1, -1):
            el = self.stack[i]
            if self.doc.tags[el] == tag:
                self._pop_to(i, start)
                self.doc.ends[el] = end
                return
        self.last_text_owner = -2

    def handle_data(self, data):
        if not self.stack or not data:
            return
        owner = self.stack[-1]
        texts = self.doc.texts[owner]
        if self.last_text_owner == owner and texts:
            texts[-1] += data
        else:
            texts.append(data)
        self.last_text_owner = owner

    def handle_comment(self, data):
        self.last_text_owner = -2

    def finish(self) -> Document:
        try:
            self.close()
        except Exception:
            pass
        self._pop_to(0, len(self.body))
        return self.doc


def parse(body: str) -> Document:
    """Parse an HTML body into a flat element table; never raises."""
    builder = _TreeBuilder(body)
    try:
        builder.feed(body)
    except Exception:
        pass
    return builder.finish()


@dataclass(frozen=True)
class Step:
    """One compound selector: every given test must hold for the element.

    ``attrs`` holds (name, value) pairs; a value of None only requires the
    attribute to be present.  ``nth`` is the 1-based position among siblings
    with the same tag.  ``child`` makes the step a direct child of the
    previous one instead of any descendant.
    """

    tag: str | None = None
    id: str | None = None
    classes: tuple[str, ...] = ()
    attrs: tuple[tuple[str, str | None], ...] = ()
    nth: int | None = None
    child: bool = False

    def matches(self, doc: Document, el: int) -> bool:
        if self.tag is not None and doc.tags[el] != self.tag:
            return False
        a = doc.attrs[el]
        if self.id is not None and a.get("id") != self.id:
            return False
        if self.classes and not doc.classes[el].issuperset(self.classes):
            return False
        for name, value in self.attrs:
            got = a.get(name)
            if got is None or (value is not None and got != value):
                return False
        if self.nth is not None and doc.nth[el] != self.nth:
            return False
        return True


def sel(*steps: Step) -> tuple[Step, ...]:
    return tuple(steps)


@dataclass(frozen=True)
class Field:
    """A named field: elements matched by any of ``paths``, merged in document order.

    ``take`` is what each matched element yields:
      * ``"text"``  - its direct text nodes joined (entities decoded), one value per element;
      * ``"texts"`` - each direct text node as its own value, blank ones included;
      * ``"html"``  - its outer HTML exactly as captured (entities kept);
      * ``"attr"``  - the value of attribute ``attr``, NULL when absent.
    ``resolve`` makes attribute values absolute against the page URL.
    """

    name: str
    paths: tuple[tuple[Step, ...], ...]
    take: str = "text"
    attr: str | None = None
    resolve: bool = False


@dataclass(frozen=True)
class Scope:
    """One record per element matched by ``path``; ``fields`` are searched inside it."""

    name: str
    path: tuple[Step, ...]
    fields: tuple[Field, ...]


def _path_matches(doc: Document, el: int, path: tuple[Step, ...], root: int) -> bool:
    """Right-to-left match of ``path`` ending at ``el``, staying inside ``root``."""
    k = len(path) - 1
    if not path[k].matches(doc, el):
        return False

    def up(node: int, i: int) -> bool:
        if i < 0:
            return True
        step_child = path[i + 1].child
        p = doc.parents[node]
        while p != -1 and p != root:
            if path[i].matches(doc, p) and up(p, i - 1):
                return True
            if step_child:
                return False
            p = doc.parents[p]
        return False

    return up(el, k - 1)


def _inside(doc: Document, el: int, root: int) -> bool:
    if root == -1:
        return True
    p = doc.parents[el]
    while p != -1:
        if p == root:
            return True
        p = doc.parents[p]
    return False


def select(doc: Document, paths, root: int = -1) -> list[int]:
    """Elements matched by any of ``paths`` within ``root``, in document order."""
    if root >= 0 and any(len(p) == 0 for p in paths):
        return [root]
    out = []
    lo = root + 1 if root >= 0 else 0
    hi = len(doc.tags)
    for el in range(lo, hi):
        if root >= 0 and doc.starts[el] >= doc.ends[root]:
            break
        if root >= 0 and not _inside(doc, el, root):
            continue
        for path in paths:
            if _path_matches(doc, el, path, root):
                out.append(el)
                break
    return out


def _take(doc: Document, body: str, url: str | None, f: Field, els: list[int]) -> list:
    vals: list = []
    if f.take == "text":
        vals = [doc.text(e) for e in els]
    elif f.take == "texts":
        for e in els:
            vals.extend(doc.texts[e])
    elif f.take == "html":
        vals = [doc.outer_html(body, e) for e in els]
    elif f.take == "attr":
        vals = [doc.attrs[e].get(f.attr) for e in els]
        if f.resolve and url is not None:
            vals = [None if v is None else urljoin(url, v) for v in vals]
    else:
        raise ValueError(f"unknown take {f.take!r}")
    return vals


def extract_one(body: str | None, url: str | None, spec) -> list:
    """Matches of each item of ``spec`` (Field or Scope) for one page."""
    if body is None:
        return [None] * len(spec)
    doc = parse(body)
    out = []
    for item in spec:
        if isinstance(item, Scope):
            recs = []
            for el in select(doc, (item.path,)):
                rec = {}
                for f in item.fields:
                    rec[f.name] = _take(doc, body, url, f, select(doc, f.paths, el))
                recs.append(rec)
            out.append(recs)
        else:
            out.append(_take(doc, body, url, item, select(doc, item.paths)))
    return out


def arrow_type(item) -> pa.DataType:
    if isinstance(item, Scope):
        return pa.list_(pa.struct([(f.name, pa.list_(pa.string())) for f in item.fields]))
    return pa.list_(pa.string())


def ddl_type(item) -> str:
    if isinstance(item, Scope):
        inner = ", ".join(f"{f.name}: array<string>" for f in item.fields)
        return f"array<struct<{inner}>>"
    return "array<string>"


# Pages remembered per task: copies of one capture are parsed once in a task.
MEMO_PAGES = 256
# Rows turned into Python objects at a time, whatever Arrow batch size the session uses.
SLICE_ROWS = 256


def batch_extractor(spec, body_col: str = "body", url_col: str = "url"):
    """Build a ``mapInArrow`` function: drops ``body_col``, adds one column per spec item.

    Each Arrow batch is worked through in slices of ``SLICE_ROWS`` rows, so
    the Python objects made from page bodies stay bounded whatever batch
    size the session uses.  Extraction depends only on (url, body), so a
    small per-task memo of recent pages lets repeated copies of a capture be
    parsed once per task instead of once per copy.
    """
    spec = tuple(spec)

    def run(batches):
        memo: dict = {}
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                yield convert(whole.slice(start, SLICE_ROWS), memo)

    def convert(batch, memo):
        names = batch.schema.names
        bodies = batch.column(names.index(body_col)).to_pylist()
        urls = batch.column(names.index(url_col)).to_pylist()
        per_item = [[] for _ in spec]
        for body, url in zip(bodies, urls):
            key = (url, body)
            values = memo.get(key)
            if values is None:
                values = extract_one(body, url, spec)
                if len(memo) >= MEMO_PAGES:
                    memo.clear()
                memo[key] = values
            for i, value in enumerate(values):
                per_item[i].append(value)
        cols = [batch.column(i) for i, n in enumerate(names) if n != body_col]
        fields = [batch.schema.field(i) for i, n in enumerate(names) if n != body_col]
        for item, values in zip(spec, per_item):
            cols.append(pa.array(values, type=arrow_type(item)))
            fields.append(pa.field(item.name, arrow_type(item)))
        return pa.RecordBatch.from_arrays(cols, schema=pa.schema(fields))

    return run
