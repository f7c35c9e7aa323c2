"""Main text of web pages by tag-path ratios.

Text nodes of a page are grouped by their path of tags from the root. A path whose nodes are long and rich in
punctuation holds prose; one whose nodes are short and bare holds menus and labels. Both ratios are smoothed over
neighbouring paths, fused and compared with a threshold. The nodes of the chosen paths are the article, with what stands
between them; an <article> or <main> around most of them sets its ends. Lists of links are left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.llm.words import slices

# Elements whose content is never text of the page.
SILENT = {x: re.compile(rf"</{x}\s*>", re.I) for x in "script style noscript template textarea title iframe svg select object".split()}
# A comment, a tag or another declaration; one that never ends takes the rest of the page. Quotes count where a value begins.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S | re.I)
DEEPEST = 128  # open elements; those within count as part of the last
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
OTHER = frozenset("nav header footer aside form menu button dialog head".split())
MENUS = frozenset("nav footer menu button dialog".split())  # hold no article, however much of the page they are
NAMED_OTHER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|newsletter|popup|modal|comments?(?:list|form|area)?|disqus|repl(?:y|ies)"
    r"|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|related|share|social|widget)(?:$|[\s_-])", re.I)
TITLE_NAMES = re.compile(r"(?:entry|post|article|story|content)[_-]header", re.I)
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？、]")


Element = tuple[str, int]  # tag and number
Node = tuple[tuple[Element, ...], str, bool]  # open elements, text, and whether a block ended before it


def text_nodes(html: str) -> tuple[list[Node], set[Element]]:
    """All pieces of page text, and the elements that look like menus, notices and the like."""
    path: list[Element] = []
    nodes: list[Node] = []
    other: set[Element] = set()
    at, number, apart, here = 0, 0, True, ()
    while at < len(html):
        found = TOKEN.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text:
            here = here if len(here) == len(path) and here[-1:] == tuple(path[-1:]) else tuple(path)
            nodes.append((here, unescape(text), apart))
            apart = False
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in SILENT and not found["close"]:
            if not (tag == "svg" and found["attributes"].endswith("/")):
                end = SILENT[tag].search(html, at)
                at = end.end() if end else len(html)
            continue
        if not tag:
            continue
        apart = apart or tag not in INLINE
        if found["close"]:
            open_tags = [t for t, _ in path]
            if tag in open_tags:
                del path[len(path) - 1 - open_tags[::-1].index(tag):]
        elif tag not in VOID and len(path) < DEEPEST:
            tags = [t for t, _ in path]
            if tag in ENDS_PARAGRAPH and "p" in tags:
                last = len(tags) - 1 - tags[::-1].index("p")
                if all(t in INLINE for t in tags[last + 1:]):
                    del path[last:]
            elif tag in ("li", "tr", "td", "th", "dd", "dt", "option") and tags and tags[-1] == tag:
                path.pop()
            number += 1
            path.append((tag, number))
            names = TITLE_NAMES.sub("", CAMEL.sub("-", " ".join("".join(x) for x in NAMES.findall(found["attributes"]))))
            if tag not in ("html", "body", "article", "main") and (tag in OTHER and not (tag == "header" and "article" in tags) or NAMED_OTHER.search(names)):
                other.add((tag, number))
    return nodes, other


def smooth(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def prose_paths(nodes: list[Node], threshold: float) -> set[str]:
    """Paths of tags whose fused ratios reach the threshold."""
    paths: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text, _ in nodes:
        if size := len(text.strip()):
            ratio = paths["/".join(t for t, _ in path)]
            ratio[0] += size
            ratio[1] += len(PUNCTUATION.findall(text))
            ratio[2] += 1
    if not paths:
        return set()
    chars, marks, count = np.array(list(paths.values()), float).T
    score = smooth(chars / count) * (1 + smooth(marks / count)) * chars
    return {name for name, x in zip(paths, score, strict=True) if x >= threshold * score.mean()}


def without_others(nodes: list[Node], other: set[Element], threshold: float) -> list[Node]:
    """Nodes outside menus, notices and the like. An element around the article is none of these, whatever its name:
    one that holds the largest <article> or <main>, or nine tenths of the prose."""
    if not other:
        return nodes
    chosen, within, total, outside = prose_paths(nodes, threshold), defaultdict(int), 0, 0
    for path, text, _ in nodes:
        if "/".join(t for t, _ in path) in chosen:
            size = len(text.strip())
            total += size
            outside += 0 if other.intersection(path) else size
            for element in path:
                within[element] += size
    around = {e for e in other if e[0] not in MENUS and total and 10 * within[e] >= 9 * total}
    article = max((e for e in within if e[0] in ("article", "main")), key=within.__getitem__, default=None)
    if article and within[article] >= outside:
        path = next(path for path, _, _ in nodes if article in path)
        around.update(path[:path.index(article)])
    hidden, kept, apart = other - around, [], False
    for path, text, begins in nodes:
        apart = apart or begins
        if hidden.isdisjoint(path):
            kept.append((path, text, apart))
            apart = False
    return kept


def link_lists(nodes: list[Node]) -> set[Element]:
    """Elements with three links or more that hold nine tenths of their text."""
    total, linked, links = defaultdict(int), defaultdict(int), defaultdict(set)
    for path, text, _ in nodes:
        if size := len(text.strip()):
            link = next((e for e in path if e[0] == "a"), None)
            for element in path:
                total[element] += size
                if link:
                    linked[element] += size
                    links[element].add(link)
    return {e for e, x in links.items() if len(x) >= 3 and 10 * linked[e] >= 9 * total[e]}


def main_text(html: str | None, threshold: float = 0.5) -> str:
    """The article of one page; empty if the page has none."""
    nodes = without_others(*text_nodes(html or ""), threshold)
    chosen = prose_paths(nodes, threshold)
    within: dict[tuple[str, int], int] = defaultdict(int)
    depth: dict[tuple[str, int], int] = {}
    for path, text, _ in nodes:
        if "/".join(t for t, _ in path) in chosen:
            for i, element in enumerate(path):
                within[element] += len(text.strip())
                depth[element] = i
    most = max(within.values(), default=0)
    around = max((e for e, n in within.items() if 4 * n >= 3 * most), key=depth.__getitem__, default=None)
    if around:
        path = next(path for path, _, _ in nodes if around in path)
        above = path[:depth[around] + 1]
        around = next((e for e in reversed(above) if e[0] in ("article", "main")), None) or next(
            (e for e in reversed(above) if e[0] not in INLINE and e[0] not in ENDS_PARAGRAPH - {"article", "div", "main", "section"}), around)
    prose = ["/".join(t for t, _ in path) in chosen for path, _, _ in nodes]
    first, last = 0, -1
    if around and around[0] not in ("article", "main"):
        places = [i for i, (_, text, _) in enumerate(nodes) if prose[i] and text.strip()]
        first, last = places[0], places[-1]
        while first and (not nodes[first - 1][1].strip() or any(t in HEADINGS for t, _ in nodes[first - 1][0])):
            first -= 1
    lists, out, apart = link_lists(nodes), [], False
    for i, (path, text, begins) in enumerate(nodes):
        apart = apart or begins
        if (around is None or around in path or first <= i <= last) and (
                prose[i] or lists.isdisjoint(path) or any(t in HEADINGS for t, _ in path)):
            out.append((" " if apart else "") + text)
            apart = False
    return " ".join("".join(out).split())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """`pages` with its main text in `text_col`, which takes the place of a column of that name.

    The text keeps all words of the article in page order but for lists of links, with character references decoded and
    one space between blocks. A null, empty or article-less page has an empty text. Each page is worked on alone, in the
    task that reads it.
    """
    others = [c for c in pages.columns if c != text_col]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            texts = pa.array([main_text(x) for x in batch[html_col].to_pylist()], pa.string())
            keep = [c for c in others if c != html_col]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), texts], [*keep, text_col])

    schema = pages.select(*[c for c in others if c != html_col], F.lit("").alias(text_col)).schema
    return pages.select(*others).mapInArrow(extract, schema)
