"""Main text of web pages, by the style tree of each site.

The pages of one host are merged into a tree of element paths. A path whose content or layout hardly
differs from page to page carries little of its own, and is cut from every page. What pages say about
themselves (element names, classes, roles) decides where a host has too few pages to tell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.files import stored
from fundscope.sources.tables import read_table

LEAST_PAGES = 10  # pages that must have a path before its importance counts
IMPORTANT = 0.5
LONG_PATH = 2000  # characters; a longer path is shortened to its hash before it grows on
LAYOUT_SHARE = 0.2  # weight of layout against content in the importance of a path

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.I)
# Elements whose content is not markup; all are skipped up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "object", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "math", "semantics", "mstyle", "mrow", "mi", "mn", "mo", "mtext", "mfrac", "msqrt", "mroot", "msub", "msup", "msubsup", "munder", "mover", "munderover"}
NOISE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
MAIN = {"article", "main"}
WHOLE = {"html", "body", *MAIN}  # their names tell what the page has, not what they are
# "with-sidebar" and "comments-open" say what an element has, too.
NOISE_WORDS = (
    r"(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed|s)?|promo(?:tion)?|menu|nav(?:igation|bar)?|breadcrumbs?|sidebar"
    r"|footer|cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|comments?|replies"
    r"|disqus|widget|toolbar|pagination|pager|copyright|contentinfo|complementary|search)"
)
NOISE_NAME = re.compile(rf"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-]){NOISE_WORDS}(?:$|[\s_-](?!(?:open|closed)\b))", re.I)
# Inside an article such words are often its subject, so a class must be one, with no more than a kind of box behind it.
NOISE_CLASS = re.compile(
    rf"(?:^|\s){NOISE_WORDS}(?:[_-](?:{NOISE_WORDS}|area|bar|block|box|buttons?|container|form|icons?|items?|links?|list|panel|posts?|section|slot|stories|thread|unit|wrapper))*(?:$|\s)", re.I)
HEADER_NAME = re.compile(r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:header|masthead|topbar)(?:$|[\s_-])", re.I)
# A start tag ends an open element of these kinds, unless one of the containers stands between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "select"}


class Block(NamedTuple):
    path: str  # elements and classes from the root, without inline ones
    text: str
    noise: bool
    main: bool


class _Element:
    __slots__ = ("children", "doubted", "main", "name", "named", "noise", "path")

    def __init__(self, name: str, path: str, noise: bool, named: bool, main: str, doubted: bool):
        self.name, self.path, self.children = name, path, []
        self.noise, self.named = noise, named  # noise at all, and by no more than a class, id or role
        self.main, self.doubted = main, doubted  # the marked element around, and whether that stands in noise by name


def _opened(name: str, attributes: str, parent: _Element) -> _Element:
    noise, named, main, doubted = parent.noise, parent.named, parent.main, parent.doubted
    if name in MAIN:
        if not main and named:
            noise, named, doubted = False, False, True
        main = name
    sure = noise and not named or name in NOISE or name == "header" and not parent.main
    label = ""
    if attributes:
        found = {(a or h).lower(): v.strip("\"'") for a, v, h in ATTRIBUTE.findall(attributes)}
        label = (found.get("class", "") or found.get("id", "")).replace("/", " ")
        names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
        hidden = "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", ""), re.I)
        sure = sure or bool(hidden)
        # An article inside an article is a comment or the like, and its name counts.
        if name not in WHOLE or parent.main == "article":
            if parent.main == "article":
                named = named or bool(NOISE_CLASS.search(f"{found.get('class', '')} {found.get('role', '')}"))
            else:
                named = named or bool(NOISE_NAME.search(names) or not parent.main and HEADER_NAME.search(names))
    noise, named = sure or named, named and not sure
    if name in INLINE:
        return _Element(name, parent.path, noise, named, main, doubted)
    parent.children.append(name)
    above = parent.path if len(parent.path) < LONG_PATH else f"/{_key(parent.path):x}"
    return _Element(name, f"{above}/{name}.{label}" if label else f"{above}/{name}", noise, named, main, doubted)


def _settled(blocks: list[Block], doubted: list[bool]) -> list[Block]:
    """Blocks of marked elements in noise by name are noise if the page has another article, or more text elsewhere."""
    if not any(doubted):
        return blocks
    inside = sum(len(b.text) for b, d in zip(blocks, doubted) if d and not b.noise)
    others = [b for b, d in zip(blocks, doubted) if not d and not b.noise]
    if any(b.main for b in others) or sum(len(b.text) for b in others) > inside:
        return [b._replace(noise=b.noise or d) for b, d in zip(blocks, doubted)]
    return blocks


def parse(html: str) -> tuple[list[Block], list[tuple[str, str]]]:
    """The text blocks of a page in order, and ``(path, layout)`` of its elements with children.

    Broken markup is read as browsers do: missing end tags are implied, stray ones ignored.
    """
    stack, text, blocks, layouts, doubted = [_Element("", "", False, False, "", False)], [], [], [], []
    opened: Counter[str] = Counter()  # open elements by name

    def flush() -> None:
        if text and (joined := " ".join("".join(text).split())):
            top = next(e for e in reversed(stack) if e.name not in INLINE)
            blocks.append(Block(top.path, joined, top.noise, bool(top.main)))
            doubted.append(top.doubted)
        text.clear()

    def close(depth: int) -> None:
        if any(e.name not in INLINE for e in stack[depth:]):
            flush()
        for element in stack[depth:]:
            opened[element.name] -= 1
            if element.children:
                layouts.append((element.path, " ".join(element.children)))
        del stack[depth:]

    def open_at(names: set[str], stops: set[str]) -> int:
        if not any(opened[name] for name in names):
            return 0
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in names:
                return depth
            if stack[depth].name in stops:
                break
        return 0

    def add(part: str) -> None:
        top = stack[-1]
        if part and not (top.noise and top.name in INLINE and not next(e for e in reversed(stack) if e.name not in INLINE).noise):
            text.append(unescape(part) if "&" in part else part)

    at, last = 0, html.rfind(">") + 1  # no tag ends after this, so none is looked for
    while token := TOKEN.search(html, at, last):
        add(html[at : token.start()])
        at = token.end()
        if token[0].startswith("<!--") and not token[0].endswith("-->"):
            at = len(html)
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            if depth := open_at({name}, set()):
                close(depth)
            continue
        if name in VOID:
            if name == "hr":
                flush()
            elif name == "br":
                text.append(" ")
            continue
        if name in RAW:
            if not token[3].endswith("/"):
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name not in INLINE:
            if depth := open_at({"p"}, CONTAINERS | {"td", "th", "button"}):
                close(depth)
            if name in ENDS and (depth := open_at(ENDS[name], CONTAINERS)):
                close(depth)
            flush()
        stack.append(_opened(name, token[3], stack[-1]))
        opened[name] += 1
    add(html[at:].partition("<!--")[0])
    close(1)
    flush()
    return _settled(blocks, doubted), layouts


def main_text(blocks: list[Block], dull: set[int]) -> str:
    """Join the blocks that are neither noise by name nor on a dull path; inside the article, if one is marked.

    Articles of a site often share their headings. Within a marked article a dull path therefore only goes
    if all that its parent holds is dull, and never for the article as a whole.
    """
    if dull:
        flat = [_key(b.path) in dull for b in blocks]
        lively = set()
        for block, bare in zip(blocks, flat):
            above = block.path
            while not bare and above and above not in lively:
                lively.add(above)
                above = above.rpartition("/")[0]
        blocks = [b for b, bare in zip(blocks, flat) if not bare or _in_article(above := b.path.rpartition("/")[0]) and (above in lively or _is_article(above))]
    kept = [b for b in blocks if not b.noise]
    marked = [b for b in kept if b.main]
    return " ".join(b.text for b in marked or kept)


def _is_article(path: str) -> bool:
    return path.rpartition("/")[2].partition(".")[0] == "article"


def _in_article(path: str) -> bool:
    return "/article" in path and any(step.partition(".")[0] == "article" for step in path.split("/"))


def _key(value: str) -> int:
    return xxhash.xxh64_intdigest(value) - (1 << 63)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The main content of each page, and what it has at each path: the path itself (kind 0), its texts (1), the layout around it (2)."""
    for batch in batches:
        contents, rows, ends = [], [], [0]
        for html in batch.column("html"):
            blocks, layouts = parse(html.as_py() or "")
            around = dict(layouts)
            found = {(_key(b.path), 1, _key(b.text)) for b in blocks}
            for path in {b.path for b in blocks}:
                found |= {(_key(path), 0, 0), (_key(path), 2, _key(around.get(path.rpartition("/")[0], "")))}
            rows += sorted(found)
            ends.append(len(rows))
            contents.append(_key(main_text(blocks, set())))
        columns = zip(*rows) if rows else ((), (), ())
        kinds = (pa.int64(), pa.int32(), pa.int64())
        features = pa.StructArray.from_arrays([*map(pa.array, columns, kinds)], ["path", "kind", "feature"])
        features = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), features)
        yield pa.RecordBatch.from_arrays([batch.column("site"), pa.array(contents, pa.int64()), features], ["site", "content", "features"])


def dull_paths(pages: DataFrame) -> DataFrame:
    """``(site, dull)``: the paths of every site that carry little of their own.

    Pages of a site with the same main content, judged by names alone, count as one page: copies of an
    article say nothing about its paths. With m pages at a path, a text that n of them share has entropy
    log n / log m. Content importance is one less the mean entropy of the distinct texts; layout
    importance is the entropy of the layouts around the path.
    """
    features = "features array<struct<path: bigint, kind: int, feature: bigint>>"
    single = (
        pages.where("site is not null").select("site", "html").mapInArrow(_features, f"site bigint, content bigint, {features}")
        .groupBy("site", "content").agg(F.min("features").alias("features"))
    )
    counts = single.select("site", F.inline("features")).groupBy("site", "path", "kind", "feature").agg(F.count("*").alias("n"))
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    n, m = F.col("n"), F.log("m")
    paths = counts.groupBy("site", "path").agg(
        F.max(of(0, n)).alias("m"), F.avg(of(1, F.log(n))).alias("shared"), F.sum(of(2, n * F.log(n))).alias("alike")
    )
    importance = (1 - LAYOUT_SHARE) * (1 - F.col("shared") / m) + LAYOUT_SHARE * (1 - F.col("alike") / (F.col("m") * m))
    return paths.where((F.col("m") >= LEAST_PAGES) & (importance < IMPORTANT)).groupBy("site").agg(F.collect_list("path").alias("dull"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dull = batch.column("dull")
        texts = [main_text(parse(html.as_py() or "")[0], set(paths.as_py() or ())) for html, paths in zip(batch.column("html"), dull)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the main text of every page, an empty string if it has none.

    Null or empty html gives an empty text. Pages without a readable url belong to no site and are
    judged by element names alone. Repeated rows each get their text. Bytes that are no UTF-8 become U+FFFD.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    known = pages.select("page_id", "url", F.make_valid_utf8("html").alias("html"), F.xxhash64(F.lower(F.try_parse_url("url", F.lit("HOST")))).alias("site"))
    known = known.withColumn("site", F.when(F.try_parse_url("url", F.lit("HOST")).isNotNull(), F.col("site")))
    # Stored, so that its size is known when the join is planned: a small table goes to the pages, not they to it.
    dull = stored(dull_paths(known), "dull")
    return known.join(dull, "site", "left").select("page_id", "url", "html", "dull").mapInArrow(
        _texts, f"page_id {kind}, url string, text string"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
