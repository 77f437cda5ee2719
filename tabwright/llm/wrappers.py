"""Main text of web pages by wrapper induction.

A page is read as a tree of its text blocks.  Pages that mark their text with
``article`` or ``main`` are cut to it; of other pages every block counts, wherever
it lies.  Every page's tree is then aligned with short pages of the same host and
layout by simple tree matching.  Nodes of a short page whose text is the same in
most pages are the host's template and are left out; nodes that vary, and those
that only some pages have, are slots and are kept.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.scratch import stored, widened

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body br caption center dd details div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
             "tbody td tfoot th thead tr ul".split())
CLOSED_BY_ITSELF = {"li": {"ul", "ol"}, "td": {"tr"}, "th": {"tr"}, "tr": {"table"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
FRAMES = set("article center div main section table tbody td tr".split())
# Elements, and words in class, id or role, that never hold main text.
ASIDE = set("aside button dialog footer form head iframe menu nav noscript script select style svg template textarea "
            "title".split())
_WORDS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|menu|modal|"
          r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|share|sharing|sidebar|"
          r"social|sponsor\w*|subscribe|toolbar|widget)")
_PLACES = (r"(?:[_-](?:area|articles|bar|block|body|bottom|box|buttons?|cards?|container|content|form|inner|items?|left|links?|list|"
           r"posts|right|section|signup|slot|stories|thread|top|unit|wrap|wrapper|\d+))*")
# The last word of a name says what it is: a share-price is no share button.
ASIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_WORDS}{_PLACES}(?:$|\s)", re.I)
_BLANK = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")
# Fewer pages with the same line may as well be versions of one text.
LEAST_PAGES = 3
SHORT_PAGES = 2  # with which the pages of a layout are aligned
DEEPEST = 60  # blocks nested deeper count as lying side by side


class Node:
    __slots__ = ("name", "tag", "aside", "items")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]] = ()):
        named = " ".join(v for k, v in attributes if v and k in ("class", "id", "role"))
        self.tag, self.items = tag, []
        self.name = f"{tag}.{_DIGITS.sub('', named.split()[0])}" if named.strip() else tag
        self.aside = tag in ASIDE or any(k == "hidden" for k, _ in attributes) or bool(
            named and tag not in ("html", "body", "main") and ASIDE_NAMES.search(named))

    def elements(self) -> list[Node]:
        return [i for i in self.items if isinstance(i, Node) and not i.aside]

    def outline(self, depth: int = 0) -> list[tuple[int, str, str | None]]:
        """The blocks below in page order: depth, tag, and for a line of text the line.

        Blocks start and end a line; white space within one becomes one blank.
        """
        found: list[tuple[int, str, str | None]] = [(depth, self.tag, None)]
        run: list[str] = []

        def end(at: int) -> None:
            line = _BLANK.sub(" ", "".join(run)).strip()
            run.clear()
            if line:
                found.append((min(at, DEEPEST) + 1, "", line))

        pending = [(self, depth, iter(self.items))]
        while pending:
            node, at, items = pending[-1]
            for item in items:
                if isinstance(item, str):
                    run.append(item)
                elif not item.aside and not (item.tag == "header" and node.tag in ("#page", "html", "body")):
                    inner = at
                    if item.tag in BLOCKS:
                        end(at)
                        inner = at + 1
                        if item.tag not in VOID:
                            found.append((min(inner, DEEPEST), item.tag, None))
                    pending.append((item, inner, iter(item.items)))
                    break
            else:
                pending.pop()
                if node.tag in BLOCKS or not pending:
                    end(at)
        return found


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("#page")]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS and tag != "br":
            self._close("p", {"button", "td", "th", "li", "div", "article", "section"})
        if tag in CLOSED_BY_ITSELF:
            self._close(tag, CLOSED_BY_ITSELF[tag])
        node = Node(tag, attrs)
        self.open[-1].items.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path"):
            self.open.pop()

    def handle_endtag(self, tag):
        self._close(tag, set())

    def _close(self, tag: str, within: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_data(self, data):
        self.open[-1].items.append(data)


def parse(html: str | None) -> Node:
    """A tree for any input; unclosed and misplaced tags are tolerated."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree.open[0]


def main_outline(root: Node) -> list[tuple[int, str, str | None]]:
    """The blocks of the page's ``article`` and ``main`` elements, else of the whole page."""
    pending, articles = [root], []
    for node in pending:
        if node.tag in ("article", "main"):
            articles.append(node)
        else:
            pending.extend(node.elements())
    if not articles:
        return root.outline()
    return [(0, "#page", None), *(block for node in articles for block in node.outline(1))]


class Block:
    """A node of the tree that an outline describes; ``at`` is its place in it."""

    __slots__ = ("tag", "line", "at", "inner")

    def __init__(self, tag: str, line: str | None, at: int):
        self.tag, self.line, self.at, self.inner = tag, line, at, []


def tree_of(depths: list[int], tags: list[str], lines: list[str | None]) -> Block:
    path: list[Block] = []
    for at, (depth, tag, line) in enumerate(zip(depths, tags, lines, strict=True)):
        block = Block(tag, line, at)
        del path[depth:]
        if path:
            path[-1].inner.append(block)
        path.append(block)
    return path[0]


def match_trees(a: Block, b: Block) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the largest matching of two trees that keeps order and depth.

    Returns its weight and the pairs of lines with equal text.  Matched blocks have
    the same tag and weigh one, equal text ten, so constant lines find each other.
    """
    if a.tag != b.tag:
        return 0, []
    if a.line is not None:
        return (10, [(a.at, b.at)]) if a.line == b.line else (1, [])
    above: list[tuple[int, list]] = [(0, [])] * (len(b.inner) + 1)
    for left in a.inner:
        row = [(0, [])]
        for j, right in enumerate(b.inner):
            best = max(above[j + 1], row[j], key=lambda m: m[0])
            if left.tag == right.tag:
                size, pairs = match_trees(left, right)
                if above[j][0] + size > best[0]:
                    best = (above[j][0] + size, [*above[j][1], pairs] if pairs else above[j][1])
            row.append(best)
        above = row
    size, found = above[-1]
    return size + 1, [pair for pairs in found for pair in pairs]


def layout(root: Node) -> str:
    """The names of the frames that divide the page, down to those that hold text elements."""
    names, pending = set(), [root]
    for node in pending:
        inner = node.elements()
        frames = [n for n in inner if n.tag in FRAMES or n.tag in ("html", "body")]
        if len(frames) == len(inner) or node.tag in ("#page", "html", "body"):
            names.update(n.name for n in frames if n.tag in FRAMES)
            pending.extend(frames)
    return " ".join(sorted(names))


def read_pages(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace ``html`` by ``_host``, ``_layout`` and the page's outline: ``_depths``, ``_tags`` and ``_lines``.

    Pages without a host have an empty one.
    """
    keep = [c for c in pages.columns if c != html]
    host = F.lower(F.regexp_extract(url, r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    made = {"_layout": "string", "_depths": "array<int>", "_tags": "array<string>", "_lines": "array<string>"}

    def run(batches):
        for batch in batches:
            found = {name: [] for name in made}
            for page in batch.column(len(keep) + 1):
                root = parse(page.as_py())
                for name, value in zip(made, (layout(root), *zip(*main_outline(root), strict=True)), strict=True):
                    found[name].append(value)
            kinds = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found.values(), kinds)], [*keep, "_host", *made])

    return pages.select(*keep, F.coalesce(host, F.lit("")).alias("_host"), html).mapInArrow(
        run, widened(pages.drop(html), _host="string", **made))


def short_pages(read: DataFrame) -> DataFrame:
    """Of each host's layouts the ``SHORT_PAGES`` different pages with the fewest blocks, as ``_short``."""
    pages = read.where("_host != ''").select("_host", "_frames", F.size("_tags").alias("_size"), "_content")
    order = Window.partitionBy("_host", "_frames").orderBy("_size", "_content")
    chosen = pages.distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SHORT_PAGES)
    outline = F.struct("_n", "_depths", "_tags", "_lines")
    return (read.join(F.broadcast(chosen.drop("_size")), ["_host", "_frames", "_content"])
            .groupBy("_host", "_frames", "_n").agg(F.min(outline).alias("_outline"))
            .groupBy("_host", "_frames").agg(F.sort_array(F.collect_list("_outline")).alias("_short")))


def aligned(read: DataFrame) -> DataFrame:
    """Add ``_same``: which lines of each page have the text of a node of a short page
    that they are aligned with, as (place in the page, short page, place there)."""
    # Stored, the short pages have a known size, so that Spark sends small ones to every task.
    joined = read.join(stored(short_pages(read), "short-pages", compression="zstd"), ["_host", "_frames"], "left")
    keep = [c for c in joined.columns if c != "_short"]
    kind = pa.list_(pa.struct([("line", pa.int32()), ("page", pa.int32()), ("node", pa.int32())]))

    def run(batches):
        known: dict[tuple, list[Block]] = {}
        for batch in batches:
            place = {name: batch.schema.get_field_index(name) for name in ("_host", "_frames", "_depths", "_tags", "_lines", "_short")}
            out = []
            for i in range(batch.num_rows):
                row = {name: batch.column(at)[i] for name, at in place.items()}
                group = (row["_host"].as_py(), row["_frames"].as_py())
                if group not in known:
                    if len(known) >= 1000:  # trees held at a time
                        known.clear()
                    known[group] = [tree_of(s["_depths"], s["_tags"], s["_lines"]) for s in row["_short"].as_py() or []]
                tree = tree_of(*(row[c].as_py() for c in ("_depths", "_tags", "_lines"))) if known[group] else None
                out.append([{"line": line, "page": number, "node": node}
                            for number, short in enumerate(known[group]) for node, line in match_trees(short, tree)[1]])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(out, kind)], [*keep, "_same"])

    return joined.select(*keep, "_short").mapInArrow(run, widened(
        joined.select(*keep), _same="array<struct<line int, page int, node int>>"))


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host's layouts: ``_host``, ``_frames`` and ``_template``, the constant nodes.

    A node of a short page is constant when more than half of the layout's pages,
    and at least ``LEAST_PAGES``, have its text in the place aligned with it.
    Pages with the same text count once, so copies of a page don't make it a template.
    """
    nodes = F.array_sort(F.transform("_same", lambda s: F.struct(s["page"].alias("page"), s["node"].alias("node"))))
    pages = pages.where("_host != ''").select("_host", "_frames", "_content", nodes.alias("_nodes")).distinct()
    totals = pages.groupBy("_host", "_frames").agg(F.count("*").alias("_pages"))
    counts = pages.select("_host", "_frames", F.explode("_nodes").alias("_node")).groupBy("_host", "_frames", "_node").agg(
        F.count("*").alias("_n")).where(F.col("_n") >= LEAST_PAGES)
    return (counts.join(totals, ["_host", "_frames"]).where(2 * F.col("_n") > F.col("_pages"))
            .groupBy("_host", "_frames").agg(F.collect_list("_node").alias("_template")))


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and its ``n_chars``.

    Every page is read once, and every page of a host counts for its templates.
    Pages without a host, and layouts with few pages, keep all their lines.  Null
    or empty pages have an empty text.  Columns ``text`` and ``n_chars`` are replaced.
    """
    pages = pages.drop(*{"text", "n_chars"} - {html})
    keep = [c for c in pages.columns if c != html]
    # The names of the caller's columns stay out of the way until the end.
    plain = pages.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)), F.col(url).alias("url"), F.col(html).alias("html"))
    read = stored(read_pages(plain).drop("url"), "page-outlines", compression="zstd")
    read = read.withColumn("_frames", F.xxhash64("_layout")).withColumn("_content", F.xxhash64("_lines"))
    same = stored(aligned(read).drop("_depths", "_tags", "_layout"), "page-alignments", compression="zstd")
    # Stored, the templates have a known size: small ones go to every task, large ones are joined by layout.
    known = stored(templates(same), "page-templates")
    constant = F.transform(F.filter("_same", lambda s: F.array_contains("_template", F.struct(s["page"], s["node"]))), lambda s: s["line"])
    slots = F.when(F.col("_template").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda _, i: ~F.array_contains(constant, i)))
    return same.join(known, ["_host", "_frames"], "left").select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(keep)), F.array_join(slots, "\n").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
