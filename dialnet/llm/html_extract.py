"""Extract the main text of web pages by wrapper induction.

Pages of one host share a layout.  Each page is reduced to its skeleton, the tree
of its containers and blocks with repeated siblings as one node, and aligned with
its host's reference skeleton by simple tree matching.  A block whose text stays
the same at its place while the pages differ is template; the others fill slots
for content.  What a container's own name gives away (navigation, adverts,
comments and the like) is left out on every page.

A skeleton is written as one line per node, ``parent label``, in page order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.llm.common import broadcast_if_small, stored
from dialnet.sources.tables import read_table

# Elements that hold blocks, elements that are one block, and elements without text for readers.
CONTAINERS = frozenset("body div article section main nav header footer aside form ul ol dl table figure details dialog menu center".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre blockquote figcaption address summary hr legend fieldset option".split())
HIDDEN = frozenset("head title script style noscript template iframe object svg math canvas select button textarea audio video".split())
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("nav header footer aside form dialog menu".split())
# Words in a class, id or role that name something beside the main text.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice notices
pagination popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A tag that a cut-off page ends in.
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")

# A text is template if it stands at its place on more than this share of its
# host's different pages, and a place is if its different texts are at most this
# share of all texts there.
TEMPLATE_SHARE = 0.1
# Chance repeats weigh more on small hosts: there a text must stand on over half of
# the pages, or on more than this many.
SURE_PAGES = 5


class _PageParser(HTMLParser):
    """Collects the skeleton and the text blocks of a page, tolerating bad nesting."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[int, str]] = [(-1, "html")]
        self.open = [(0, "html")]
        self.n_open: Counter[str] = Counter()
        self.hidden: list[str] = []
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.block: str | None = None
        self.known: dict[tuple[int, str], int] = {}

    def child(self, label: str) -> int:
        """The node below the innermost container that all its children of this label share."""
        key = self.open[-1][0], label
        if key not in self.known:
            self.known[key] = len(self.nodes)
            self.nodes.append(key)
        return self.known[key]

    def end_block(self, following: str | None = None) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.child(self.block) if self.block else self.open[-1][0], text))
        self.text, self.block = [], following

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":  # whatever the page's head left open ends here
            self.hidden = []
        if self.hidden or tag in HIDDEN:
            if tag in HIDDEN:
                self.hidden.append(tag)
        elif tag in CONTAINERS:
            self.end_block()
            # Classes of a body or an article tell about the page ("comments-open"), not the element.
            names = "" if tag == "body" or tag in MAIN else " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            words = {w.lower() for w in NAME_PART.findall(names)} & ASIDE_WORDS
            self.open.append((self.child(".".join([tag, *sorted(words)])), tag))
            self.n_open[tag] += 1
        elif tag in BLOCKS:
            self.end_block(tag)
        elif tag == "br":
            self.text.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                while self.hidden.pop() != tag:
                    pass
        elif tag in BLOCKS:
            self.end_block()
        elif tag in CONTAINERS:
            self.end_block()
            while self.n_open[tag]:
                closed = self.open.pop()[1]
                self.n_open[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)


def parse_page(html: str | None) -> tuple[str, list[int], list[str]]:
    """The skeleton, and the node and text of every block, in page order."""
    parser = _PageParser()
    parser.feed(CUT_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    skeleton = "\n".join(f"{parent} {label}" for parent, label in parser.nodes)
    return skeleton, [node for node, _ in parser.blocks], [text for _, text in parser.blocks]


def _tree(skeleton: str) -> tuple[list[str], list[list[int]]]:
    """Labels and child lists."""
    lines = [line.split(" ", 1) for line in skeleton.split("\n")]
    children: list[list[int]] = [[] for _ in lines]
    for node, (parent, _) in enumerate(lines):
        if int(parent) >= 0:
            children[int(parent)].append(node)
    return [label for _, label in lines], children


@lru_cache(maxsize=4096)
def align(skeleton: str, reference: str) -> tuple[int, ...]:
    """For each node of ``skeleton`` the reference node it matches, or -1.

    Simple tree matching: two nodes match if their labels do, and their children
    are matched in order so that most nodes match overall.
    """
    labels, children = _tree(skeleton)
    other_labels, other_children = _tree(reference)
    # All pairs of nodes that could match, parents before their children.
    pairs = [(0, 0)] if labels[0] == other_labels[0] else []
    for a, b in pairs:
        pairs += [(x, y) for x in children[a] for y in other_children[b] if labels[x] == other_labels[y]]
    # For each, the size of its best matching and the children matched in it.
    matchings: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
    for a, b in reversed(pairs):
        rows, columns = children[a], other_children[b]
        best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
        for i, x in enumerate(rows):
            for j, y in enumerate(columns):
                size = matchings[x, y][0] if (x, y) in matchings else 0
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size)
        chosen, i, j = [], len(rows), len(columns)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                chosen.append((rows[i], columns[j]))
        matchings[a, b] = 1 + best[-1][-1], chosen

    matched = [-1] * len(labels)
    todo = pairs[:1]
    while todo:
        a, b = todo.pop()
        matched[a] = b
        todo += matchings[a, b][1]
    return tuple(matched)


@lru_cache(maxsize=4096)
def places(skeleton: str, reference: str) -> tuple[int, ...]:
    """For each node its matched reference node or, without one, a negative number for its path."""
    paths: list[int] = []
    for line in skeleton.split("\n"):
        parent, label = line.split(" ", 1)
        paths.append(xxhash.xxh64_intdigest(label, paths[int(parent)] if paths else 0))
    return tuple(m if m >= 0 else -2 - (path >> 2) for m, path in zip(align(skeleton, reference), paths))


def _text_key(place: int, text: str) -> int:
    """A signed 64-bit hash of a text at a place."""
    return xxhash.xxh64_intdigest(f"{place} {text}") - (1 << 63)


@lru_cache(maxsize=4096)
def _roles(skeleton: str) -> tuple[tuple[str, ...], bool]:
    """The role of each node by its own and its ancestors' names, and whether the page marks an article.

    A node is ``aside`` of the main text, ``direct`` if it is a marked article or a
    block right below one, ``inside`` if it is deeper in one, or else ``outside``.
    """
    roles: list[str] = []
    articles = set()
    for node, line in enumerate(skeleton.split("\n")):
        parent, label = line.split(" ", 1)
        tag, *words = label.split(".")
        above = roles[int(parent)] if roles else "outside"
        if above == "aside" or tag in ASIDE or words:
            roles.append("aside")
        elif tag in MAIN:
            articles.add(node)
            roles.append("direct")
        elif above == "outside":
            roles.append("outside")
        else:
            roles.append("direct" if int(parent) in articles and tag in BLOCKS else "inside")
    return tuple(roles), bool(articles)


PARSED = "skeleton string, n_nodes int, nodes array<int>, blocks array<string>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, skeleton, n_nodes, nodes, blocks) for every page."""

    @F.pandas_udf(f"struct<{PARSED.replace(' ', ':').replace(',:', ',')}>")
    def parse(texts: pd.Series) -> pd.DataFrame:
        rows = [parse_page(html) for html in texts]
        return pd.DataFrame([(s, s.count("\n") + 1, n, b) for s, n, b in rows], columns=["skeleton", "n_nodes", "nodes", "blocks"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*://([^/?#]*)", 1))
    return pages.select("page_id", "url", host.alias("host"), parse("html").alias("_page")).select("page_id", "url", "host", "_page.*")


def induce_templates(parsed: DataFrame) -> DataFrame:
    """(host, reference, fixed_places, fixed_texts): the reference skeleton and what is template.

    Counts are of different pages, so copies of one page don't make it template.
    Nor do cut-off copies: a host has a template only if at least two of its pages
    have texts of their own.
    """

    @F.pandas_udf("struct<page:long,texts:array<struct<place:long,text:long>>>")
    def placed_texts(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for rows in columns:
            yield pd.DataFrame([_placed_texts(*row) for row in zip(*rows)], columns=["page", "texts"])

    # The skeleton that most pages have, the fullest of these.
    references = stored(parsed.groupBy("host", "n_nodes", "skeleton").agg(F.count("*").alias("n")).groupBy("host")
                        .agg(F.max(F.struct("n", "n_nodes", "skeleton"))["skeleton"].alias("reference")), "reference-skeletons")
    texts = (parsed.where(F.size("blocks") > 0).join(broadcast_if_small(references), "host")
             .select("host", placed_texts("skeleton", "reference", "nodes", "blocks").alias("t"))
             .select("host", "t.page", F.inline("t.texts")))
    counts = stored(texts.distinct().groupBy("host", "place", "text").agg(F.count("*").alias("n"), F.min("page").alias("page")), "placed-texts")
    # Place -1 stands for the whole page.
    pages = stored(counts.where("place = -1").select("host", F.col("n").alias("pages")), "host-pages")
    common = F.col("n") > F.greatest(F.least(F.col("pages") / 2, F.lit(SURE_PAGES)), TEMPLATE_SHARE * F.col("pages"))
    judged = counts.where("place != -1").join(broadcast_if_small(pages), "host").withColumn("common", common)
    differing = judged.where("not common").groupBy("host").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a != b").select("host")
    fixed_texts = judged.where("common").groupBy("host").agg(F.collect_list("text").alias("fixed_texts"))
    fixed_places = (judged.groupBy("host", "place").agg((F.count("*") <= TEMPLATE_SHARE * F.sum("n")).alias("fixed"))
                    .where("fixed").groupBy("host").agg(F.collect_list("place").alias("fixed_places")))
    return references.join(differing, "host").join(fixed_places, "host", "left").join(fixed_texts, "host", "left")


def _placed_texts(skeleton: str, reference: str, nodes, blocks) -> tuple[int, list[dict[str, int]]]:
    """A hash of the whole page, and the different texts at each place."""
    place = places(skeleton, reference)
    found = {(place[node], _text_key(place[node], text)) for node, text in zip(nodes, blocks)}
    return _text_key(-1, "\n".join(blocks)), [{"place": p, "text": t} for p, t in [(-1, 0), *found]]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Blocks are joined by a line break, white space within them is one space.
    Null and empty pages, and pages without main text, give an empty text.  What
    stands directly in a page's marked article is never taken for template, and
    what is deeper in it only if its place holds the same text on most pages of
    the host.  On hosts without a template, only the marked article is main text.
    Pages without an address share a host.  Repeated rows each keep their row.
    """
    parsed = stored(parse_pages(pages), "parsed-pages")
    templates = stored(induce_templates(parsed), "page-templates")

    @F.pandas_udf("string")
    def main_text(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for rows in columns:
            yield pd.Series([_main_text(*row) for row in zip(*rows)], dtype=object)

    return (parsed.join(broadcast_if_small(templates), "host", "left")
            .select("page_id", "url", main_text("skeleton", "nodes", "blocks", "reference", "fixed_places", "fixed_texts").alias("text")))


def _main_text(skeleton: str, nodes, blocks, reference: str | None, fixed_places, fixed_texts) -> str:
    roles, marked = _roles(skeleton)
    if reference is None:
        return "\n".join(text for node, text in zip(nodes, blocks) if roles[node] in ("direct", "inside") or roles[node] == "outside" and not marked)
    place = places(skeleton, reference)
    fixed, texts = (set(() if x is None else x) for x in (fixed_places, fixed_texts))
    kept = []
    for node, text in zip(nodes, blocks):
        role = roles[node]
        if role == "direct" or role == "inside" and place[node] not in fixed:
            kept.append(text)
        # Beside a marked article only the slots of the host's layout are content.
        elif role == "outside" and (not marked or place[node] >= 0) and place[node] not in fixed and _text_key(place[node], text) not in texts:
            kept.append(text)
    return "\n".join(kept)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
