"""Main text of web pages, by a style tree of each site.

Pages of a host are laid over each other: nodes with the same path of tags, classes
and ids count as one. A node's importance is the entropy of what the pages show in
it, as own text or as sequence of child elements: 0 if always the same, 1 if always
new. A branch of a page counts as its most important node. Branches of low importance
are removed from each page, besides those that say what they are, such as menus.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.tables import stored
from stationlab.runtime import bounded_broadcast, load_table

EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                        "strike strong sub sup time tt u var wbr".split())
#: Elements that end when another one of the same group begins in the same parent.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})
MAIN_TAGS = frozenset(("article", "main"))
FURNITURE_TAGS = frozenset("head title script style noscript template nav footer aside form button select textarea iframe "
                           "object svg canvas dialog menu".split())
FURNITURE_NAMES = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navbar navigation "
                            "breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent notice popup modal "
                            "newsletter subscribe social share sharing related comment comments disqus".split())
HEADER_NAMES = frozenset(("header", "masthead"))
#: Names of parts that often hold article elements of their own, after the main one.
FOLLOWING_NAMES = frozenset("related comment comments disqus".split())
ARTICLE_WORDS = frozenset("post posts entry article articles story stories".split())
#: Words that make compounds with the names above, such as site-header or ad-slot; "has" or "no" don't.
COMPOUND_WORDS = ARTICLE_WORDS | frozenset(
    "site page main top bottom left right upper lower primary secondary global sticky fixed mobile desktop box bar slot "
    "block unit area section widget list item items link links icon icons button buttons form thread body text container "
    "wrapper wrap inner div gpt google".split())


#: Paths, 8 bytes each, that are sent to all tasks.
MOST_PATHS = 1_000_000
#: Nodes that fewer different pages of a host have say nothing about it.
FEWEST = 5


@lru_cache(maxsize=50_000)
def part_named(name: str) -> str:
    """What a class or id says of its part: "header", "following", "furniture", or nothing."""
    words = {word for word in re.split("[-_]+", name) if word and not word[0].isdigit()}
    said = words & FURNITURE_NAMES
    if not said or not words <= said | COMPOUND_WORDS:
        return ""
    if said <= HEADER_NAMES:
        return "" if words & ARTICLE_WORDS else "header"
    return "following" if said & FOLLOWING_NAMES else "furniture"


class Node:
    """An element: its path as a number, its parent's place, tag and names, own text and the tags of its children."""

    __slots__ = ("path", "parent", "tag", "names", "texts", "children")

    def __init__(self, path: int, parent: int, tag: str, names: list[str]) -> None:
        self.path, self.parent, self.tag, self.names, self.texts, self.children = path, parent, tag, names, [], []

    def shown(self) -> str:
        return " ".join("".join(self.texts).split())


class Page(HTMLParser):
    """Nodes of a page, and its text in pieces that know their node.

    A piece is (place of its node, text), or None where a block begins or ends.
    Time and memory grow with the length of a page, however deep its elements lie.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.nodes, self.pieces = [Node(0, -1, "", [])], []
        # Open elements, and the places among them of each tag.
        self.open, self.places = [("", 0)], defaultdict(list)
        self.feed(html or "")
        self.close()

    def end(self, place: int) -> None:
        if any(tag not in INLINE_TAGS for tag, _ in self.open[place:]):
            self.pieces.append(None)
        for tag, _ in self.open[place:]:
            self.places[tag].pop()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.pieces.append((self.open[-1][1], " "))
        if tag in EMPTY_TAGS:
            return
        if tag not in INLINE_TAGS:
            if self.places["p"]:
                self.end(self.places["p"][0])
            for group in SIBLINGS:
                if tag in group and self.open[-1][0] in group:
                    self.end(len(self.open) - 1)
            self.pieces.append(None)
        parent = self.open[-1][1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id")).lower().replace("/", " ").split()
        step = f"{self.nodes[parent].path}/{'.'.join([tag, *names])}"
        path = int.from_bytes(blake2b(step.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)
        self.nodes[parent].children.append(tag)
        self.nodes.append(Node(path, parent, tag, names))
        self.places[tag].append(len(self.open))
        self.open.append((tag, len(self.nodes) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            self.end(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        self.nodes[self.open[-1][1]].texts.append(data)
        self.pieces.append((self.open[-1][1], data))

    def features(self) -> Iterator[tuple[int, bool, int]]:
        """Path, whether it is about text, and a digest of what stands there, for every node."""
        for node in self.nodes[1:]:
            if shown := node.shown():
                yield node.path, True, crc32(shown.encode(errors="replace"))
            if node.children:
                yield node.path, False, crc32(" ".join(node.children).encode())

    def text(self, unimportant: set[int]) -> str:
        """Blocks outside branches of unimportant paths only, white space made single, a line for each."""
        around = set()  # nodes with an article or main element inside
        telling = set()  # nodes that are important, or have such a node inside
        for place in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[place]
            if node.tag in MAIN_TAGS or place in around:
                around.add(node.parent)
            if place in telling or node.path not in unimportant and (node.children or node.shown()):
                telling.update((place, node.parent))
        kept, main, main_seen = [True], [False], False
        for place, node in enumerate(self.nodes[1:], 1):
            tag, parent = node.tag, node.parent
            named = set(map(part_named, node.names)) if tag not in ("html", "body", "main") else set()
            if place in around:
                named &= {"following"} if main_seen else set()
            furniture = (tag in FURNITURE_TAGS or (tag == "header" or "header" in named) and not main[parent]
                         or not named.isdisjoint(("furniture", "following")))
            main.append(main[parent] or tag in MAIN_TAGS)
            main_seen = main_seen or main[-1]
            kept.append(kept[parent] and not furniture and (main[-1] or place in around or place in telling))
        blocks, block = [], []
        for piece in [*self.pieces, None]:
            if piece is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif kept[piece[0]]:
                block.append(piece[1])
        return "\n".join(filter(None, blocks))


def different_pages(pages: DataFrame) -> DataFrame:
    """Host and html of ``pages``, with copies on the same host taken once.

    Only pages that have copies are grouped, so the others stay where they are read.
    """
    keyed = pages.select("host", "html", F.xxhash64("html").alias("digest"))
    copied = stored(keyed.groupBy("host", "digest").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "copied-pages")
    single = keyed.join(copied, ["host", "digest"], "left_anti")
    first = keyed.join(copied, ["host", "digest"], "left_semi").groupBy("host", "digest").agg(F.first("html").alias("html"))
    return single.select("host", "html").union(first.select("host", "html"))


def unimportant_paths(pages: DataFrame, least: float) -> DataFrame:
    """Return host and ``path`` of the nodes of each host's style tree whose importance is below ``least``.

    ``pages`` has host and html. Copies of a page count once. A node that fewer than
    five different pages have has importance 1.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, pages_with = Counter(), Counter()
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                features = [(host, *f) for f in Page(html.as_py()).features()]
                found.update(features)
                # A page counts for a node with one of the things it shows there.
                pages_with.update({f[:3]: f for f in features}.values())
            hosts, paths, texts, shown = zip(*found) if found else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.int64()), pa.array(texts, pa.bool_()),
                 pa.array(shown, pa.int64()), pa.array(found.values(), pa.int64()),
                 pa.array([pages_with[f] for f in found], pa.int64())],
                names=["host", "path", "is_text", "shown", "n", "pages"])

    seen = (different_pages(pages)
            .mapInArrow(count, "host string, path long, is_text boolean, shown long, n long, pages long")
            .groupBy("host", "path", "is_text", "shown").agg(F.sum("n").alias("n"), F.sum("pages").alias("pages")))
    total = F.sum("n")
    entropy = F.when(F.sum("pages") >= FEWEST, 1 - F.sum(F.col("n") * F.log("n")) / (total * F.log(total))).otherwise(F.lit(1.0))
    nodes = seen.groupBy("host", "path", "is_text").agg(entropy.alias("importance"))
    return nodes.groupBy("host", "path").agg(F.max("importance").alias("importance")).where(F.col("importance") < least).select("host", "path")


def extract_text(pages: DataFrame, least: float = 0.5) -> DataFrame:
    """Return page_id, url and ``text`` for every row of ``pages`` (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments go by their tags, classes and ids; an article or main element
    stays, whatever the elements around it are called; everything else stays if its importance on its host is ``least`` or more.
    A null html counts as empty, pages without a readable url share a host, and a
    page without main text has an empty one. Other columns are left out.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"))
    text = F.udf(lambda html, paths: Page(html).text(set(paths or ())), "string", useArrow=True)
    paths = stored(unimportant_paths(hosted, least), "unimportant-paths")
    by_host = paths.groupBy("host").agg(F.collect_list("path").alias("paths"))
    # Few paths go to the pages. Else pages meet them by host, and Spark splits the hosts that have most pages.
    return (hosted.join(bounded_broadcast(by_host, MOST_PATHS, bound_by=paths), "host", "left")
            .select("page_id", "url", text("html", "paths").alias("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages and its length."""
    return extract_text(load_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
