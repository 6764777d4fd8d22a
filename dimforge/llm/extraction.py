"""Main text of web pages by wrapper induction.

Pages of one host with the same layout are printed from the same template. The
block tree of every page is aligned with that of one page of its layout by simple
tree matching. A text that stands in the same node on nearly all pages belongs to
the template, and every other text fills a slot.
What fills the slots is content, except where an element or its name shows a
menu, advert or the like. A heading, paragraph, cell or list item that all pages
share is content too where others beside it vary, as labels and recurring lines
of articles do. Article and main elements are only a hint: they choose the text
where there is no other page to compare with.
"""

from __future__ import annotations

import itertools
import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import arrow_schema
from dimforge.llm.dom import Block, align, read
from dimforge.sources.tables import checkpoint_dir, work_dir

#: A text on this share of a layout's different pages belongs to the template.
TEMPLATE_SHARE = 0.9
#: Fewer different pages don't tell a template: they may be versions of one article.
FEWEST_PAGES = 3
OUTSIDE = frozenset(("head", "nav", "footer", "aside", "form", "dialog", "menu"))
#: Words in a class, id or role that show that a block isn't part of the article.
OUTSIDE_NAMES = frozenset((
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo",
    "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "recommended", "related", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
))
#: Words that say nothing about a block's purpose beside one of OUTSIDE_NAMES.
NEUTRAL_NAMES = frozenset((
    "area", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "container", "content", "even", "form", "header", "holder", "inner", "item", "items", "js", "left",
    "links", "list", "main", "odd", "outer", "post", "posts", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap", "wrapper",
))
#: How deep the blocks lie that tell layouts apart. Deeper ones vary with the article.
LAYOUT_DEPTH = 3
#: Elements that are lines of the group around them; every other block is a group of its own.
LINES = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "figcaption", "blockquote", "pre"))

#: What is kept of each text run of a page.
PIECE = ("node", "part", "linked", "article", "text")
#: So many pages' texts are handed on together.
PAGES_A_STEP = 5000
#: A page's blocks in page order: how deep each lies, and a hash of its name, class, id and role.
TREE = "struct<depths: array<int>, names: array<long>>"


def outside(block: Block, in_article: bool = False) -> bool:
    """Whether the element or its name shows that it holds no article text.

    An article has a header of its own, and names its sections after what they
    are about. So a block in it is outside only if its whole class or role says
    so; elsewhere its whole id may say so too.
    """
    if block.tag in OUTSIDE or (not in_article and block.tag == "header"):
        return True
    return any(
        not words.isdisjoint(OUTSIDE_NAMES) and words <= OUTSIDE_NAMES | NEUTRAL_NAMES
        for name, words in block.labels.items() if not (in_article and name == "id")
    )


def _digest(*parts: bytes) -> bytes:
    return blake2b(b"\0".join(parts), digest_size=8).digest()


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "big", signed=True)


def take_apart(html: str | None) -> tuple[int, list[dict], dict]:
    """A hash of a page's layout, its text runs in order, and its tree, without menus and the like.

    The layout is the set of groups, with their names, down to ``LAYOUT_DEPTH``
    and outside articles. Each text run has:

    ``node``: the block it stands in, by its place in the tree. ``part``: the
    group that the text is a line of, 0 for the page itself. ``linked``:
    whether most of the block's text is in links. ``article``: whether an
    article or main element is around it.
    """
    found: list[dict] = []
    groups, layout = 0, set()
    depths, names = [], []
    waiting: list[tuple] = [(read(html), b"", 0, False, 0)]
    while waiting:
        block, path, part, article, depth = waiting.pop()
        if isinstance(block, str):
            found.append({"node": depth, "part": part, "linked": article[0], "article": article[1], "text": block})
            continue
        node = len(depths)
        depths.append(depth)
        names.append(_number(_digest(block.tag.encode(), *(n.encode() for n in sorted(block.names)))))
        linked = block.linked * 2 > sum(len(x) for x in block.content if isinstance(x, str))
        inner: list[tuple] = []
        run: list[str] = []
        for piece in [*block.content, None]:
            if isinstance(piece, str):
                run.append(piece)
                continue
            if text := " ".join("".join(run).split()):
                inner.append((text, path, part, (linked, article), node))
            run = []
            if piece is not None and not outside(piece, article):
                below = _digest(path, piece.tag.encode(), *(n.encode() for n in sorted(piece.names)))
                line = piece.tag in LINES
                if not line:
                    groups += 1
                    if not article and depth < LAYOUT_DEPTH:
                        layout.add(below)
                inner.append((piece, below, part if line else groups, article or piece.tag in ("article", "main"), depth + 1))
        waiting += reversed(inner)
    return _number(_digest(*sorted(layout))), found, {"depths": depths, "names": names}


def pack_pages(pages: list[tuple[int | None, str | None, list[dict], dict]]) -> bytes:
    """Id, url, text runs and tree of pages from one template as one compressed value: what they share is stored about once."""
    rows = [(page_id, url, [[p[name] for name in PIECE] for p in pieces], tree["depths"], tree["names"]) for page_id, url, pieces, tree in pages]
    return zlib.compress(json.dumps(rows, ensure_ascii=False, separators=(",", ":")).encode())


def unpack_pages(packed: bytes) -> Iterator[tuple[int | None, str | None, list[dict], dict, list[int]]]:
    """The pages of ``pack_pages``, each with the hashes of its texts."""
    for page_id, url, pieces, depths, names in json.loads(zlib.decompress(packed)):
        texts = [_signed(xxhash.xxh64_intdigest(p[-1].encode(), 42)) for p in pieces]
        yield page_id, url, [dict(zip(PIECE, p, strict=True)) for p in pieces], {"depths": depths, "names": names}, texts


def _signed(number: int) -> int:
    return number - 2**64 if number >= 2**63 else number


def grow(tree: dict) -> list[Block]:
    """The blocks of a tree in page order; the first one is its root."""
    blocks: list[Block] = []
    above: list[Block] = []
    for depth, name in zip(tree["depths"], tree["names"], strict=True):
        block = Block(name)
        del above[depth:]
        if above:
            above[-1].blocks.append(block)
        above.append(block)
        blocks.append(block)
    return blocks


def marks(tree: dict, typical: dict, nodes: list[int], texts: list[int]) -> list[int | None]:
    """What each text of a page (a hash, and the node it stands in) is called on all pages aligned with the ``typical`` one.

    Null for texts in nodes that the typical page lacks.
    """
    ours, theirs = grow(tree), grow(typical)
    place = {id(block): i for i, block in enumerate(theirs)}
    matched = {id(a): place[id(b)] for a, b in align(ours[0], theirs[0])}
    at = [matched.get(id(ours[node])) for node in nodes]
    return [None if i is None else _number(_digest(b"%d %d" % (i, text))) for i, text in zip(at, texts, strict=True)]


def main_text(pieces: list[dict], constant: list[bool] | None = None, alone: bool = True) -> str:
    """The content among a page's pieces, joined by single spaces; empty if there is none.

    ``constant`` tells which of them belong to the template. A page is
    ``alone`` if too few others of its layout can be compared with it. Article elements are no hint
    if a single group beside them has over twice their text.
    """
    slots = pieces
    if constant:
        told = [*zip(pieces, constant, strict=True)]
        varying = {p["part"] for p, same in told if p["part"] and not p["linked"] and not same}
        slots = [p for p, same in told if not same or (p["part"] in varying and not p["linked"])]
    inside, beside = 0, Counter()
    for p in slots:
        if p["article"]:
            inside += len(p["text"])
        elif not p["linked"]:
            beside[p["part"]] += len(p["text"])
    hinted = inside > 0 and 2 * inside >= max(beside.values(), default=0)
    if alone and hinted:
        chosen = [p for p in slots if p["article"]]
    else:
        chosen = [p for p in slots if not p["linked"] or (p["article"] and hinted)]
    return " ".join(p["text"] for p in chosen or [p for p in pieces if p["article"]])


def host_of(url: str = "url"):
    """What stands between the first "://" of a url and the next "/", "?" or "#", in lower case; else empty."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1)), F.lit(""))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """For every ``host`` and ``layout``: its ``typical`` tree, and ``template``, the marks of its constant texts.

    ``pages`` has ``host``, ``layout``, ``tree``, and ``nodes`` and ``texts`` of
    the text runs. All pages count, copies of one once. ``alone`` says that the
    layout has too few different pages for a template. A template is no longer
    than a page.
    """
    keys = ["host", "layout"]
    checkpoint_dir(pages.sparkSession)
    different = pages.where(F.size("texts") > 0).withColumn("page", F.xxhash64("texts"))
    typical = different.groupBy(*keys).agg(F.min_by("tree", F.struct("page", "tree")).alias("typical"), F.count_distinct("page").alias("n_pages")).checkpoint()
    fields = "host string, layout long, page long, marks array<long>"
    schema = arrow_schema(fields)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("tree", "typical", "nodes", "texts"))
            found = [sorted({m for m in marks(*row) if m is not None}) for row in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("host", "layout", "page")), pa.array(found, schema.field("marks").type)], schema=schema)

    several = typical.where(F.col("n_pages") >= FEWEST_PAGES)
    aligned = different.dropDuplicates([*keys, "page"]).join(several, keys).select(*keys, "page", "tree", "typical", "nodes", "texts").mapInArrow(compare, fields)
    counted = aligned.select(*keys, F.explode("marks").alias("mark")).groupBy(*keys, "mark").agg(F.count("*").alias("n"))
    constant = counted.join(several.select(*keys, "n_pages"), keys).where(F.col("n") >= TEMPLATE_SHARE * F.col("n_pages"))
    template = constant.groupBy(*keys).agg(F.collect_list("mark").alias("template"))
    return typical.join(template, keys, "left").select(*keys, "typical", "template", (F.col("n_pages") < FEWEST_PAGES).alias("alone"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row.

    Null, empty and text-free pages have an empty text. Pages without a host
    are compared by layout alone. Repeated rows are kept. The pages' trees and
    texts are written to the session's shared folder, so that each page is read
    once. Pages of one layout that are read together are also written and
    shuffled together, compressed as one.
    """
    packed_fields = "host string, layout long, pages binary"
    tree_fields = f"host string, layout long, tree {TREE}, nodes array<int>, texts array<long>"
    fields = "page_id long, url string, text string"
    packed_schema, tree_schema, schema = arrow_schema(packed_fields), arrow_schema(tree_fields), arrow_schema(fields)

    def in_steps(rows: Iterator[tuple], form: pa.Schema) -> Iterator[pa.RecordBatch]:
        for step in itertools.batched(rows, PAGES_A_STEP):
            columns = zip(*step, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, form, strict=True)], schema=form)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = defaultdict(list)
            for page_id, url, host, html in zip(*(batch.column(n).to_pylist() for n in ("page_id", "url", "host", "html")), strict=True):
                layout, pieces, tree = take_apart(html)
                alike[host, layout].append((page_id, url, pieces, tree))
            yield from in_steps(((*key, pack_pages(pages)) for key, pages in alike.items()), packed_schema)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        yield from in_steps((
            (host, layout, tree, [p["node"] for p in pieces], texts) for host, layout, pages in packed for _, _, pieces, tree, texts in unpack_pages(pages)
        ), tree_schema)

    def main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for packed, typical, template, alone in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                known = set(template or ())
                for page_id, url, pieces, tree, texts in unpack_pages(packed):
                    constant = [m in known for m in marks(tree, typical, [p["node"] for p in pieces], texts)] if known else None
                    yield page_id, url, main_text(pieces, constant, alone is not False)

    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    written = f"{work_dir(spark, 'pages')}/apart"
    rows.withColumn("host", host_of()).select("page_id", "url", "host", "html").mapInArrow(prepare, packed_fields).write.parquet(written)
    apart = spark.read.schema(packed_fields).parquet(written)
    wrappers = induce_wrappers(apart.mapInArrow(trees, tree_fields))
    found = apart.join(wrappers, ["host", "layout"], "left").select("pages", "typical", "template", "alone")
    return found.mapInArrow(lambda batches: in_steps(main_texts(batches), schema), fields)
