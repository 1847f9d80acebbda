"""Main text of web pages.

A page's markup is cut into text blocks, without menus, forms, adverts and the like. Where the
markup names the article, only its blocks are looked at. Every page is then compared with the
pages of nearest URL path on the same host that are no copies: the blocks are aligned by longest
common subsequence, and what they share is the site's frame and goes. Articles also share passages
by chance or as quotes, so they lose only what most articles of the site share, and only at their ends.
"""

import html
import re
from collections import Counter, defaultdict
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.columns import private_name, stored
from wattlake.llm.url_rules import host_of, path_of

# Pages that share more of their blocks than this, and differ in numbers only, are copies: a date or a counter changed.
COPY_SHARE = 0.8
# What a copy leaves of a page is less than this share of what another page of the site leaves.
COPY_REST = 0.2
# Articles that share more of their text than this are versions of one, which say nothing about the frame.
VERSION_SHARE = 0.5
# Blocks belong to the frame of a site's articles if more than this share of them, and at least so many, have them in common.
FRAME_SHARE = 0.5
FRAME_ARTICLES = 5

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.DOTALL | re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var wbr br img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FRAME = frozenset("head nav header footer aside form dialog menu button".split())
_ARTICLE = frozenset(("article", "main"))
_NEVER_FRAME = frozenset("html body main h1 h2 h3 h4 h5 h6".split())
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Whole classes, ids and roles of the parts of a page around its article; "_" counts as "-".
_FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer gdpr menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot comment-body comment-form comment-list comments-area comments-section cookie-banner "
    "cookie-consent cookie-notice disqus-thread main-menu main-nav main-navigation nav-menu newsletter-signup page-footer "
    "post-navigation related-articles related-posts search-form share-buttons sharing-buttons site-footer site-header "
    "site-navigation social-links social-share widget-area".split())


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FRAME:
        return not (in_article and tag == "header")  # an article's own header holds its title
    return bool(attributes) and tag not in _NEVER_FRAME and _names_frame(attributes, in_article and tag == "section")


def _names_frame(attributes: str, anchored: bool) -> bool:
    """Whether a class, id or role is that of a frame part; the id of an ``anchored`` element only names its topic."""
    values = ((m[1].lower(), m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes))
    return any(name in _FRAME_NAMES for kind, value in values if not (anchored and kind == "id")
               for name in value.lower().replace("_", "-").split())


def text_blocks(page: str) -> tuple[list[str], bool]:
    """The text blocks of a page outside its frame, and whether the markup names an article.

    If it does, only the article's blocks are returned. Character references are decoded; white space within
    a block is one space. Unclosed tags end with the element around them, a page's head where its body begins.
    """
    blocks: list[tuple[str, int, int]] = []  # text, and the innermost frame part and article around it
    open_tags: list[tuple[str, int, int]] = []  # name, frame part, article
    still_open: Counter[str] = Counter()  # open tags of each name
    frames, articles = [("", 0)], [("", 0)]  # tag of each, and the frame part around it; number 0 stands for none
    words: list[str] = []
    frame = article = 0
    at = 0

    def end_block():
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append((text, frame, article))
        words.clear()

    for mark in _MARKUP.finditer(page):
        words.append(page[at:mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            end_block()
        elif tag == "br":
            words.append(" ")
        if tag in _VOID:
            continue
        if not mark[2]:
            if open_tags and open_tags[-1][0] == "head":
                still_open[open_tags.pop()[0]] -= 1
                frame, article = open_tags[-1][1:] if open_tags else (0, 0)
            around, inside = frame, article
            while tag in _ARTICLE and frames[around][0] == "form":
                around = frames[around][1]  # a form around an article is no frame part
            if _is_frame(tag, mark[4], article > 0):
                frames.append((tag, around))
                around = len(frames) - 1
            if tag in _ARTICLE:
                articles.append((tag, around))
                inside = len(articles) - 1
            open_tags.append((tag, around, inside))
            still_open[tag] += 1
        elif still_open[tag]:
            if tag in _INLINE and open_tags[-1][0] != tag:
                continue  # a stray inline end closes no block
            closed = ""
            while closed != tag:
                closed = open_tags.pop()[0]
                still_open[closed] -= 1
        else:
            continue
        now = open_tags[-1][1:] if open_tags else (0, 0)
        if now != (frame, article):
            end_block()
            frame, article = now
    words.append(page[at:])
    end_block()
    return _main_blocks(blocks, frames, articles)


def _main_blocks(blocks: list[tuple[str, int, int]], frames: list[tuple[str, int]],
                 articles: list[tuple[str, int]]) -> tuple[list[str], bool]:
    """The blocks outside frame parts, only those in articles if there are any, and whether there are.

    If no <article> has text there, the longest article inside a frame part, or the longest form, may be what the page
    is about. It is if it outweighs all that stands outside; then nothing around it counts as frame.
    """
    kept = [(text, inside) for text, frame, inside in blocks if not frame]
    if len(kept) < len(blocks) and not any(articles[inside][0] == "article" for _, inside in kept):
        sizes: dict[tuple[int, int], int] = defaultdict(int)
        for text, frame, inside in blocks:
            if frame and (articles[inside][1] == frame or frames[frame][0] == "form"):
                sizes[frame, inside] += len(text)
        longest = max(sizes, key=sizes.get, default=None)
        named = any(inside for _, inside in kept)
        if longest and sizes[longest] > sum(len(text) for text, inside in kept if inside or not named):
            opened, frame = {0}, longest[0]
            while frame:
                opened.add(frame)
                frame = frames[frame][1]
            kept = [(text, inside) for text, frame, inside in blocks if frame in opened]
    named = any(inside for _, inside in kept)
    return [text for text, inside in kept if inside or not named], named


def common_lines(left: list[str], right: list[str]) -> set[int]:
    """Positions in ``left`` of a longest common subsequence with ``right``.

    What both begin and end with is set aside, and lines that only one of them has. For the rest, each line of ``left``
    updates a row of the table of lengths that is held as one long number: bit j is 0 where the common subsequence
    grows by line j of ``right``. Only some rows are kept; the way back works out those between them again.
    """
    start, most = 0, min(len(left), len(right))
    while start < most and left[start] == right[start]:
        start += 1
    end = 0
    while end < most - start and left[-1 - end] == right[-1 - end]:
        end += 1
    found = {*range(start), *range(len(left) - end, len(left))}
    in_both = set(left[start:len(left) - end]) & set(right[start:len(right) - end])
    lines = [i for i in range(start, len(left) - end) if left[i] in in_both]
    others = [line for line in right[start:len(right) - end] if line in in_both]
    places: dict[str, list[int]] = defaultdict(list)
    for j, line in enumerate(others):
        places[line].append(j)
    bits = {line: _number_with_bits(at, len(others)) for line, at in places.items()}
    full = (1 << len(others)) - 1

    def rows_after(row: int, some: list[int]) -> list[int]:
        rows = [row]
        for i in some:
            grown = row & bits[left[i]]
            row = ((row + grown) | (row - grown)) & full
            rows.append(row)
        return rows

    step = isqrt(len(lines)) + 1
    firsts = [full]
    for at in range(0, len(lines), step):
        firsts.append(rows_after(firsts[-1], lines[at:at + step])[-1])
    j = len(others)
    for share in reversed(range(len(firsts) - 1)):
        some = lines[share * step:(share + 1) * step]
        rows = rows_after(firsts[share], some)
        i = len(some)
        while i and j:
            if rows[i] >> (j - 1) & 1:
                j -= 1
                continue
            i -= 1
            if rows[i] >> (j - 1) & 1:
                found.add(some[i])
                j -= 1
    return found


def _number_with_bits(places: list[int], size: int) -> int:
    held = bytearray(size // 8 + 1)
    for j in places:
        held[j // 8] |= 1 << j % 8
    return int.from_bytes(held, "little")


def _letters(lines: list[str]) -> str:
    return re.sub(r"\d+", "", "\n".join(lines))


def without_frame(blocks: list[str], *neighbours: list[str] | None) -> list[str]:
    """``blocks`` less those shared with neighbouring pages; unchanged if all of these are copies.

    Of two neighbours, one that leaves next to nothing of what the other leaves is a copy and doesn't count.
    """
    rests = []
    for neighbour in filter(None, neighbours):
        shared = common_lines(blocks, neighbour)
        rest = [i for i in range(len(blocks)) if i not in shared]
        if len(shared) > COPY_SHARE * len(blocks):
            matched = common_lines(neighbour, blocks)
            if _letters([blocks[i] for i in rest]) == _letters([x for i, x in enumerate(neighbour) if i not in matched]):
                continue
        rests.append(rest)
    if not rests:
        return blocks
    sizes = [sum(len(blocks[i]) for i in rest) for rest in rests]
    counted = [set(rest) for rest, size in zip(rests, sizes) if size >= COPY_REST * max(sizes)]
    return [blocks[i] for i in sorted(set.intersection(*counted))]


def shared_by_articles(marks: list[str], *neighbours: list[str] | None) -> list[str]:
    """The marks of the blocks that an article shares with neighbouring ones, other versions of its text aside."""
    def size(some):
        return sum(int(mark.partition(":")[0]) for mark in some)

    shared = set()
    for neighbour in filter(None, neighbours):
        common = [marks[i] for i in common_lines(marks, neighbour)]
        if size(common) <= VERSION_SHARE * min(size(marks), size(neighbour)):
            shared.update(common)
    return list(shared)


def _cut(pages: DataFrame, markup: str) -> DataFrame:
    """Replaces column ``markup`` by ``blocks`` and ``named``."""
    kept = [c for c in pages.columns if c != markup]

    def cut(batches):
        for batch in batches:
            found = [text_blocks(page or "") for page in batch.column(markup).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [pa.array([b for b, _ in found], pa.list_(pa.string())), pa.array([n for _, n in found], pa.bool_())],
                names=[*kept, "blocks", "named"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema)
    return pages.mapInArrow(cut, f"{schema}, blocks array<string>, named boolean")


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """One row per page: its id, its URL and ``text``, the blocks of the main text joined by an empty line.

    A null or empty page gives an empty text; repeated rows give a row each. Other columns are left out.
    Pages are sorted by host and path over all tasks, so a large host is spread out, and each is compared with
    the nearest pages before and after it that differ in more than numbers; those whose markup names an article
    with one another, and the others likewise. A page that is alone on its host, copies aside, keeps all its blocks.
    """
    blocks = _cut(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(markup).alias("markup")), "markup")
    blocks = stored(pages.sparkSession, blocks, "page_blocks")
    named = blocks.where("named").select("page_id", "url", "blocks")
    others = blocks.where("not named and size(blocks) > 0")
    empty = blocks.where("not named and size(blocks) = 0").select("page_id", "url", "blocks")

    def compare(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("blocks", "before", "after")]
            lines = pa.array([without_frame(*row) for row in zip(*columns)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), lines],
                                             names=["page_id", "url", "blocks"])

    compared = _with_neighbours(others.withColumn("look", _look())).mapInArrow(compare, named.schema)
    return _without_article_frame(named).unionByName(empty).unionByName(compared).select(
        F.col("page_id").alias(page_id), F.col("url").alias(url), F.array_join("blocks", "\n\n").alias("text"))


def _article_frames(articles: DataFrame) -> DataFrame:
    """``host`` and ``frame``, the marks of the blocks that most articles of the host share with their neighbours."""
    marked = articles.select("page_id", "url", _look().alias("look"), F.transform("blocks", _mark).alias("blocks"))

    def compare(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("blocks", "before", "after")]
            shared = pa.array([shared_by_articles(*row) for row in zip(*columns)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("look"), shared], names=["host", "look", "shared"])

    compared = _with_neighbours(marked).mapInArrow(compare, "host string, look long, shared array<string>")
    compared = stored(articles.sparkSession, compared, "shared_blocks")
    found = compared.select("host", "look", F.explode("shared").alias("block")).groupBy("host", "block").agg(
        F.count_distinct("look").alias("having")).where(F.col("having") >= FRAME_ARTICLES)
    sizes = compared.groupBy("host").agg(F.count_distinct("look").alias("articles"))
    return found.join(sizes, "host").where(F.col("having") > FRAME_SHARE * F.col("articles")).groupBy("host").agg(
        F.collect_list("block").alias("frame"))


def _without_article_frame(articles: DataFrame) -> DataFrame:
    """Takes the frame that a site's articles share off both ends of each; one that is all frame stays whole."""
    frames = stored(articles.sparkSession, _article_frames(articles), "article_frames")
    own = F.transform("blocks", lambda b: ~F.array_contains("frame", _mark(b)))
    before, after = F.array_position(own, True) - 1, F.array_position(F.reverse(own), True) - 1  # blocks of frame at each end
    inner = F.slice("blocks", (before + 1).cast("int"), (F.size("blocks") - before - after).cast("int"))
    return articles.withColumn("host", host_of(F.col("url"))).join(frames, "host", "left").select(
        "page_id", "url", F.when(F.array_contains(own, True), inner).otherwise(F.col("blocks")).alias("blocks"))


def _mark(block: Column) -> Column:
    """Stands for a block where texts are only compared: its length and hash."""
    return F.concat_ws(":", F.length(block), F.xxhash64(block))


def _look() -> Column:
    """Equal for pages whose blocks differ in numbers only."""
    return F.xxhash64(F.regexp_replace(F.array_join("blocks", "\n"), r"\d+", ""))


def _nearest_others(pages: DataFrame, *within: str) -> DataFrame:
    """Adds ``before`` and ``after``: the blocks of the nearest rows of another ``look``, in the order of ``place``."""
    for name, order in (("before", F.col("place").asc()), ("after", F.col("place").desc())):
        rows, last = Window.partitionBy(*within).orderBy(order), private_name("last")
        pages = pages.withColumn(last, F.when(F.lag("look").over(rows) != F.col("look"), F.lag("blocks").over(rows)))
        so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        pages = pages.withColumn(name, F.last(last, ignorenulls=True).over(so_far)).drop(last)
    return pages


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """Adds to ``blocks`` those of the nearest pages of the host with another ``look``, ``before`` and ``after``.

    Each task looks among its own pages. Where a host goes on in other tasks, the pages at the borders, and the nearest
    ones that differ from them, are compared with one another and lend their neighbours to the rest.
    """
    placed = pages.select("page_id", "url", "blocks", "look", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    placed = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    placed = stored(pages.sparkSession, placed.withColumns({
        "share": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).drop("path"), "placed_pages")
    near = _nearest_others(placed, "share", "host")

    shares = placed.groupBy("host", "share").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    split = shares.join(shares.groupBy("host").count().where("count > 1").select("host"), "host")
    split = stored(pages.sparkSession, split, "split_hosts")
    if split.isEmpty():
        return near.select("page_id", "url", "host", "look", "blocks", "before", "after")
    ends = placed.join(F.broadcast(split), ["host", "share"])
    looks = ends.groupBy("host", "share").agg(F.min_by("look", "place").alias("first_look"), F.max_by("look", "place").alias("last_look"))
    differing = ends.join(F.broadcast(looks), ["host", "share"]).groupBy("host", "share").agg(
        F.min(F.when(F.col("look") != F.col("first_look"), F.col("place"))).alias("second"),
        F.max(F.when(F.col("look") != F.col("last_look"), F.col("place"))).alias("last_but_one"))
    wanted = split.join(differing, ["host", "share"]).select(F.explode(F.array("first", "last", "second", "last_but_one")).alias("place"))
    border = _nearest_others(placed.join(F.broadcast(wanted.where("place is not null").distinct()), "place"), "host")
    lent = border.groupBy("host", "share").agg(F.min_by("before", "place").alias("earlier"), F.max_by("after", "place").alias("later"))
    return near.join(F.broadcast(lent), ["host", "share"], "left").select(
        "page_id", "url", "host", "look", "blocks", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
