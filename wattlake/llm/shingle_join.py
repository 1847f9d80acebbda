"""Near-duplicate documents by an exact join on the Jaccard similarity of word shingles.

The join is aware of set sizes. Two sets that are similar enough share a token among the
first few of each, in any common order of tokens; rare tokens come first here. Large
sets are found by scanning the inverted lists of those tokens. Small sets list every pair of
them instead, which separates sets that share single common tokens. The size at which the join changes over is
the one of least estimated cost.

Groups of thousands of near copies never meet pair by pair. Equal sets count once. First, each set meets the most central ones
among those that share one of its few smallest tokens, which connects nearly all that belong together. Of all other tokens, only those held by
different components are listed; their sets are compared across components, which finds whatever links are left.
Most pairs that meet are far from similar enough. A few bits per token show that before any set is moved.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import stored
from wattlake.llm.components import connected_components
from wattlake.llm.shingles import shingle_sets

# Two sets link if 100 * shared >= PERCENT * united.
PERCENT = 75
# Token frequencies are counted in this many cells; tokens of one cell share a count.
CELL_BITS = 18
SEGMENTS = 16
# Sets above this size are always scanned: their pairs would outnumber any list.
LARGEST_LIGHT = 200
# Document ids are broadcast up to this many (16 bytes each), and shuffled beyond.
BROADCAST_IDS = 1_000_000
BATCH_BYTES = 4 << 20
# Smallest tokens by which large groups are connected first.
SKETCH_TOKENS = 6


def _least_overlap(size: np.ndarray | int):
    """Tokens that a set must share with any partner: PERCENT of its own size, rounded up."""
    return -(-PERCENT * size // 100)


def _by_sets(docs: DataFrame, make: Callable[[np.ndarray, list[np.ndarray]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Runs ``make`` on the ids and shingle sets of ``docs`` (columns ``doc`` and ``text``), some megabytes of text at a time."""
    def run(batches):
        def parts():
            for batch in batches:
                texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
                offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
                ids, at = batch.column("doc").to_numpy(zero_copy_only=False), 0
                while at < len(ids):
                    end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES, side="right")) - 1)
                    base = offsets[at]
                    yield ids[at:end], shingle_sets(data[base:offsets[end]], offsets[at:end + 1] - base)
                    at = end
        yield from make(parts())

    return docs.select("doc", "text").mapInArrow(run, schema)


def count_cells(docs: DataFrame) -> np.ndarray:
    """How many tokens of all documents fall into each of the 2 ** CELL_BITS cells."""
    cells = 1 << CELL_BITS

    def count(parts):
        total = np.zeros(cells, dtype=np.int64)
        for _, sets in parts:
            total += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=cells)
        yield pa.RecordBatch.from_pydict({"segment": pa.array(range(SEGMENTS), pa.int32()),
                                          "counts": [part.astype("<i8").tobytes() for part in np.split(total, SEGMENTS)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, dtype="<i8") for c in table.column("counts").to_pylist())
        return pa.table({"segment": table.column("segment")[:1], "counts": [total.tobytes()]})

    schema = "segment int, counts binary"
    rows = _by_sets(docs, count, schema).groupBy("segment").applyInArrow(add, schema).collect()
    found = {r["segment"]: np.frombuffer(r["counts"], dtype="<i8") for r in rows}
    return np.concatenate([found[s] for s in range(SEGMENTS)]) if found else np.zeros(cells, dtype=np.int64)


def _in_order(tokens: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A set's tokens from rare to common, and the counts of their cells."""
    counts = cells[(tokens >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    order = np.lexsort((tokens, counts))
    return tokens[order], counts[order]


def _own_share(counts: np.ndarray, usual: int) -> float:
    """The share of a set's tokens that are no more frequent than usual: low for the text that many copies derive from."""
    return float(np.mean(4 * counts <= 5 * usual))


def token_bits(tokens: np.ndarray) -> bytes:
    """A row of two to four bits per token in which those that any token falls on are set."""
    held = np.zeros(1 << max(6, (2 * len(tokens) - 1).bit_length()), dtype=bool)
    held[(tokens & np.uint64(len(held) - 1)).astype(np.int64)] = True
    return np.packbits(held, bitorder="little").tobytes()


def may_link(bits: bytes, size: int, other_bits: bytes, other_size: int) -> bool:
    """False only if the :func:`token_bits` of two sets prove that they are not similar enough.

    Each bit that only one of them has set stands for at least one token that the other lacks.
    """
    width = 8 * min(len(bits), len(other_bits))

    def folded(value: bytes) -> int:
        number, held = int.from_bytes(value, "little"), 8 * len(value)
        while held > width:
            held //= 2
            number = number >> held | number & ((1 << held) - 1)
        return number

    one, other = folded(bits), folded(other_bits)
    shared = min(size - (one & ~other).bit_count(), other_size - (other & ~one).bit_count())
    return 100 * shared >= PERCENT * (size + other_size - shared)


def sketch_sets(docs: DataFrame, cells) -> DataFrame:
    """The smallest tokens of every set as ``key``, with ``doc``, ``size`` and the set's ``own`` share of tokens.

    The first row of each set also has its :func:`token_bits`.
    """
    def sketch(parts):
        usual = int(np.median(cells.value))
        for ids, sets in parts:
            rows = [(tokens[:SKETCH_TOKENS], doc, len(tokens), _own_share(_in_order(tokens, cells.value)[1], usual), token_bits(tokens))
                    for doc, tokens in zip(ids, sets) if len(tokens)]
            if rows:
                lengths = [len(r[0]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
                     *(pa.array(np.repeat(np.array([r[i] for r in rows], dtype=kind), lengths))
                       for i, kind in ((1, np.int64), (2, np.int32), (3, np.float64))),
                     pa.array([bits for row, n in zip(rows, lengths) for bits in (row[4], *[None] * (n - 1))], pa.binary())],
                    names=["key", "doc", "size", "own", "bits"])

    return _by_sets(docs, sketch, "key long, doc long, size int, own double, bits binary")


def describe_sets(docs: DataFrame, cells) -> DataFrame:
    """``doc``, ``size``, ``digest`` (equal for equal sets, null for empty ones) and ``scan_cost`` of every document.

    The cost is the estimated length of the inverted lists that the set would be looked up in.
    """
    def describe(parts):
        import hashlib

        usual = int(np.median(cells.value))
        for ids, sets in parts:
            costs = []
            for tokens in sets:
                wanted = len(tokens) - _least_overlap(len(tokens)) + 1 if len(tokens) else 0
                counts = _in_order(tokens, cells.value)[1][:wanted] if 0 < len(tokens) <= LARGEST_LIGHT else ()
                costs.append(int(sum(1 + max(0, int(c) - usual) for c in counts)))
            digests = [hashlib.blake2b(t.tobytes(), digest_size=16).digest() if len(t) else None for t in sets]
            yield pa.RecordBatch.from_pydict({
                "doc": pa.array(ids, pa.int64(), from_pandas=True), "size": pa.array([len(t) for t in sets], pa.int64()),
                "digest": pa.array(digests, pa.binary()), "scan_cost": pa.array(costs, pa.int64())})

    return _by_sets(docs, describe, "doc long, size long, digest binary, scan_cost long")


def light_below(described: DataFrame) -> int:
    """The size below which listing pairs costs less in all than scanning inverted lists."""
    rows = described.where((F.col("size") > 0) & (F.col("size") <= LARGEST_LIGHT)).groupBy("size").agg(
        F.count("*").alias("sets"), F.sum("scan_cost").alias("scan")).collect()
    saved = np.zeros(LARGEST_LIGHT + 2)
    for r in rows:
        wanted = r["size"] - _least_overlap(r["size"]) + 2
        saved[r["size"] + 1] = r["scan"] - r["sets"] * wanted * (wanted - 1) / 2
    return int(np.argmax(np.cumsum(saved)))


def list_keys(docs: DataFrame, cells, light: int) -> DataFrame:
    """The keys that each set is found by: ``key``, ``doc``, ``size``, ``rest``, ``own`` and ``paired``.

    A set of ``light`` or more tokens has its first tokens as keys; a smaller one has the pairs of its first
    tokens, and single tokens too if a set of ``light`` tokens could be its partner. ``rest`` is the most tokens that it can share with a
    set whose first common key this is, and ``own`` the share of tokens that are not frequent.
    """
    nearly = _least_overlap(light)

    def keys(parts):
        usual = int(np.median(cells.value))
        for ids, sets in parts:
            found = []
            for doc, tokens in zip(ids, sets):
                size = len(tokens)
                if not size:
                    continue
                spare = size - _least_overlap(size)
                ordered, counts = _in_order(tokens, cells.value)
                ordered, own = ordered[:spare + 2], _own_share(counts, usual)
                if size >= nearly:
                    found.append((ordered[:spare + 1], doc, size, size - np.arange(min(size, spare + 1)), own, False))
                if size < light:
                    one, other = np.triu_indices(len(ordered), 1)
                    found.append((ordered[one] * np.uint64(3) + (ordered[other] ^ (ordered[other] >> np.uint64(29))),
                                  doc, size, size - other + 1, own, True))
            if found:
                lengths = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([f[0] for f in found]).view(np.int64)),
                    pa.array(np.repeat(np.array([f[1] for f in found], dtype=np.int64), lengths)),
                    pa.array(np.repeat(np.array([f[2] for f in found], dtype=np.int32), lengths)),
                    pa.array(np.concatenate([f[3] for f in found]).astype(np.int32)),
                    pa.array(np.repeat(np.array([f[4] for f in found]), lengths)),
                    pa.array(np.repeat(np.array([f[5] for f in found]), lengths))],
                    names=["key", "doc", "size", "rest", "own", "paired"])

    return _by_sets(docs, keys, "key long, doc long, size int, rest int, own double, paired boolean")


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """A semi or anti join with a table of ids, broadcast if it is small enough."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc", how)


def _possible_links(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """``pairs`` less those that the bits of :func:`sketch_sets` rule out."""
    def keep(batches):
        for batch in batches:
            sets = zip(*(batch.column(c).to_pylist() for c in ("left_bits", "left_size", "right_bits", "right_size")))
            yield batch.select(["left", "right"]).filter(pa.array([may_link(*row) for row in sets], pa.bool_()))

    for side in ("left", "right"):
        pairs = pairs.join(sketched.where("bits is not null").select(
            F.col("doc").alias(side), F.col("bits").alias(f"{side}_bits"), F.col("size").alias(f"{side}_size")), side)
    return pairs.mapInArrow(keep, "left long, right long").distinct()


def verified_links(docs: DataFrame, pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Those of ``pairs`` (columns ``left`` and ``right``) whose shingle sets are similar enough, counted exactly.

    ``sketched`` holds the sketches of all ``docs``; only sets that it does not rule out are moved and compared.
    """
    def pack(parts):
        for ids, sets in parts:
            tokens = pa.array(np.concatenate(sets).view(np.int64))
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, tokens)], names=["doc", "tokens"])

    pairs = stored(docs.sparkSession, _possible_links(pairs, sketched), "possible_links")
    ids = stored(docs.sparkSession, pairs.select(F.explode(F.array("left", "right")).alias("doc")).distinct(), "candidate_ids")
    sets = _by_sets(_only(docs, ids, "left_semi"), pack, "doc long, tokens array<long>")
    both = (pairs.join(sets.select(F.col("doc").alias("left"), F.col("tokens").alias("left_tokens")), "left")
            .join(sets.select(F.col("doc").alias("right"), F.col("tokens").alias("right_tokens")), "right"))
    shared = F.size(F.array_intersect("left_tokens", "right_tokens"))
    united = F.size("left_tokens") + F.size("right_tokens") - shared
    return both.where(100 * shared >= PERCENT * united).select("left", "right")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each list's members with its most central one: that with the smallest share of tokens of its own."""
    centres = members.groupBy("key").agg(F.count("*").alias("held"), F.min_by(F.struct("doc", "size"), F.struct("own", "doc")).alias("centre"))
    met = members.join(centres.where("held > 1"), "key")
    alike = 100 * F.least("size", F.col("centre")["size"]) >= PERCENT * F.greatest("size", F.col("centre")["size"])
    return _pairs(met.where((F.col("doc") != F.col("centre")["doc"]) & alike), F.col("doc"), F.col("centre")["doc"])


def _placed(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with the ``component`` of their ``doc``: the document itself if it has no links yet."""
    known = components.withColumnRenamed("node", "doc")
    known = F.broadcast(known) if known.count() <= BROADCAST_IDS else known
    return rows.join(known, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _undecided_members(keys: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of those keys that sets of different components hold; others can't lead to a new link."""
    apart = _placed(keys, components).groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other")
    apart = stored(keys.sparkSession, apart.select("key"), "undecided_keys")
    return keys.join(F.broadcast(apart) if apart.count() <= BROADCAST_IDS else apart, "key", "left_semi")


def _pairs(met: DataFrame, one: Column, other: Column) -> DataFrame:
    return met.select(F.least(one, other).alias("left"), F.greatest(one, other).alias("right")).distinct()


def _crossing_pairs(members: DataFrame, components: DataFrame, light: int) -> DataFrame:
    """Pairs of members of a list that are in different components and may still link.

    Members of a list's main component don't meet each other. Nor do two sets whose tokens from the key on are too few
    for a link: a pair that links has enough of them at the first key it shares, and need not be found at any other.
    Two sets below ``light`` meet in the lists of pairs alone.
    """
    placed = _placed(members, components)
    mixed = placed.groupBy("key", "component").agg(F.count("*").alias("held")).groupBy("key").agg(
        F.max_by("component", F.struct("held", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
    placed = placed.join(mixed, "key").select(
        "key", "main", "paired", F.struct("doc", "size", "rest", "component").alias("one"))
    apart = placed.where(F.col("one")["component"] != F.col("main")).select("key", F.col("one").alias("other"))
    one, other = F.col("one"), F.col("other")
    enough = F.least(one["rest"], other["rest"]) * (100 + PERCENT) >= PERCENT * (one["size"] + other["size"])
    met = placed.join(apart, "key").where(
        (one["component"] != other["component"]) & ((one["component"] == F.col("main")) | (one["doc"] < other["doc"]))
        & enough & (F.col("paired") | (F.greatest(one["size"], other["size"]) >= light)))
    return _pairs(met, one["doc"], other["doc"])


def _shared_ids(described: DataFrame) -> DataFrame:
    """Ids whose rows have different shingle sets."""
    return described.where("digest is not null and doc is not null").groupBy("doc").agg(
        F.min("digest").alias("one"), F.max("digest").alias("other")).where("one <> other").select("doc")


def _texts_apart(docs: DataFrame, shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``shared`` ids, with a number of its own for each text as ``doc``, and the table of ``node`` and its id."""
    node = F.xxhash64("doc", "text")
    rows = _only(docs, shared, "left_semi").select(node.alias("node"), "doc", "text").dropDuplicates(["node"])
    rows = stored(docs.sparkSession, rows, "shared_id_texts")
    return rows.select(F.col("node").alias("doc"), "text"), rows.select("node", "doc")


def _by_id(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``links`` with the ids of ``nodes`` in place of their numbers."""
    for side in ("left", "right"):
        names = nodes.select(F.col("node").alias(side), F.col("doc").alias("id"))
        links = links.join(names, side, "left").withColumn(side, F.coalesce("id", side)).drop("id")
    return links.where("left <> right")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when their sets of five-word shingles have a Jaccard similarity of at least 0.75;
    ``component_id`` is the smallest id reachable by links. Texts without words, null ones included, have
    no shingles and link with nothing. Ids are whole numbers; rows that share an id count as one
    document, and rows with a null id get a null component. Other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    cells = spark.sparkContext.broadcast(count_cells(docs))
    described = stored(spark, describe_sets(docs, cells), "shingle_sets")
    classes = stored(spark, described.where("digest is not null and doc is not null").groupBy("digest").agg(
        F.min("doc").alias("first"), F.count("*").alias("copies")), "set_classes")
    copies = described.join(classes.where("copies > 1"), "digest").where("doc <> first").select("doc").distinct()
    shared = stored(spark, _shared_ids(described), "shared_ids")
    repeated = not shared.isEmpty()
    if repeated:
        copies = copies.unionByName(shared).distinct()
    distinct = _only(docs.where("doc is not null"), stored(spark, copies, "copy_ids"), "left_anti")
    if repeated:
        apart, nodes = _texts_apart(docs, shared)
        distinct = distinct.unionByName(apart)

    light = light_below(described)
    sketched = stored(spark, sketch_sets(distinct, cells), "set_sketches")
    links = stored(spark, verified_links(distinct, stored(spark, _central_pairs(sketched), "sketch_pairs"), sketched), "sketch_links")
    components = stored(spark, connected_components(links), "sketch_components")
    members = stored(spark, _undecided_members(list_keys(distinct, cells, light), components), "list_members")
    central = _central_pairs(members).join(links, ["left", "right"], "left_anti")
    central = verified_links(distinct, stored(spark, central, "central_pairs"), sketched)
    links = stored(spark, links.unionByName(central), "central_links")
    components = stored(spark, connected_components(links), "central_components")
    crossing = stored(spark, _crossing_pairs(members, components, light), "crossing_pairs")
    more = stored(spark, verified_links(distinct, crossing, sketched), "crossing_links")
    links = links.unionByName(more)
    if repeated:  # the texts of an id belong together, and so do all that link with one of them
        same = _only(described, shared, "left_semi").join(classes, "digest").where("doc <> first").select(
            F.least("doc", "first").alias("left"), F.greatest("doc", "first").alias("right"))
        links = stored(spark, _by_id(links, nodes).unionByName(same).distinct(), "links_by_id")
    components = connected_components(links)

    placed = classes.join(components, classes["first"] == components["node"], "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return described.join(placed, "digest", "left").select(
        F.col("doc").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id.

    All columns stay. Documents that link with nothing, and rows with a null id, stay too; of rows that share an id one stays.
    """
    groups = stored(docs.sparkSession, near_duplicates(docs, doc_id, text), "near_duplicates")
    copies = groups.where(F.col("component_id") < F.col(doc_id)).select(F.col(doc_id).alias("doc")).distinct()
    shared = groups.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("doc")).count().where("count > 1").select("doc")
    copies, shared = stored(docs.sparkSession, copies, "copy_ids"), stored(docs.sparkSession, shared, "shared_ids")
    docs = _only(docs.withColumn("doc", F.col(doc_id).cast("long")), copies, "left_anti")
    if shared.isEmpty():
        return docs.drop("doc")
    once = _only(docs, shared, "left_semi").dropDuplicates(["doc"])
    return _only(docs, shared, "left_anti").unionByName(once).drop("doc")
