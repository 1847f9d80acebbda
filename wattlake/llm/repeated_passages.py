"""Removes passages that occur more than once in a corpus, found by sorting suffixes.

A passage counts from ``length`` bytes on. Sorting the suffix at every byte would move
hundreds of bytes for each, so only some suffixes are sorted: those at the anchors. The anchor of
a window of ``length`` bytes is its quarter-length gram with the smallest hash, so equal windows have
equal anchors at equal places, and neighbouring windows mostly share theirs. Anchors whose gram
occurs once in the corpus are dropped at once.

Every task sorts the suffixes at its anchors and sends them in ranges, front-coded: of each only what
differs from the one before. What a task holds several times it reports itself and sends once, so
no passage, however common, fills a range. A range's runs are merged by a loser tree that keeps the common prefix of each
suffix with the last one put out. It compares from there on, or not at all where the prefixes differ in length. The prefixes
that the merge leaves behind tell which suffixes agree far enough to the right; sorting the texts before the anchors the same way
tells which agree far enough to the left. Windows that agree on both sides are equal.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.llm.columns import stored

LENGTH = 400
# Bytes of text whose windows are hashed at once, and bytes of suffixes that make up a sorted run.
SLICE_BYTES, RUN_BYTES = 1 << 20, 16 << 20
# Suffixes of one range, and those that are compared to the left at once (more only if they all share a gram).
RANGE_SUFFIXES, BATCH_SUFFIXES = 50_000, 10_000
KEY_BYTES = 16
# Copies of a text within a task are dealt over this many more groups when texts meet their spans.
TURNS = 31
# One gram in so many tells its first bytes, from which the ranges are cut.
HEAD_SHARE = 16
PLACE = np.uint64(2**32 - 1)
BASE = 0xD6E8FEB86659FD93
ANCHOR_SCHEMA = "key binary, gram long, head long, at long, before short, span short, held int"
PACKED_SCHEMA = "key binary, turn int, packed binary, size long"
RUN_COLUMNS = ("keys", "places", "shared", "sizes", "tails", "left_shared", "left_sizes", "left_tails", "known_keys", "known_spans")
RUN_SCHEMA = ", ".join(["target int", *(f"{name} binary" for name in RUN_COLUMNS)])
SPAN_COLUMNS = ["key", "begin", "end"]


def _key(text: bytes | pa.Buffer) -> bytes:
    return blake2b(text, digest_size=KEY_BYTES).digest()


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count - 1, base, dtype=np.uint64)], dtype=np.uint64)


def _least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    rows = np.full((-(-len(values) // width), width), np.uint64(2**64 - 1))
    rows.ravel()[:len(values)] = values
    ahead = np.minimum.accumulate(rows, axis=1).ravel()[width - 1:len(values)]
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:len(ahead)]
    return np.minimum(ahead, back)


def _anchors(data: np.ndarray, length: int, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The place of the anchor of every window of ``data``, and the hash of the gram at every place."""
    gram = length // 4
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0][:len(data)], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * powers[1][:len(data) - gram + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    ranked = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    return (_least_of_next(ranked, length - gram + 1) & PLACE).astype(np.int64), hashes


def list_anchors(texts: DataFrame, length: int) -> DataFrame:
    """The anchors of ``texts`` (one column, binary).

    Each comes with its text's ``key``, the hash of its ``gram``, its place (``at``), how far before it the first window with this anchor
    starts, and how many more windows have it (``span``). ``held`` counts the gram where a task first meets it in a slice of text and is 0 for
    the others; some have the first eight bytes as a number, ``head``.
    """
    def run(batches):
        size = SLICE_BYTES + length - 1
        powers = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
            whole = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
            long = np.diff(offsets) >= length
            keys = pa.array([_key(t.as_buffer()) for t in texts], pa.binary())
            for begin in range(int(offsets[0]), int(offsets[-1]) - length + 1, SLICE_BYTES):
                data = whole[begin:min(begin + size, offsets[-1])]
                edges = np.zeros(len(data) - length + 2, dtype=np.int32)
                np.add.at(edges, np.clip(offsets[:-1][long] - begin, 0, len(edges) - 1), 1)
                np.add.at(edges, np.clip(offsets[1:][long] - length + 1 - begin, 0, len(edges) - 1), -1)
                starts = np.flatnonzero(np.cumsum(edges[:-1]))
                if not len(starts):
                    continue
                places, hashes = _anchors(data, length, powers)
                places = places[starts]
                change = np.flatnonzero(np.diff(places)) + 1
                at, first, last = places[np.r_[0, change]], starts[np.r_[0, change]], starts[np.r_[change - 1, -1]]
                owner = np.searchsorted(offsets, at + begin, side="right") - 1
                grams = hashes[at]
                _, met, counts = np.unique(grams, return_index=True, return_counts=True)
                held = np.zeros(len(at), dtype=np.int32)
                held[met] = counts
                heads = data[at[:, None] + np.arange(8)].copy().view(">u8").ravel().astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owner)), pa.array(grams.view(np.int64)),
                     pa.array((heads ^ np.uint64(1 << 63)).view(np.int64), mask=grams % np.uint64(HEAD_SHARE) != 0),
                     pa.array(at + begin - offsets[owner]), pa.array((at - first).astype(np.int16)),
                     pa.array((last - first).astype(np.int16)), pa.array(held)],
                    names=[c.split()[0] for c in ANCHOR_SCHEMA.split(", ")])

    return texts.mapInArrow(run, ANCHOR_SCHEMA)


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with compressed texts: ``key``, ``turn``, ``packed`` and ``size`` in place of ``text``.

    ``turn`` is 0 for the first text of its kind in a task and goes round from 1 to ``TURNS`` for further copies.
    """
    kept = [c for c in docs.columns if c != "text"]

    def run(batches):
        seen = {}
        for batch in batches:
            texts = [t.as_buffer() for t in batch.column("text")]
            keys = [_key(t) for t in texts]
            turns = []
            for key in keys:
                turns.append(1 + seen[key] % TURNS if key in seen else 0)
                seen[key] = seen.get(key, -1) + 1
            packed = [pa.compress(t, codec="zstd", asbytes=True) if t.size else b"" for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(keys, pa.binary()), pa.array(turns, pa.int32()),
                 pa.array(packed, pa.binary()), pa.array([t.size for t in texts], pa.int64())],
                names=[*kept, "key", "turn", "packed", "size"])

    return docs.select(*kept, "text").mapInArrow(run, StructType([*docs.select(*kept).schema, *StructType.fromDDL(PACKED_SCHEMA)]))


def unpack_text(packed: pa.Scalar, size: pa.Scalar) -> bytes:
    return pa.decompress(packed.as_buffer(), size.as_py(), codec="zstd", asbytes=True) if size.as_py() else b""


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """How many bytes two strings share at the start, of which ``known`` are known."""
    end = min(len(one), len(other))
    differ = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Of every string how much it shares with the one before, and the size and bytes of the rest."""
    shared = [0, *map(common_prefix, strings, strings[1:])][:len(strings)]
    tails = [s[n:] for s, n in zip(strings, shared)]
    return np.array(shared, dtype="<u4").tobytes(), np.array([*map(len, tails)], dtype="<u4").tobytes(), b"".join(tails)


def front_decode(shared: bytes, sizes: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of :func:`front_code`, each with what it shares with the one before."""
    last, at = b"", 0
    for common, size in zip(np.frombuffer(shared, "<u4").tolist(), np.frombuffer(sizes, "<u4").tolist()):
        if size or common != len(last):
            last = last[:common] + tails[at:at + size]
        at += size
        yield common, last


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merges sorted runs of ``(shared, string, item)``, where ``shared`` counts the bytes in common with the string before.

    Every string in the tree remembers what it shares with the last one put out. The one that shares more comes first; only
    where both share the same are they compared, from there on.
    """
    count = len(runs)
    heads = [next(run, None) for run in runs]
    shared = [0] * count
    losers = [-1] * count

    def play(one: int, other: int) -> tuple[int, int]:
        if heads[other] is None or heads[one] is None:
            return (one, other) if heads[other] is None else (other, one)
        if shared[one] != shared[other]:
            return (one, other) if shared[one] > shared[other] else (other, one)
        a, b = heads[one][1], heads[other][1]
        same = common_prefix(a, b, shared[one])
        if a[same:same + 1] <= b[same:same + 1]:
            shared[other] = same
            return one, other
        shared[one] = same
        return other, one

    winners = [-1] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count else 0
    while count and heads[best] is not None:
        yield shared[best], *heads[best][1:]
        heads[best] = next(runs[best], None)
        shared[best] = heads[best][0] if heads[best] else 0
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def equal_windows(rights: list[int], lefts: list[bytes], shared: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """Windows that occur more than once among suffixes in sorted order, as (suffix, least, greatest distance before it).

    ``rights`` are the suffixes' sizes, ``lefts`` the text before them backwards, and ``shared`` what each
    shares with the suffix before. The window that starts d bytes before a suffix has ``length`` - d bytes of it.
    """
    far, near, common = np.array([*map(len, lefts)]), length - np.array(rights), np.array([*shared, 0])
    common[0] = 0
    kept = np.flatnonzero(np.maximum(common[:-1], common[1:]) >= length - far)
    if len(kept) < 2:
        return
    # Two suffixes share the least of what those between them share with the one before.
    common = np.minimum.reduceat(common[:kept[-1] + 1], np.r_[0, kept[:-1] + 1])
    far, near = far[kept], near[kept]
    lefts = [lefts[i] for i in kept]
    order = np.array(sorted(range(len(kept)), key=lefts.__getitem__))
    left_common = np.array([0, *(common_prefix(lefts[a], lefts[b]) for a, b in zip(order, order[1:]))])
    hits = np.zeros((len(kept), far.max() + 2), dtype=np.int8)
    left_class = np.empty(len(kept), dtype=np.int64)
    for distance in range(int(near.min()), int(far.max()) + 1):
        active = np.flatnonzero((near <= distance) & (distance <= far))
        if len(active) < 2:
            continue
        left_class[order] = np.cumsum(left_common < distance)
        classes = np.cumsum(common < length - distance)[active] * (len(kept) + 1) + left_class[active]
        ranked = np.argsort(classes, kind="stable")
        equal = np.flatnonzero(classes[ranked][1:] == classes[ranked][:-1])
        hits[active[ranked[equal]], distance] = 1
        hits[active[ranked[equal + 1]], distance] = 1
    edges = np.diff(hits, axis=1, prepend=0)
    for (i, begin), (_, end) in zip(np.argwhere(edges == 1), np.argwhere(edges == -1)):
        yield int(kept[i]), int(begin), int(end) - 1


def _span_batch(keys, begins, ends) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())],
                                      names=SPAN_COLUMNS)


def sorted_runs(texts: DataFrame, splits: list[int], length: int) -> DataFrame:
    """Front-coded runs of the suffixes at the anchors of packed ``texts``, cut at ``splits``.

    Of suffixes with equal surroundings a run holds one; all their places are known to repeat and go along as spans.
    """
    def coded(suffixes):
        suffixes.sort()
        distinct, known = [], []
        alike = [False, *(one[:2] == other[:2] for one, other in zip(suffixes, suffixes[1:])), False]
        for suffix, as_before, as_after in zip(suffixes, alike, alike[1:]):
            if not as_before:
                distinct.append(suffix)
                known.append([])
            if as_before or as_after:
                right, left, key, at = suffix
                known[-1].append((key, at - len(left), at + len(right)))
        heads = np.array([int.from_bytes(s[0][:8]) - 2**63 for s in distinct], dtype=np.int64)
        targets = np.searchsorted(np.array(splits, dtype=np.int64), heads, side="right")
        cuts = [0, *(np.flatnonzero(np.diff(targets)) + 1).tolist(), len(distinct)]
        for begin, end in zip(cuts, cuts[1:]):
            rights, lefts, keys, places = zip(*distinct[begin:end])
            spans = [span for found in known[begin:end] for span in found]
            values = [b"".join(keys), np.array(places, dtype="<i8").tobytes(), *front_code(list(rights)), *front_code(list(lefts)),
                      b"".join(s[0] for s in spans), np.array([s[1:] for s in spans], dtype="<i8").tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([int(targets[begin])], pa.int32()), *(pa.array([v], pa.binary()) for v in values)],
                                             names=["target", *RUN_COLUMNS])

    def run(batches):
        suffixes, size = [], 0
        for batch in batches:
            for key, packed, length_, anchors in zip(*(batch.column(c) for c in ("key", "packed", "size", "anchors"))):
                key, text = key.as_py(), unpack_text(packed, length_)
                for anchor in anchors.as_py():
                    at, first = anchor["at"], anchor["at"] - anchor["before"]
                    suffixes.append((text[at:first + anchor["span"] + length], text[first:at][::-1], key, at))
                    size += length + anchor["before"]
                    if size > RUN_BYTES:
                        yield from coded(suffixes)
                        suffixes, size = [], 0
        if suffixes:
            yield from coded(suffixes)

    return texts.mapInArrow(run, RUN_SCHEMA)


def repeated_spans(runs: DataFrame, length: int) -> DataFrame:
    """``key``, ``begin`` and ``end`` of stretches covered by windows that occur more than once; they may overlap."""
    def suffixes(row):
        keys, places = row["keys"], np.frombuffer(row["places"], "<i8").tolist()
        rights = front_decode(row["shared"], row["sizes"], row["tails"])
        lefts = front_decode(row["left_shared"], row["left_sizes"], row["left_tails"])
        for i, ((shared, right), (_, left), at) in enumerate(zip(rights, lefts, places)):
            yield shared, right, (left, keys[KEY_BYTES * i:KEY_BYTES * (i + 1)], at)

    def spans(held):
        rights, lefts, shared = [h[0] for h in held], [h[1][0] for h in held], [h[2] for h in held]
        found = [(held[i][1][1], held[i][1][2] - far, held[i][1][2] - near + length)
                 for i, near, far in equal_windows(rights, lefts, shared, length)]
        return _span_batch(*(zip(*found) if found else ((), (), ())))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held = [], []
        for batch in batches:
            for row in batch.to_pylist():
                keys, known = row.pop("known_keys"), np.frombuffer(row.pop("known_spans"), "<i8").reshape(-1, 2)
                yield _span_batch([keys[i:i + KEY_BYTES] for i in range(0, len(keys), KEY_BYTES)], known[:, 0], known[:, 1])
                runs.append(suffixes(row))
        for shared, right, item in merge_runs(runs):
            if shared < length // 4 and len(held) >= BATCH_SUFFIXES:
                yield spans(held)
                held = []
            held.append((len(right), item, shared))
        yield spans(held)

    return runs.groupBy("target").applyInArrow(merge, "key binary, begin long, end long")


def find_repeats(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key`` and ``spans`` (``begin``, ``end`` in bytes, by begin) of every one of ``texts`` that shares a passage of ``length`` bytes.

    ``texts`` has one binary column, ``text``. The spans may overlap. A text that occurs several times is one whole span, with an end beyond its
    last byte, and is listed for every turn that its copies may have.
    """
    spark = texts.sparkSession
    texts = texts.where(F.length("text") >= length)
    anchors = stored(spark, list_anchors(texts, length), "anchors")
    # Every text has one anchor whose windows begin with the text.
    copied = stored(spark, anchors.where("at = before").groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1").select("key"), "copied_texts")
    repeated = anchors.groupBy("gram").agg(F.sum("held").alias("held")).where("held > 1").select("gram")
    shared = anchors.where("held = 1").join(repeated, "gram", "left_semi").unionByName(anchors.where("held <> 1"))
    listed = stored(spark, shared.groupBy("key").agg(
        F.collect_set(F.struct("at", "before", "span")).alias("anchors"), F.collect_set("head").alias("heads")), "repeated_anchors")
    ranges = 1 + listed.agg(F.sum(F.size("anchors"))).first()[0] // RANGE_SUFFIXES if not listed.isEmpty() else 1
    splits = listed.select(F.explode("heads").alias("head")).agg(
        F.percentile_approx("head", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] if ranges > 1 else []
    packed = pack_texts(texts).where("turn = 0").join(listed.select("key", "anchors"), "key")
    spans = stored(spark, repeated_spans(sorted_runs(packed, sorted(set(splits or [])), length), length), "repeated_spans")
    found = spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.lit(2**62).alias("end")))
    turns = F.explode(F.array(*map(F.lit, range(TURNS + 1)))).alias("turn")
    return stored(spark, found.join(copied, "key", "left_anti").select("key", F.lit(0).alias("turn"), "spans").unionByName(
        copied.select("key", turns, whole.alias("spans"))), "spans_by_text")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` and ``kept`` of every row of ``docs``; other columns are left out.

    Every byte goes that lies in a string of ``length`` bytes (at least 32) that also starts anywhere else in the corpus, in
    the same text included. ``spans`` are the longest removed stretches (``begin``, ``end`` in bytes) and ``kept`` the remaining bytes, which
    may break a character. All occurrences go, none is kept. A null text counts as empty; repeated rows and rows that share an id
    count as texts of their own.
    """
    if length < 32:
        raise ValueError("passages are found from 32 bytes on")

    def cut(batches):
        for batch in batches:
            spans, kept = [], []
            for packed, size, found in zip(*(batch.column(c) for c in ("packed", "size", "spans"))):
                body, merged, pieces, at = unpack_text(packed, size), [], [], 0
                for span in found.as_py() or ():
                    span["end"] = min(span["end"], len(body))
                    if merged and span["begin"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                for span in merged:
                    pieces.append(body[at:span["begin"]])
                    at = span["end"]
                spans.append(merged)
                kept.append(b"".join([*pieces, body[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("size"), pa.array(spans, batch.column("spans").type), pa.array(kept, pa.binary())],
                names=[doc_id, "n_bytes", "spans", "kept"])

    rows = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    found = find_repeats(rows.select("text"), length)
    rows = pack_texts(rows).join(found, ["key", "turn"], "left").select("doc", "packed", "size", "spans")
    schema = rows.select(F.col("doc").alias(doc_id), F.col("size").alias("n_bytes"), "spans", F.col("packed").alias("kept")).schema
    return rows.mapInArrow(cut, schema)
