"""Packing tokenised documents into training sequences of fixed length.

Documents are tokenised by Arrow batches; only ids and lengths go on from there. Pieces
are dealt evenly into groups, and each group is packed by best fit and then improved by
local search. A group wastes less than one sequence more than a packing of all pieces
at once would, which is little beside the thousands of sequences it fills.
"""

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.llm.columns import private_name

# Pieces packed together in one task.
GROUP_PIECES = 20_000

# Characters that the two tokenizer libraries class alike, whatever Unicode version they were built for.
_COMMON = re.compile("[^\\x00-\u024f\u2010-\u2027\u2030-\u205e]")


class TextEncoder:
    """Token ids of texts by a byte-level BPE file of the ``tokenizers`` library.

    The same vocabulary, read as merge ranks by ``tiktoken``, gives the same ids about four
    times as fast. It encodes texts of Latin letters and common punctuation; any other text,
    on whose characters the two libraries could differ, goes through ``tokenizers``.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_str(tokenizer_json)
        self.exact.encode_special_tokens = True  # their names in a text are ordinary text
        special = {token.content for token in self.exact.get_added_tokens_decoder().values()}
        # The file writes bytes as printable characters: those that are none get 256 and up, in order.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(hidden)}
        ranks = {bytes(to_byte[c] for c in token): rank for token, rank in self.exact.get_vocab().items()
                 if token not in special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if _COMMON.search(text):
            return np.asarray(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.asarray(self.fast.encode_ordinary(text), dtype="<u4")


def piece_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all but the first are full."""
    full, first = divmod(total, capacity)
    return ([first] if first else []) + [capacity] * full


def _tokeniser(docs: DataFrame, text: str, tokenizer_json: str, capacity: int, end_id: int):
    """What :func:`token_pieces` maps, the function that maps it by Arrow batches, and the schema of the result."""
    added = ["piece", "start", "length", "ids"]
    body = private_name("text")
    source = docs.withColumnRenamed(text, body).drop(*added)
    kept = [c for c in source.columns if c != body]

    def tokenise(batches):
        encoder, end = TextEncoder(tokenizer_json), np.asarray([end_id], dtype="<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, pieces = [], []
                for row, value in enumerate(part.column(body).to_pylist()):
                    ids, start = np.concatenate([encoder.ids(value or ""), end]), 0
                    for number, length in enumerate(piece_lengths(len(ids), capacity)):
                        rows.append(row)
                        pieces.append((number, start, length, ids[start:start + length].tobytes()))
                        start += length
                columns = [part.column(c).take(pa.array(rows, pa.int64())) for c in kept]
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns += [pa.array(values, kind) for values, kind in zip(zip(*pieces), types)]
                yield pa.RecordBatch.from_arrays(columns, names=kept + added)

    schema = source.select(*kept).schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids", "binary")):
        schema = schema.add(name, kind)
    return source, tokenise, schema


def token_pieces(docs: DataFrame, text: str, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenises column ``text`` and cuts documents longer than ``capacity`` into pieces.

    ``tokenizer_json`` is the content of a byte-level ``tokenizers`` file. Every document's ids are
    followed by ``end_id``; a null text counts as empty. Returns one row per piece: the other
    columns of ``docs`` and ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (packed little-endian unsigned 32-bit numbers). Input columns named like these are replaced.
    """
    source, tokenise, schema = _tokeniser(docs, text, tokenizer_json, capacity, end_id)
    return source.mapInArrow(tokenise, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length: longest first, into the fullest bin that has room."""
    bins = np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms is set while a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item] = chosen
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Improves a packing by local search until no fewer bins are possible or each with room has been tried.

    The emptiest bin gives length away: an item moves to another bin, or is exchanged for
    a shorter one, or for two that are shorter together, or two items for one. Every
    step takes from an emptier bin and gives to a fuller one, so the sum of squared fills rises and
    the search ends.
    """
    bins = bins.copy()
    room = capacity - np.bincount(bins, weights=lengths).astype(np.int64)
    tried = np.zeros(len(room), dtype=bool)
    while room[room < capacity].sum() >= capacity:
        source = int(np.argmax(np.where(tried | (room == capacity), 0, room)))
        if tried[source] or room[source] in (0, capacity):
            break
        while room[source] < capacity and _give_length(lengths, bins, room, source):
            pass
        tried[source] = True
    return np.unique(bins, return_inverse=True)[1]


def _give_length(lengths: np.ndarray, bins: np.ndarray, room: np.ndarray, source: int) -> bool:
    """One improving step out of bin ``source``; false if there is none."""
    own = np.flatnonzero(bins == source)
    others = np.flatnonzero((bins != source) & (room[bins] > 0) & (room[bins] <= room[source]))
    if not len(others):
        return False
    target_room = room[bins[others]]

    def exchange(given: list[int], taken: list[int], target: int) -> bool:
        gain = int(lengths[given].sum() - lengths[taken].sum())
        bins[given], bins[taken] = target, source
        room[source] += gain
        room[target] -= gain
        return True

    pairs = [[int(a), int(b)] for i, a in enumerate(own) for b in own[i + 1:]]
    offers = [[int(a)] for a in own[np.argsort(-lengths[own])]]
    for given in offers:  # move
        fits = np.flatnonzero(target_room >= lengths[given[0]])
        if len(fits):
            return exchange(given, [], int(bins[others[fits[np.argmin(target_room[fits])]]]))
    for given in offers + pairs:  # one for one, two for one
        gain = lengths[given].sum() - lengths[others]
        fits = np.flatnonzero((gain > 0) & (gain <= target_room))
        if len(fits):
            best = others[fits[np.argmax(gain[fits])]]
            return exchange(given, [int(best)], int(bins[best]))
    # One for two: with the items in order of their bins, those of a pair are 1, 2, ... places apart.
    order = others[np.lexsort((lengths[others], bins[others]))]
    for apart in range(1, len(order)):
        together = np.flatnonzero(bins[order[:-apart]] == bins[order[apart:]])
        if not len(together):
            break
        one, other = order[together], order[together + apart]
        both, free = lengths[one] + lengths[other], room[bins[one]]
        for given in offers:
            gain = lengths[given[0]] - both
            fits = np.flatnonzero((gain > 0) & (gain <= free))
            if len(fits):
                at = fits[np.argmax(gain[fits])]
                return exchange(given, [int(one[at]), int(other[at])], int(bins[one[at]]))
    return False


def _packed(table: pa.Table, length: str, capacity: int, first_sequence: int) -> pa.Table:
    """``table`` with the sequence and place of every piece; sequences are numbered from ``first_sequence``."""
    lengths = table.column(length).to_numpy()
    bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    first = np.r_[True, np.diff(bins[order]) != 0]
    begins = (ends - lengths[order])[first]
    offsets = np.empty(len(bins), dtype=np.int64)
    offsets[order] = ends - lengths[order] - begins[np.cumsum(first) - 1]
    return table.append_column("sequence_id", pa.array(bins + first_sequence)).append_column("offset", pa.array(offsets))


def _packer(length: str, capacity: int, group_pieces: int | None):
    """Packs a task's pieces, ``group_pieces`` at a time or all at once."""
    def pack(batches):
        from pyspark import TaskContext

        sequence, held, rows = TaskContext.get().partitionId() << 32, [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                rows += batch.num_rows
            if rows and (batch is None or group_pieces and rows >= group_pieces):
                table = _packed(pa.Table.from_batches(held), length, capacity, sequence)
                sequence += rows
                held, rows = [], 0
                yield from table.to_batches()

    return pack


def pack_pieces(pieces: DataFrame, length: str = "length", capacity: int = 2048,
                group_pieces: int = GROUP_PIECES, in_place: bool = False) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: which sequence a piece goes to, and where in it.

    ``length`` must be between 0 and ``capacity``; null counts as 0. Pieces fill a sequence without gaps,
    from offset 0. Rows are dealt out evenly whatever they hold, so repeated rows
    crowd no task. Store ``pieces`` first: it is read twice. With ``in_place`` pieces are packed in the task that makes them instead, in the
    order they come: nothing is stored or moved, at the cost of about one unfilled sequence for each task.
    """
    source = pieces.drop("sequence_id", "offset").withColumn(length, F.coalesce(F.col(length).cast("long"), F.lit(0).cast("long")))
    schema = StructType([*source.schema]).add("sequence_id", "long").add("offset", "long")
    if not in_place:
        source = source.repartition(pieces.count() // group_pieces + 1)
    return source.mapInArrow(_packer(length, capacity, group_pieces if in_place else None), schema)


def pack_texts(docs: DataFrame, text: str, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
               group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces of :func:`token_pieces`, packed in place as by :func:`pack_pieces`.

    One Python worker per task tokenises and packs, so token ids are held once and not passed between two workers.
    """
    source, tokenise, schema = _tokeniser(docs.drop("sequence_id", "offset"), text, tokenizer_json, capacity, end_id)
    pack = _packer("length", capacity, group_pieces)
    return source.mapInArrow(lambda batches: pack(tokenise(batches)), schema.add("sequence_id", "long").add("offset", "long"))
