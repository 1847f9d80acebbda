"""Runs: stretches of words that repeat with a fixed period at least four times over.

Periods below eight are found by comparing every word with the word that far ahead. For
longer ones, each power of two t stands for the periods from t to 2t - 1. At that scale a
string synchronising set picks a few positions by the hash of the t words that follow: a
position belongs to it if it or the one t words on has the smallest hash of all between
them. Whether it does depends on the next 2t words alone, so equal stretches are picked at
equal places. In a run with such a period, a picked position and the next one with the same
2t words lie exactly one period apart; that pair proposes the run, which is then grown
in both directions. Places inside shorter-period runs, found at earlier scales, are left out
of the choice, so long monotonous stretches don't fill the set.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

DIRECT_PERIODS = 8
LEAST_EXPONENT = 4
BATCH_BYTES = 4 << 20
NONE = np.uint64(2**64 - 1)
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One well-spread number for every pair of numbers."""
    z = x * np.uint64(0x9E3779B97F4A7C15) + (y ^ (y >> np.uint64(31)))
    z = (z ^ (z >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(32))


def _ahead(values: np.ndarray, step: int) -> np.ndarray:
    """``values`` moved ``step`` places to the left; the last ones stay where they are."""
    moved = values.copy()
    moved[:len(values) - step] = values[step:]
    return moved


def _equal_ahead(words: np.ndarray, one: int, other: int, step: int) -> int:
    """How many words from ``one`` on equal those from ``other`` on, going by ``step`` (1 or -1)."""
    found, chunk = 0, 64
    while True:
        room = min(chunk, len(words) - other if step > 0 else one + 1)
        if room <= 0:
            return found
        if step > 0:
            differ = np.flatnonzero(words[one:one + room] != words[other:other + room])
        else:
            differ = np.flatnonzero((words[one - room + 1:one + 1] != words[other - room + 1:other + 1])[::-1])
        if len(differ):
            return found + int(differ[0])
        found, one, other, chunk = found + room, one + step * room, other + step * room, chunk * 2


def _synchronising(hashes: np.ndarray, scale: int, covered: np.ndarray) -> np.ndarray:
    """Positions whose hash, or the one ``scale`` places on, is the least of all from one to the other."""
    hashes = np.where(covered, NONE, hashes)
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least, _ahead(least, width))
        width *= 2
    end = _ahead(hashes, scale)
    least = np.minimum(least, end)
    return np.flatnonzero((least != NONE) & ((hashes == least) | (end == least)))


def find_runs(words: np.ndarray, longest: int, least_length: int = 6, exponent: int = LEAST_EXPONENT) -> np.ndarray:
    """``start``, ``length`` and smallest ``period`` of every run, as rows in order of start, then period.

    ``words`` holds texts of at most ``longest`` words as word numbers (unsigned, 64 bits), each
    followed by a number that occurs nowhere else, so that no run crosses it. A run has at least ``least_length``
    words and ``exponent`` periods, and can't be extended.
    """
    if exponent < LEAST_EXPONENT:
        raise ValueError(f"runs are found from {LEAST_EXPONENT} periods on")
    runs = {}
    for period in range(1, min(DIRECT_PERIODS, longest)):
        breaks = np.r_[-1, np.flatnonzero(words[:-period] != words[period:]), len(words) - period]
        lengths = np.diff(breaks) - 1 + period
        for at in np.flatnonzero(lengths >= max(least_length, exponent * period)):
            runs.setdefault((int(breaks[at]) + 1, int(lengths[at])), period)
    scale, hashes = 1, words
    while exponent * scale <= longest:
        double = _mixed(hashes, _ahead(hashes, scale))
        if scale >= DIRECT_PERIODS:
            edges = np.zeros(len(words) + 1, dtype=np.int32)
            for (start, length), period in runs.items():
                if 4 * period <= scale <= length:
                    edges[start] += 1
                    edges[start + length - scale + 1] -= 1
            picked = _synchronising(hashes, scale, np.cumsum(edges[:-1]) > 0)
            order = np.argsort(double[picked], kind="stable")
            places, contexts = picked[order], double[picked][order]
            periods = np.diff(places)
            paired = np.flatnonzero((contexts[1:] == contexts[:-1]) & (periods >= scale) & (periods < 2 * scale))
            known = {}
            for place, period in sorted(zip(places[paired].tolist(), periods[paired].tolist())):
                if place < known.get(period, 0):
                    continue
                start = place - _equal_ahead(words, place - 1, place - 1 + period, -1)
                end = place + period + _equal_ahead(words, place, place + period, 1)
                known[period] = end - period
                if end - start >= max(least_length, exponent * period):
                    runs.setdefault((start, end - start), period)
        scale, hashes = 2 * scale, double
    return np.array(sorted((s, n, p) for (s, n), p in runs.items()), dtype=np.int64).reshape(-1, 3)


def _similar_lengths(texts: list[list[bytes]]) -> list[list[int]]:
    """Indexes of the texts that have words, grouped by length to within a factor of two."""
    groups = {}
    for i, words in enumerate(texts):
        if words:
            groups.setdefault(len(words).bit_length(), []).append(i)
    return list(groups.values())


def _collapse(texts: list[list[bytes]], least_length: int, exponent: int) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of every text, and its words without the repetitions."""
    runs, kept = [[] for _ in texts], [b" ".join(words) for words in texts]
    for group in _similar_lengths(texts):
        sizes = np.array([len(texts[i]) for i in group])
        ends = np.cumsum(sizes + 1)
        numbers = np.empty(ends[-1], dtype=np.int64)
        for i, end, size in zip(group, ends, sizes):
            numbers[end - size - 1:end - 1] = np.fromiter(map(hash, texts[i]), np.int64, size)
            numbers[end - 1] = hash((i, end, "end"))
        found = find_runs(numbers.view(np.uint64), int(sizes.max()), least_length, exponent)
        owners = np.searchsorted(ends, found[:, 0], side="right")
        for owner in np.unique(owners):
            i, own = group[owner], found[owners == owner] - [ends[owner] - sizes[owner] - 1, 0, 0]
            edges = np.zeros(sizes[owner] + 1, dtype=np.int32)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            runs[i] = [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()]
            kept[i] = b" ".join(compress(texts[i], (np.cumsum(edges[:-1]) == 0).tolist()))
    return runs, kept


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_length: int = 6,
                  exponent: int = LEAST_EXPONENT) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``; other columns are left out.

    Words are what ASCII white space separates; they are compared by 64-bit hash. ``runs`` holds the ``start``
    (word number from 0), ``length`` and smallest ``period`` of every run, by start, then period. ``collapsed`` is
    the text, joined by single spaces, without the words that repeat an earlier period of a run. A
    null or blank text has no runs and collapses to an empty text. Repeated rows and null ids stay as they are.
    """
    def run(batches):
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            ends, at = np.cumsum(sizes, dtype=np.int64), 0
            while at < batch.num_rows:
                before = ends[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(ends, before + BATCH_BYTES, side="right")))
                part = batch.slice(at, end - at)
                texts = [(t or b"").split() for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                runs, kept = _collapse(texts, least_length, exponent)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(runs, pa.list_(RUN_TYPE)), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=[doc_id, "runs", "collapsed"])
                at = end

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("string").alias("text"))
    more = StructType.fromDDL("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return rows.mapInArrow(run, StructType([StructField(doc_id, rows.schema["doc"].dataType), *more]))
