"""k-means over a vector-approximation file (VA-file).

Every vector is stored twice: whole, in files that can be read from any place, and as one
small cell number for each dimension. The cells of a dimension hold about equally many vectors. For
each centroid a lookup table gives the least and the greatest that a cell can add to the distance, so a
scan of the cell numbers alone yields an interval for the distance to every centroid. Only where the
intervals of the nearest centroids overlap is the whole vector fetched and the distance computed.

A round of k-means needs the sum of each cluster's vectors. It is carried along: a vector is
fetched when it may have changed its cluster, and moves from one sum to the other.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import stored
from wattlake.sources.sinks import filesystem
from wattlake.sources.workspace import run_folder

# Greatest absolute component for which the distance of 64 dimensions stays exact in 64 bits.
LARGEST = 2**27
# Fetched vectors with at most this many others between them are read in one go.
GAP = 64
BLOCK_SCHEMA = "file string, first long, size int, ids binary, cells binary"


@dataclass(frozen=True)
class VectorFile:
    """``blocks`` of approximated vectors and the ``edges`` of the cells: cell i of a dimension spans edge i to edge i + 1 - 1."""

    blocks: DataFrame
    edges: np.ndarray

    @property
    def dims(self) -> int:
        return len(self.edges)


def write_vector_file(vectors: DataFrame, vec_id: str, values: str, dims: int, bits: int = 8) -> VectorFile:
    """Stores whole-number vectors of ``dims`` components with their cell numbers of at most 8 ``bits``.

    Rows with a null id, a null or shorter or longer vector, or a null component are left out. Components of ``LARGEST`` or more raise
    an error, as distances would no longer be exact. The files lie below the session's checkpoint folder.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(values).cast("array<long>").alias("values")).where(
        F.col("id").isNotNull() & (F.size("values") == dims) & F.forall("values", lambda x: x.isNotNull()))
    cells = 1 << bits
    inner = [i / cells for i in range(1, cells)]
    spread = rows.select(F.posexplode("values").alias("dim", "value")).groupBy("dim").agg(
        F.min("value"), F.max("value"), F.percentile_approx("value", inner, 100 * cells)).collect()
    edges = np.zeros((dims, cells + 1), dtype=np.int64)
    for dim, least, most, between in spread:
        if max(-least, most) >= LARGEST:
            raise ValueError(f"component {dim} reaches {max(-least, most)}, beyond exact distances")
        edges[dim] = [least, *between, most + 1]
    folder = run_folder(spark, "vector_file")

    def write(batches):
        with ExitStack() as stack:
            file, out, first = f"{folder}/{uuid4().hex}.vectors", None, 0
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    fs, path = filesystem(file)
                    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = stack.enter_context(fs.open_output_stream(path))
                matrix = batch.column(1).flatten().to_numpy().reshape(-1, dims)
                out.write(matrix.astype("<i4").tobytes())
                numbers = [np.searchsorted(edges[d, 1:-1], matrix[:, d], side="right") for d in range(dims)]
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "first": pa.array([first], pa.int64()), "size": pa.array([len(matrix)], pa.int32()),
                    "ids": [batch.column(0).to_numpy().astype("<i8").tobytes()],
                    "cells": [np.array(numbers, dtype=np.uint8).tobytes()]})
                first += len(matrix)

    return VectorFile(stored(spark, rows.mapInArrow(write, BLOCK_SCHEMA), "vector_cells"), edges)


def distance_tables(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest that each cell of each dimension adds to the squared distance to each centroid.

    The squared distance to the centroids' middle, the same for all of them, is left out. What remains depends on a component
    only in proportion, so the intervals are far narrower than those of whole distances.
    """
    middle = centroids.mean(axis=0)
    apart = (centroids - middle).T[:, None, :]
    own = (centroids.astype(np.float64)**2 - middle**2).T[:, None, :]
    at_edges = own - 2 * edges[:, :-1, None] * apart, own - 2 * (edges[:, 1:, None] - 1) * apart
    return np.minimum(*at_edges), np.maximum(*at_edges)


def _settled(cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of every vector by its cells alone; -1 where intervals overlap."""
    low, high = (sum(table[d][cells[d]] for d in range(len(cells))) for table in tables)
    best, rows = high.argmin(axis=1), np.arange(len(high))
    bound = high[rows, best]
    low[rows, best] = np.inf
    # The margin covers rounding in the sums of the tables.
    return np.where(low.min(axis=1) > bound + 1e-9 * np.abs(high).max(axis=1) + 1e-3, best, -1)


def _fetch(opened, dims: int, first: int, wanted: np.ndarray) -> np.ndarray:
    """The whole vectors at the ascending places ``wanted`` of a block."""
    found = []
    for stretch in np.split(wanted, np.flatnonzero(np.diff(wanted) > GAP) + 1):
        if len(stretch):
            begin, end = int(stretch[0]), int(stretch[-1]) + 1
            data = opened.read_at((end - begin) * dims * 4, (first + begin) * dims * 4)
            found.append(np.frombuffer(data, dtype="<i4").reshape(-1, dims)[stretch - begin])
    return np.concatenate(found).astype(np.int64) if found else np.empty((0, dims), dtype=np.int64)


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and the exact squared distance; of equally near ones the first."""
    distances = np.stack([((vectors - c)**2).sum(axis=1) for c in centroids], axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def _blocks(batches) -> Iterator[tuple]:
    """Every block with its file opened; the handle is closed after use."""
    for batch in batches:
        for block in batch.to_pylist():
            fs, path = filesystem(block["file"])
            with fs.open_input_file(path) as opened:
                yield block, opened


def _moves(vectors: VectorFile, old: np.ndarray | None, new: np.ndarray) -> tuple[np.ndarray, int]:
    """What clusters gain in members (last column) and sums when centroids go from ``old`` to ``new``; and the vectors fetched."""
    dims, edges = vectors.dims, vectors.edges

    def move(batches):
        tables = [distance_tables(edges, c) for c in (old, new) if c is not None]
        gain, fetched = np.zeros((len(new), dims + 1), dtype=np.int64), 0
        for block, opened in _blocks(batches):
            cells = np.frombuffer(block["cells"], dtype=np.uint8).reshape(dims, -1)
            known = [_settled(cells, t) for t in tables]
            same = (known[0] == known[-1]) & (known[0] >= 0) if old is not None else np.zeros(block["size"], dtype=bool)
            whole = _fetch(opened, dims, block["first"], np.flatnonzero(~same))
            fetched += len(whole)
            counted = np.c_[whole, np.ones(len(whole), dtype=np.int64)]
            np.add.at(gain, _nearest(whole, new)[0], counted)
            if old is not None:
                np.subtract.at(gain, _nearest(whole, old)[0], counted)
        cluster, place = np.nonzero(gain)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.r_[cluster, -1], pa.int32()), "place": pa.array(np.r_[place, 0], pa.int32()),
            "value": pa.array(np.r_[gain[cluster, place], fetched], pa.int64())})

    rows = vectors.blocks.select("file", "first", "size", "cells").mapInArrow(move, "cluster int, place int, value long")
    gain, fetched = np.zeros((len(new), dims + 1), dtype=object), 0
    for cluster, place, value in rows.groupBy("cluster", "place").agg(F.sum("value")).collect():
        if cluster < 0:
            fetched = value
        else:
            gain[cluster, place] = value
    return gain, fetched


def fit_centroids(vectors: VectorFile, start: list[list[int]], rounds: int) -> tuple[np.ndarray, list[int]]:
    """The centroids after ``rounds`` of assigning and averaging from ``start``, and how many vectors each round fetched.

    Averages are exact and rounded down; a centroid without vectors stays where it is. Equally near centroids
    go by their order.
    """
    old, new, totals, fetched = None, np.array(start, dtype=np.int64), 0, []
    for _ in range(rounds):
        gain, count = _moves(vectors, old, new)
        totals = totals + gain
        fetched.append(count)
        old, new = new, np.array([[int(x) // int(row[-1]) for x in row[:-1]] if row[-1] else c.tolist()
                                  for c, row in zip(new, totals)], dtype=np.int64)
    return new, fetched


def assign(vectors: VectorFile, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and exact squared ``distance`` of every vector."""
    dims = vectors.dims

    def nearest(batches):
        for block, opened in _blocks(batches):
            best, distances = _nearest(_fetch(opened, dims, block["first"], np.arange(block["size"])), centroids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(block["ids"], dtype="<i8")), pa.array(best, pa.int32()), pa.array(distances)],
                names=["id", "cluster", "distance"])

    return vectors.blocks.select("file", "first", "size", "ids").mapInArrow(nearest, "id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, vec_id: str, values: str, dims: int, clusters: int, rounds: int,
                    first: Column, bits: int = 8) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every whole-number vector, and the final centroids.

    The ``clusters`` rows that come first by ``first`` are the starting centroids; fewer rows make fewer clusters. Rows that :func:`write_vector_file`
    leaves out get no row here. Repeated rows count as often as they occur. An empty table gives an empty result and no centroids.
    """
    usable = vectors.where(F.col(vec_id).isNotNull() & (F.size(values) == dims) & F.forall(values, lambda x: x.isNotNull()))
    start = [list(r[0]) for r in usable.orderBy(first, values).select(values).limit(clusters).collect()]
    if not start:
        empty = vectors.sparkSession.createDataFrame([], "id long, cluster int, distance long")
        return empty.withColumnRenamed("id", vec_id), []
    file = write_vector_file(vectors, vec_id, values, dims, bits)
    centroids, _ = fit_centroids(file, start, rounds)
    return stored(vectors.sparkSession, assign(file, centroids), "clusters").withColumnRenamed("id", vec_id), centroids.tolist()
