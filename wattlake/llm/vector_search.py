"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are stored in blocks, each a small matrix with the largest and smallest value of every dimension.
Rows near the same one of a few drawn vectors are neighbours there, which keeps these ranges narrow. For a query, the sum of its best products with those
extremes bounds every score in a block. Blocks are visited from the highest bound down, scored whole,
and left alone once their bound falls below the k-th best score found.

Queries and blocks are dealt into a grid of cells that are searched apart, so no task
holds all of either; the best k of each cell are merged per query.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.columns import stored

BLOCK_VECTORS = 256
# Drawn vectors that rows are grouped by.
GROUPS = 64
# Blocks and queries of one cell of the grid.
CELL_BLOCKS, CELL_QUERIES = 64, 4096
# Sums of products stay exact in double precision below this.
EXACT = 2.0**53

BLOCK_SCHEMA = "first long, size int, dims int, ids binary, vectors binary"
HIT_SCHEMA = "query_id long, vec_id long, score long"


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is null or holds a null, NaN or infinity."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(lists: pa.Array) -> np.ndarray:
    """One row per list; a shorter list ends in zeros."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype="<i8")
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def build_blocks(vectors: DataFrame, vec_id: str, values: str, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Blocks of similar vectors, as packed 64-bit numbers; rows with a null id or vector are left out.

    Rows are ordered by the nearest of ``GROUPS`` vectors that a hash of the ids draws, then by id. The draw shapes the
    blocks, not what a search finds. A shorter vector counts as one that ends in zeros.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(values).cast("array<long>").alias("values"))
    rows = rows.where("id is not null and values is not null")
    drawn = [r["values"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(GROUPS).collect()]
    centres = _matrix(pa.array(drawn, pa.list_(pa.int64()))).astype(float)

    def group(batches):
        for batch in batches:
            held = _matrix(batch.column(1)).astype(float)
            dims = max(held.shape[1], centres.shape[1])
            near = _wide(centres, dims, float)
            nearest = np.argmin((near**2).sum(axis=1) - 2 * _wide(held, dims, float) @ near.T, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], names=["id", "values", "near"])

    rows = rows.mapInArrow(group, "id long, values array<long>, near int")
    rows = rows.repartitionByRange("near", "id").sortWithinPartitions("near", "id").select("id", "values")

    def pack(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, block_vectors):
                batch = whole.slice(at, block_vectors)
                ids, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1))
                yield pa.RecordBatch.from_pydict({
                    "first": pa.array([ids[0]], pa.int64()), "size": pa.array([len(ids)], pa.int32()),
                    "dims": pa.array([matrix.shape[1]], pa.int32()), "ids": [ids.astype("<i8").tobytes()],
                    "vectors": [matrix.tobytes()]})

    return rows.mapInArrow(pack, BLOCK_SCHEMA)


def _unpack(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["vectors"], "<i8").reshape(r["size"], r["dims"]))
            for r in table.select(["ids", "vectors", "size", "dims"]).to_pylist()]


def _wide(vectors: np.ndarray, dims: int, kind) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, dims - vectors.shape[1]))).astype(kind)


def block_bounds(queries: np.ndarray, blocks: list[np.ndarray]) -> np.ndarray:
    """For every query and block, a number that no inner product of theirs exceeds."""
    highest, lowest = np.array([v.max(axis=0) for v in blocks]), np.array([v.min(axis=0) for v in blocks])
    return np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T


def search_blocks(queries: list[tuple], blocks: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` candidates of every query among ``blocks``: query ids, vector ids and scores.

    Both are lists of (ids, vectors). A query's own id is no candidate; ties go to the smaller id.
    """
    dims = max(v.shape[1] for _, v in queries + blocks)
    largest = [max(1, int(np.abs(v).max(initial=0))) for side in (queries, blocks) for _, v in side]
    kind = np.float64 if max(largest) ** 2 * dims < EXACT else np.int64
    query_ids = np.concatenate([ids for ids, _ in queries])
    asked = np.concatenate([_wide(v, dims, kind) for _, v in queries])
    held = [(ids, _wide(v, dims, kind)) for ids, v in blocks]
    bounds = block_bounds(asked, [v for _, v in held])
    found: list[tuple] = []
    for query_id, query, bound in zip(query_ids, asked, bounds):
        best_ids, best = np.empty(0, dtype=np.int64), np.empty(0, dtype=kind)
        for at in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[at] < best[-1]:
                break
            ids, vectors = held[at]
            scores = vectors @ query
            close = ids != query_id
            if len(best) == k:
                close &= scores >= best[-1]
            if close.any():
                best_ids, best = np.concatenate([best_ids, ids[close]]), np.concatenate([best, scores[close]])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
        found.append((np.full(len(best), query_id), best_ids, best.astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found))


def top_k(vectors: DataFrame, vec_id: str, values: str, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows (all of them, if fewer).

    ``values`` is an array of whole numbers, such as ``whole_numbers`` gives; null vectors and ids take no part.
    ``is_query`` is a condition on ``vectors``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties
    go to the smaller id. Ids should be unique: rows that share an id are candidates of their own, but not for
    each other.
    """
    spark = vectors.sparkSession
    blocks = stored(spark, build_blocks(vectors, vec_id, values), "vector_blocks")
    queries = stored(spark, build_blocks(vectors.where(is_query), vec_id, values), "query_blocks")

    def dealt(table: DataFrame, per_cell: int) -> tuple[DataFrame, int]:
        rows = table.count()
        cells = -(-rows // per_cell) or 1
        return table.withColumn("own", F.pmod(F.xxhash64("first"), F.lit(cells)).cast("int")), cells

    blocks, columns = dealt(blocks, CELL_BLOCKS)
    queries, lines = dealt(queries, CELL_QUERIES // BLOCK_VECTORS)
    left = queries.select("*", F.col("own").alias("line"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"))
    right = blocks.select("*", F.col("own").alias("column"), F.explode(F.sequence(F.lit(0), F.lit(lines - 1))).alias("line"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        hits = search_blocks(_unpack(asked), _unpack(held), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, hits))))

    hits = left.groupBy("line", "column").cogroup(right.groupBy("line", "column")).applyInArrow(search, HIT_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
