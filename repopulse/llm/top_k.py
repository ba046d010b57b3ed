"""Exact search of the nearest vectors by inner product.

Queries and vectors are cut into blocks, and every block of queries meets every block of vectors in
one cell of a grid. A cell's task holds its queries and multiplies them with the vectors as they
stream by, tile by tile, keeping each query's best list; the lists of all cells are merged in two levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.batches import bounded, read_table

#: About how many vector components make a block: of the queries that a task holds, and of the vectors that pass by them in one cell.
BLOCK_VALUES = 1 << 22
TILE_QUERIES = 512
MOST_PARTITIONS = 10_000
NONE = np.iinfo(np.int64).min
LISTS_A_MERGE = 64


def quantize(vectors: list[list[float]], width: int | None = None) -> np.ndarray:
    """Components as floor(256 x); shorter vectors end in zeros, longer ones than ``width`` are cut there."""
    width = max(map(len, vectors), default=0) if width is None else width
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v[:width]
    return np.floor(out * 256)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in floating point while no sum can leave the integers it holds exactly."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return (whole(a) @ whole(b).T).astype(np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k best scores and their ids, equal scores by smaller id."""
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int, bool], pa.RecordBatch]]:
    """The batches, cut where the cell or the kind of row changes."""
    for batch in batches:
        keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("query_block", "block", "candidate")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            if high > low:
                yield tuple(keys[:, low].tolist()), batch.slice(low, high - low)


def _search_cell(query_ids: np.ndarray, queries: np.ndarray, batches: Iterator[pa.RecordBatch], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best vectors; places that none took hold ``NONE``."""
    top = np.full((len(query_ids), k), NONE), np.zeros((len(query_ids), k), np.int64)
    for batch in batches:
        ids = batch["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        vectors, ids = quantize(batch["vector"].to_pylist(), queries.shape[1])[order], ids[order]
        for q in range(0, len(query_ids), TILE_QUERIES):
            rows = slice(q, q + TILE_QUERIES)
            tile = products(queries[rows], vectors)
            tile[query_ids[rows, None] == ids] = NONE
            found = []
            for _ in range(min(k, len(ids))):
                at = tile.argmax(1)  # the first, so the smallest id, among equals
                found.append((tile[np.arange(len(tile)), at], ids[at]))
                tile[np.arange(len(tile)), at] = NONE
            scores, where = (np.stack(x, 1) for x in zip(*found))
            top[0][rows], top[1][rows] = best_of(np.hstack([top[0][rows], scores]), np.hstack([top[1][rows], where]), k)
    return top


def _search_grid(width: int, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each cell; its queries stand before its candidates."""
    known = None
    for (*cell, candidate), runs in groupby(_runs(batches), lambda r: r[0]):
        parts = (batch for _, batch in runs)
        if not candidate:
            ids, vectors = zip(*((batch["id"].to_numpy(), quantize(batch["vector"].to_pylist(), width)) for batch in parts))
            known = cell, np.concatenate(ids), np.concatenate(vectors)
        elif known and known[0] == cell:
            scores, found = _search_cell(*known[1:], parts, k)
            row, place = np.nonzero(scores != NONE)
            yield pa.RecordBatch.from_arrays([pa.array(known[1][row]), pa.array(found[row, place]), pa.array(scores[row, place]), pa.array(np.full(len(row), cell[1], np.int32))],
                                             ["query_id", "vec_id", "score", "block"])


def _merge(lists: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The k best rows for every row for which ``is_query`` holds, among all rows but its own.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are quantised to floor(256 x); the
    score is the integer inner product, and equal scores go to the smaller id. Vectors that are
    null or hold a null or non-finite component take no part, nor do null ids. If an id occurs more
    than once, the smallest of its vectors asks, and all of the others' rows can be found. Missing components
    of shorter vectors count as zeros. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    bounded(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = queries.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    block = max(1, BLOCK_VALUES // max(asked.width, 1))
    query_blocks = max(1, -(-asked.n // block))
    blocks = max(3 * spark.sparkContext.defaultParallelism, -(-rows.count() // block))  # work for every core, even with few vectors
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    grid = queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"), every(blocks).alias("block"), F.lit(False).alias("candidate"))
    grid = grid.unionByName(rows.select("id", "vector", every(query_blocks).alias("query_block"), F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block"),
                                        F.lit(True).alias("candidate")))
    cell = ["query_block", "block"]
    lists = (grid.repartition(min(query_blocks * blocks, MOST_PARTITIONS), *cell).sortWithinPartitions(*cell, "candidate").mapInArrow(
        lambda batches: _search_grid(asked.width, k, batches), "query_id long, vec_id long, score long, block int").withColumn("part", F.col("block") % LISTS_A_MERGE))
    merged = _merge(_merge(lists, k, "query_id", "part"), k, "query_id")
    return merged.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
