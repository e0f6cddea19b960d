"""Exact search for the vectors with the largest inner products.

A score is the sum of partial scores over groups of components. In three
phases, tasks first gather the best rows of each partial score list; the k-th
best total among them is a safe cutoff, for the k best can't lie below it. A
total that reaches the cutoff has a partial score of at least an equal share of
it, so the second phase collects only rows with such a share in some group, and
the third resolves their totals exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microsurvey.llm.common import settled, table

#: Queries that are searched together; their vectors and cutoffs go to every task.
BLOCK_QUERIES = 4096
#: Groups of components with a partial score each.
SCORE_LISTS = 4
#: Scores of queries by rows that a task holds at a time.
_TILE = 1 << 21


class QueryBlock:
    """Some queries with vectors of one length, and how to score rows for them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.cuts = np.linspace(0, vectors.shape[1], SCORE_LISTS + 1).astype(int)
        self.most = float(np.abs(vectors).max(initial=0))

    def partial_scores(self, rows: np.ndarray, first: int, last: int) -> np.ndarray:
        """Scores (list, query, row) of queries first to last, in a type that
        holds every sum exactly."""
        bound = self.most * float(np.abs(rows).max(initial=0)) * rows.shape[1]
        kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
        queries, rows = self.vectors[first:last].astype(kind), rows.astype(kind)
        return np.stack([queries[:, a:b] @ rows[:, a:b].T for a, b in zip(self.cuts, self.cuts[1:], strict=False)])

    def tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query places, ids of rows, partial scores), tile by tile."""
        for ids, rows in (found for batch in batches for found in whole_vectors(batch) if found[1].shape[1] == self.vectors.shape[1]):
            step = max(1, _TILE // SCORE_LISTS // len(ids))
            for first in range(0, len(self.ids), step):
                parts = self.partial_scores(rows, first, first + step)
                yield np.arange(first, first + parts.shape[1]), ids, parts

    def gathered(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best totals of a task's rows among those that lead a list."""
        best = np.full((len(self.ids), self.k), np.iinfo(np.int64).min)
        for places, ids, parts in self.tiles(batches):
            own = self.ids[places][:, None] == ids
            lead = np.concatenate([np.argpartition(-part, min(self.k, len(ids) - 1), axis=1)[:, : self.k + 1] for part in parts], axis=1)
            lead.sort(axis=1)
            totals = np.take_along_axis(parts.sum(0), lead, 1).astype(np.int64)
            again = np.diff(lead, axis=1, prepend=-1) == 0
            totals[again | np.take_along_axis(own, lead, 1)] = np.iinfo(np.int64).min
            best[places] = np.sort(np.concatenate([best[places], totals], axis=1), axis=1)[:, -self.k :]
        query, rank = np.nonzero(best > np.iinfo(np.int64).min)
        yield _batch(query=query, score=best[query, rank])

    def collected(self, batches: Iterator[pa.RecordBatch], cutoffs: np.ndarray) -> Iterator[pa.RecordBatch]:
        """All rows whose total reaches the query's cutoff."""
        for places, ids, parts in self.tiles(batches):
            cutoff = cutoffs[places][:, None]
            query, row = np.nonzero((parts * SCORE_LISTS >= cutoff).any(0) & (self.ids[places][:, None] != ids))
            totals = parts[:, query, row].sum(0).astype(np.int64)
            enough = totals >= cutoff[query, 0]
            yield _batch(query_id=self.ids[places][query[enough]], vec_id=ids[row[enough]], score=totals[enough])


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns))


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) of the rows of (id, vector) for each length of vectors;
    null ids and vectors and those with a null part are left out."""
    ids, vectors = batch.column(0), batch.column(1)
    sizes = np.asarray(vectors.value_lengths().fill_null(-1))
    for size in np.unique(sizes[sizes >= 0]):
        some = pa.array((sizes == size) & np.asarray(ids.is_valid()))
        values = vectors.filter(some).flatten()
        nulls = np.asarray(values.is_null()).reshape(-1, size) if size else np.zeros((len(ids.filter(some)), 0), bool)
        whole = ~nulls.any(1)
        if whole.any():
            yield np.asarray(ids.filter(some))[whole], np.asarray(values.fill_null(0)).reshape(len(whole), size)[whole]


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k largest inner products of
    each query with the vectors, equal ones by ascending vec_id.

    Both tables have (vec_id long, vector array<long>). A row with the query's
    own vec_id is not compared with it; repeated rows count each. Null ids,
    null vectors and vectors with a null part take no part, and vectors are
    compared with those of the same length only. Sums must fit 61 bits. Queries
    are taken in blocks of BLOCK_QUERIES, each against all vectors.
    """
    spark, found = vectors.sparkSession, []
    for block in _blocks(queries, k):
        gathered = vectors.mapInArrow(lambda batches, b=block: b.gathered(batches), "query long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
        cutoffs = np.full(len(block.ids), np.iinfo(np.int64).min)
        for query, score in gathered.withColumn("place", place).where(F.col("place") == k).select("query", "score").collect():  # one for each query of the block
            cutoffs[query] = score
        found.append(vectors.mapInArrow(lambda batches, b=block, c=cutoffs: b.collected(batches, c), "query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = found[0] if len(found) == 1 else settled(found[0])
    for more in found[1:]:
        rows = rows.union(settled(more))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(queries: DataFrame, k: int) -> Iterator[QueryBlock]:
    """The queries in blocks of equal length; the driver holds few at a time."""
    waiting: dict[int, list[tuple[int, list[int]]]] = {}
    for row in queries.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").distinct().toLocalIterator():
        some = waiting.setdefault(len(row[1]), [])
        some.append((row[0], row[1]))
        if len(some) == BLOCK_QUERIES:
            yield _block(waiting.pop(len(row[1])), k)
    for some in waiting.values():
        yield _block(some, k)


def _block(rows: list[tuple[int, list[int]]], k: int) -> QueryBlock:
    return QueryBlock(np.array([i for i, _ in rows], np.int64), np.array([v for _, v in rows], np.int64).reshape(len(rows), -1), k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by the inner product
    of components rounded down to 256ths. Non-finite vectors take no part."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = table(spark, folder, "embeddings").where(finite)
    vectors = whole.select(F.col("vec_id").cast("long"), F.transform(value, lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
