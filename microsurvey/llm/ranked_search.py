"""Ranked lexical search over posting lists with range-maximum tables.

Documents are indexed in shards. A shard's posting list of a term holds the
documents with it, in order, and a sparse table gives the posting of most impact
in any range of the list. An interval of documents can't score more than the sum
of its terms' maxima. So the search takes the most promising interval first,
scores the document that contributes most, and goes on with what lies on either
side of it, until no interval left can enter the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microsurvey.llm.common import batch_texts, hashed_words, table, text_slices, written

#: Query texts that are searched together; their terms go to every task.
BLOCK_QUERIES = 1000
#: Postings and documents after which a shard is full.
SHARD_POSTINGS, SHARD_DOCUMENTS = 1 << 20, 1 << 18
#: Intervals that are split at a time.
_WAVE = 128
_POSTINGS = "shard long, term int, places array<int>, counts array<int>, ids array<long>"

#: Terms are runs of ASCII letters and digits and of all other characters; only A-Z change.
_TERM_BYTES = np.full(256, 32, np.uint8)
_TERM_BYTES[48:58], _TERM_BYTES[97:123], _TERM_BYTES[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
_TERM_BYTES[65:91] = np.arange(97, 123)


def hashed_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all terms, index of each text's first term) of one
    slice of texts after the other."""
    for first, _, data, offsets in text_slices(texts):
        hashes, _, _, begins = hashed_words(_TERM_BYTES[data], offsets)
        yield first, hashes, begins


class Shard:
    """Posting lists of the wanted terms over some documents."""

    def __init__(self):
        self.ids: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.postings: list[np.ndarray] = []  # (term, place, count) as columns
        self.n = self.documents = 0

    def add(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> None:
        self.postings.append(np.stack([terms, rows + self.documents, counts]))
        self.ids.append(ids)
        self.sizes.append(sizes)
        self.n += len(terms)
        self.documents += len(ids)

    def rows(self, number: int) -> pa.RecordBatch:
        """A row for each posting list, and one without a term for the
        documents' ids and sizes; places follow the order of the ids."""
        ids, sizes = np.concatenate(self.ids), np.concatenate(self.sizes)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        terms, rows, counts = np.concatenate(self.postings, axis=1)
        by_term = np.lexsort((place[rows], terms))
        names, starts = np.unique(terms[by_term], return_index=True)
        ends = np.append(starts, len(terms))
        lists = lambda values, offsets: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(names) + 1, number), pa.int64()),
                pa.array([*names.tolist(), None], pa.int32()),
                lists(place[rows][by_term].astype(np.int32), np.append(ends, ends[-1])),
                lists(np.concatenate([counts[by_term], sizes[order]]).astype(np.int32), np.append(ends, ends[-1] + len(ids))),
                lists(ids[order], np.append(np.zeros(len(ends), np.int32), len(ids))),
            ],
            ["shard", "term", "places", "counts", "ids"],
        )


def posting_lists(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Posting lists of the terms whose hashes are in ``wanted`` (sorted), in
    shards of the documents."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = Shard(), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for first, hashes, begins in hashed_terms(batch.column(1)):
                sizes = np.diff(begins)
                term = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                known = np.flatnonzero(wanted[term] == hashes)
                row = np.searchsorted(begins, known, "right") - 1
                pairs, counts = np.unique(row * len(wanted) + term[known], return_counts=True)
                shard.add(ids[first : first + len(sizes)], sizes, pairs % len(wanted), pairs // len(wanted), counts)
                if shard.n >= SHARD_POSTINGS or shard.documents >= SHARD_DOCUMENTS:
                    yield shard.rows(number)
                    shard, number = Shard(), number + 1
        if shard.documents:
            yield shard.rows(number)

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(index, _POSTINGS)


class MaximumTables:
    """Finds the posting of most impact in ranges of the posting lists.

    Lists stand one after the other; ``keys`` is list * documents + place, in
    order. ``tables[j][i]`` is the best posting of the 2**j from i on.
    """

    def __init__(self, keys: np.ndarray, impacts: np.ndarray, longest: int, documents: int):
        self.keys, self.documents = keys, documents
        self.impacts = np.append(impacts, 0)  # the last is that of no posting
        now = np.arange(len(keys), dtype=np.int32)
        self.tables = np.tile(now, (max(1, longest.bit_length()), 1))
        for j in range(1, len(self.tables)):
            half = 1 << j - 1
            left, right = self.tables[j - 1][:-half], self.tables[j - 1][half:]
            self.tables[j][: len(left)] = np.where(impacts[right] > impacts[left], right, left)
        self.log = np.frexp(np.arange(longest + 1))[1] - 1

    def best(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of the best posting in each range, len(keys) for none."""
        some = end > first
        j = self.log[np.where(some, end - first, 1)]
        left = self.tables[j, np.where(some, first, 0)]
        right = self.tables[j, np.where(some, end - (1 << j), 0)]
        return np.where(some, np.where(self.impacts[right] > self.impacts[left], right, left), len(self.keys))

    def search(self, lists: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best documents with a score above 0,
        equal ones by ascending place."""
        base = (lists * self.documents)[:, None]
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        state = self._bounded(np.zeros(1, np.int64), np.searchsorted(self.keys, base), np.searchsorted(self.keys, base + self.documents), weights)
        while True:
            start, first, end, bound, split = state
            least = (scores[-1], places[-1]) if len(scores) == k else (0, -1)
            alive = np.flatnonzero((bound > least[0]) | (bound == least[0]) & (start < least[1]))
            if not len(alive):
                return places, scores
            if len(alive) > _WAVE:
                parted = np.argpartition(-bound[alive], _WAVE)
                now, later = alive[parted[:_WAVE]], alive[parted[_WAVE:]]
            else:
                now, later = alive, alive[:0]
            at = np.searchsorted(self.keys, base + split[now])
            hit = (at < end[:, now]) & (self.keys[np.minimum(at, len(self.keys) - 1)] == base + split[now])
            score = (np.where(hit, self.impacts[at], 0) * weights[:, None]).sum(0)
            places, scores = np.concatenate([places, split[now]]), np.concatenate([scores, score])
            order = np.lexsort((places, -scores))[:k]
            places, scores = places[order], scores[order]
            starts = np.concatenate([split[now] + 1, start[now]])
            new = self._bounded(starts, np.concatenate([at + hit, first[:, now]], 1), np.concatenate([end[:, now], at], 1), weights)
            state = tuple(np.concatenate([old[..., later], more], -1) for old, more in zip(state, new, strict=True))

    def _bounded(self, start: np.ndarray, first: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Intervals by their first document and as ranges of each list, with the most that a document can
        score in them and the document to split them at."""
        best = self.best(first, end)
        most = self.impacts[best] * weights[:, None]
        leader = best[most.argmax(0), np.arange(most.shape[1])]
        return start, first, end, most.sum(0), self.keys[np.minimum(leader, len(self.keys) - 1)] % self.documents


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the k best documents (doc_id, text)
    for each query (item_id, text), equal scores by ascending doc_id.

    A term found tf times in a document of n terms gives w * (10**9 * tf div
    (1000 * tf + 12 * m)), for each time the query has it: m is the document's
    length in percent of the mean, by three quarters the mean itself, and w the
    term's weight, floor(1000 * ln((2 * N + 2) / (2 * df + 1))). Documents without a
    term count nowhere; those without a doc_id are left out. Repeated documents
    count each, repeated queries once. Null or empty queries find nothing.
    Queries are taken in blocks of BLOCK_QUERIES, each against all documents.
    """
    spark = docs.sparkSession
    batch_texts(spark)
    found = spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    block: list[tuple] = []
    for query in queries.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        block.append(tuple(query))
        if len(block) == BLOCK_QUERIES:
            found = found.union(written(_ranked_block(docs, block, found.schema, k)))
            block = []
    return found.union(_ranked_block(docs, block, found.schema, k)) if block else found


def _ranked_block(docs: DataFrame, block: list[tuple], schema, k: int) -> DataFrame:
    spark = docs.sparkSession
    terms = [np.concatenate([h for _, h, _ in hashed_terms(pa.array([text]))]) for _, text in block]
    wanted = np.unique(np.concatenate([*terms, np.zeros(1, np.uint64)]))
    asked = [np.unique(np.searchsorted(wanted, t), return_counts=True) for t in terms]
    lists = written(posting_lists(docs, wanted))
    sizes = lists.where("term is null").select(F.explode("counts").alias("n")).where("n > 0")
    documents, length = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(wanted), np.int64)
    for term, df in lists.where("term is not null").groupBy("term").agg(F.sum(F.size("places"))).collect():  # terms of the block only
        weights[term] = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1)))

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        at = shard["term"].is_null().to_pylist().index(True)
        ids, n = np.asarray(shard["ids"][at].values), np.asarray(shard["counts"][at].values).astype(np.int64)
        own = shard.filter(shard["term"].is_valid()).sort_by("term")
        names, spans = np.asarray(own["term"]), np.asarray(own["places"].combine_chunks().value_lengths())
        queries, places, scores = [], [], []
        if len(names):
            place = np.asarray(own["places"].combine_chunks().flatten()).astype(np.int64)
            tf = np.asarray(own["counts"].combine_chunks().flatten()).astype(np.int64)
            relative = 75 + 25 * n * documents // length
            tables = MaximumTables(np.repeat(np.arange(len(names)) * len(ids), spans) + place, 1_000_000_000 * tf // (1000 * tf + 12 * relative[place]), int(spans.max()), len(ids))
            for query, (some, times) in enumerate(asked):
                here = np.minimum(np.searchsorted(names, some), len(names) - 1)
                use = (names[here] == some) & (weights[some] > 0)
                if use.any():
                    best, score = tables.search(here[use], weights[some[use]] * times[use], k)
                    queries.append(np.full(len(best), query))
                    places.append(best)
                    scores.append(score)
        flat = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return pa.table({"query": pa.array(flat(queries)), "doc_id": pa.array(ids[flat(places)], pa.int64()), "score": pa.array(flat(scores))})

    hits = lists.groupBy("shard").applyInArrow(search, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = hits.withColumn("rank", rank).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query long, item_id {schema['item_id'].dataType.simpleString()}")
    return best.join(names, "query").select("item_id", "rank", "doc_id", "score")


def ranked_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents most like each benchmark item by its words, to see
    where a corpus may hold benchmark texts."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
