"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import batch_texts, table, text_slices

#: Labelled documents that a model learns from, for each language (about).
DOCUMENTS_PER_LANGUAGE = 2000
#: Bytes that predict the next one.
ORDER = 3
#: Prediction for texts without a letter.
UNDETERMINED = "und"
_BLOCK = 1 << 19

#: Classes of bytes: a-z with A-Z, each byte of longer characters, all others.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
CLASSES = 155


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the bytes with ORDER gaps before each text, and the place of
    each byte among them."""
    place = np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets)) * ORDER
    symbols = np.zeros(len(data) + ORDER * len(offsets), np.int64)
    symbols[place] = _CLASS[data]
    return symbols, place


def _contexts(symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
    code = symbols[place - ORDER]
    for back in range(ORDER - 1, 0, -1):
        code = code * CLASSES + symbols[place - back]
    return code


class ContextTrees:
    """Code lengths of the next byte under each language's context tree.

    A context of up to ORDER bytes gives a byte seen after it n times the
    probability n / (N + q), where N counts the bytes seen after it and q the
    different ones. The rest, q / (N + q), is the escape: the shorter context
    shares it among the bytes not seen here, so that probabilities add up to 1.
    Counts are frozen, so these are looked up in one table: a row for each
    context of the trees, and for any other the row of its longest known end.
    """

    def __init__(self, languages: list[str], grams: np.ndarray, owners: np.ndarray, counts: np.ndarray):
        """grams: ORDER context classes and the next class as one number."""
        self.languages = languages
        used = np.unique(np.concatenate([grams // CLASSES**k % CLASSES for k in range(ORDER + 1)] + [[0]]).astype(np.int64))
        self.size = size = len(used) + 1  # the last stands for all classes never seen
        self.rank = np.full(CLASSES, size - 1)
        self.rank[used] = np.arange(len(used))
        short = sum(self.rank[grams // CLASSES**k % CLASSES] * size**k for k in range(ORDER + 1))
        table = np.full((1, size, len(languages)), 1 / size)
        rows = np.zeros(1, np.int64)  # of the table, for each context of the order before
        for order in range(ORDER + 1):
            known, cell = np.unique(short % size ** (order + 1), return_inverse=True)
            contexts = np.unique(known // size)
            seen = np.zeros((len(contexts), size, len(languages)))
            np.add.at(seen, (np.searchsorted(contexts, known // size)[cell], (known % size)[cell], owners), counts)
            below = table[rows[contexts % size ** max(0, order - 1)]]
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            rest = np.where(seen > 0, 0, below).sum(1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
            new = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * below / np.maximum(rest, 1e-300))
            new /= new.sum(1, keepdims=True)  # where every byte was seen, nothing is left to escape to
            rows = np.tile(rows, size if order else 1) if order else rows
            rows = rows.copy()
            rows[contexts] = len(table) + np.arange(len(contexts))
            table = np.concatenate((table, new))
        self.rows = rows.astype(np.int32)
        self.bits = -np.log2(table).astype(np.float32).reshape(-1, len(languages))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text takes under each language."""
        symbols, place = _symbols(data, offsets)
        symbols = self.rank[symbols]
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for first in range(0, len(data), _BLOCK):
            here = place[first : first + _BLOCK]
            context = symbols[here - ORDER]
            for back in range(ORDER - 1, 0, -1):
                context = context * self.size + symbols[here - back]
            bits = self.bits[self.rows[context] * self.size + symbols[here]]
            texts = np.arange(np.searchsorted(offsets, first, "right") - 1, np.searchsorted(offsets, first + len(here), "left"))
            texts = texts[offsets[texts + 1] > np.maximum(offsets[texts], first)]
            out[texts] += np.add.reduceat(bits, np.maximum(offsets[texts] - first, 0), axis=0, dtype=np.float64)
        return out


def learned_trees(labelled: DataFrame, text: str, label: str, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ContextTrees | None:
    """Context trees from rows with a text and a label; None without such rows.

    Learns from about ``per_language`` rows of each language, taken by a hash of
    the text, so reruns agree. Only the counts of short byte sequences in this
    sample reach the driver.
    """
    batch_texts(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where("text is not null and label is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}  # a row for each language
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    number = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("label")] * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.asarray(batch.column(1))
            for first, last, data, offsets in text_slices(batch.column(0)):
                symbols, place = _symbols(data, offsets)
                codes = (np.repeat(owner[first:last], np.diff(offsets)) * CLASSES**ORDER + _contexts(symbols, place)) * CLASSES + symbols[place]
                values, counts = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()), pa.array(counts, pa.int64())], ["gram", "n"])

    grams = sample.select("text", number[F.col("label")].cast("long").alias("owner")).mapInArrow(count, "gram long, n long")
    found = grams.groupBy("gram").agg(F.sum("n").alias("n")).orderBy("gram").toPandas()
    if not len(found):
        return None
    owners, codes = np.divmod(found["gram"].to_numpy(), CLASSES ** (ORDER + 1))
    return ContextTrees(languages, codes, owners, found["n"].to_numpy())


def identified(spark: SparkSession, text: Column, trees: ContextTrees | None) -> Column:
    """Struct (lang_pred, score, bits) for a text column.

    ``lang_pred`` is the language that codes the whole text in the fewest bits,
    of equal ones the first by name; ``score`` its probability where all were
    equally likely before; ``bits`` its code length per byte. Null, empty and
    letterless texts, or all without trees, are ``und`` with score 0.
    """
    kind = "struct<lang_pred:string,score:double,bits:double>"
    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits"))
    if trees is None:
        return none
    shared = spark.sparkContext.broadcast(trees)  # bounded by the sample

    @F.arrow_udf(kind)
    def identify(texts: pa.Array) -> pa.Array:
        trees = shared.value
        parts = [(trees.code_lengths(data, offsets), np.diff(offsets)) for _, _, data, offsets in text_slices(texts)]
        bits = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, 1))
        size = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0)
        best = bits.argmin(1)
        least = bits.min(1)
        chance = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays([pa.array(np.array(trees.languages, object)[best], pa.string()), pa.array(chance), pa.array(least / np.maximum(size, 1))], ["lang_pred", "score", "bits"])

    # Marked so, a filter on the result isn't moved below it, which would run it twice.
    return F.when(text.rlike(r"\p{L}"), identify.asNondeterministic()(text)).otherwise(none)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from labelled ones; a
    quarter of the documents is held out from learning, to measure accuracy."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = learned_trees(docs.where(~held_out), "text", "lang")
    return docs.select("doc_id", held_out.alias("held_out"), identified(spark, F.col("text"), trees).alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")
