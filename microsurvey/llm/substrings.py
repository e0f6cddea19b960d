"""Removal of word sequences that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import batch_texts, hashed_words, mixed, table, text_slices
from microsurvey.llm.exchange import deal, dealt_schema, gathered, partitions, received

#: Words in the shortest sequence that counts as repeated.
WINDOW = 20
#: Whatever the distance between two places, some step below PERIOD leads from
#: both to positions that leave a remainder in COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)
_BASES = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def _spans(words: np.ndarray, starts: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """Hash of the ``length`` words from each start."""
    out = np.zeros(len(starts), np.uint64)
    for step in range(length):
        out = out * _BASES[lane] + words[starts + step]
    return mixed(out)


def _spread(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The keys, with ones of no meaning for items that are settled already."""
    return np.where(known, mixed(keys + np.arange(1, len(keys) + 1, dtype=np.uint64)), keys)


def _later(keys: np.ndarray, more: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by words and place, and which items in it aren't at the first
    place of their words."""
    order = np.lexsort((place, doc, more, keys))
    keys, more, doc, place = keys[order], more[order], doc[order], place[order]
    new = np.append(True, (np.diff(keys) != 0) | (np.diff(more) != 0))[: len(keys)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return order, (doc != doc[first]) | (place != place[first])


def _docs_of(ids: pa.Array, first: int, last: int) -> np.ndarray:
    return np.asarray(ids.slice(first, last - first)).astype(np.int64)


def _document_keys(docs: np.ndarray) -> np.ndarray:
    return mixed(docs.view(np.uint64))


def _by_document(places: DataFrame, parts: int) -> DataFrame:
    """Rows (doc_id, places), one for each document with places, from what
    tasks found of them."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, docs, at = received(batches, [np.int64, np.int32])
        order = np.lexsort((at, docs))
        docs, at = docs[order], at[order]
        cuts = np.flatnonzero(np.append(True, np.diff(docs) != 0)[: len(docs)])
        for first in range(0, len(cuts), 1000):
            some = np.append(cuts, len(docs))[first : first + 1001]
            lists = pa.ListArray.from_arrays(pa.array(some - some[0], pa.int32()), pa.array(at[some[0] : some[-1]], pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(docs[some[:-1]], pa.int64()), lists], ["doc_id", "places"])

    return gathered(places, parts).mapInArrow(collect, "doc_id long, places array<int>")


def repeated_anchors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows (doc_id, places): positions in the cover whose next words occur at
    another such position too.

    Two equal sequences of ``window`` words have one of these in the same place:
    an anchor has ``window + 1 - PERIOD`` words, so it fits in whichever of the
    first PERIOD positions is in the cover for both. What a task has found
    twice itself needs no comparison and goes anywhere, so that no frequent
    anchor fills a task.
    """
    parts, size = partitions(docs), window + 1 - PERIOD

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                words, _, _, begins = hashed_words(data, offsets)
                counts = np.diff(begins)
                place = np.arange(len(words)) - np.repeat(begins[:-1], counts)
                at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (place + size <= np.repeat(counts, counts)))
                doc = np.repeat(_docs_of(batch.column(0), first, last), counts)[at]
                keys = _spans(words, at, size)
                order = np.argsort(keys, kind="stable")
                keys, doc, at = keys[order], doc[order], at[order]
                again = np.append(False, np.diff(keys) == 0)[: len(keys)]
                twice = again | np.append(again[1:], False)[: len(keys)]
                yield deal(_spread(keys, again), [doc, place[at].astype(np.int32), twice.astype(np.uint8)], parts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, doc, place, mark = received(batches, [np.int64, np.int32, np.uint8])
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        twice |= mark > 0
        yield deal(_document_keys(doc[twice]), [doc[twice], place[twice]], parts)

    sent = docs.select("doc_id", "text").mapInArrow(send, dealt_schema(3))
    return _by_document(gathered(sent, parts).mapInArrow(find, dealt_schema(2)), parts)


def later_windows(docs: DataFrame, anchors: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows (doc_id, places): starts of the windows whose words also start
    earlier, that is in a smaller doc_id or before in the same text. Extends
    each repeated anchor to all windows around it and compares these whole."""
    parts = partitions(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.filter(batch.column(2).is_valid())
            for first, last, data, offsets in text_slices(held.column(1)):
                words, _, _, begins = hashed_words(data, offsets)
                lists = held.column(2).slice(first, last - first)
                sizes = np.asarray(pc.list_value_length(lists))
                at = np.asarray(lists.flatten()) + np.repeat(begins[:-1], sizes)
                low = np.maximum(at - PERIOD + 1, np.repeat(begins[:-1], sizes))
                high = np.minimum(at, np.repeat(begins[1:], sizes) - window) + 1
                some = high > low
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, low[some], 1)
                np.add.at(change, high[some], -1)
                starts = np.flatnonzero(np.cumsum(change)[:-1])
                which = np.searchsorted(begins, starts, "right") - 1
                doc = _docs_of(held.column(0), first, last)[which]
                keys, more, place = _spans(words, starts, window), (_spans(words, starts, window, 1) >> np.uint64(32)).astype(np.uint32), (starts - begins[which]).astype(np.int32)
                order, later = _later(keys, more, doc, place)
                yield deal(_spread(keys[order], later), [more[order], doc[order], place[order], later.astype(np.uint8)], parts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, more, doc, place, mark = received(batches, [np.uint32, np.int64, np.int32, np.uint8])
        order, later = _later(keys, more, doc, place)
        later |= mark[order] > 0
        doc, place = doc[order][later], place[order][later]
        yield deal(_document_keys(doc), [doc, place], parts)

    near = docs.join(anchors, "doc_id", "left").select("doc_id", "text", "places")
    return _by_document(gathered(near.mapInArrow(send, dealt_schema(4)), parts).mapInArrow(find, dealt_schema(2)), parts)


def without_repeats(docs: DataFrame, window: int = WINDOW, carry: Sequence[str] = ()) -> DataFrame:
    """Rows (doc_id, text, kept, n_words, n_removed) and the columns named in
    ``carry``, one for each input row.

    Removes every word that lies in a window of ``window`` words which also
    starts earlier in the input; ``kept`` has the other words joined by single
    spaces. Windows are judged on the input, so the first of equal passages
    stays whole. Null and empty texts have no words. Rows that repeat a doc_id
    and its text are one document, and lose only what that document repeats.
    """
    batch_texts(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    starts = later_windows(texts, repeated_anchors(texts, window), window)
    if carry:  # beside the short lists, so that texts are still shuffled only once
        starts = docs.select("doc_id", *carry).dropDuplicates(["doc_id"]).join(starts, "doc_id", "left")

    @F.arrow_udf("struct<kept:string,n_words:long,n_removed:long>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for text, places in zip(texts, lists, strict=True):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if places.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                at = np.asarray(places.values)
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["kept", "n_words", "n_removed"])

    both = texts.join(starts, "doc_id", "left")
    return both.select("doc_id", "text", *carry, cut("text", "places").alias("cut")).select("doc_id", "text", *carry, "cut.*")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages that the corpus has earlier."""
    left = without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
