"""Phrases whose words stand together more often than chance has it.

Texts are indexed in shards (see ``phrase_index``). A phrase is worth counting if
its words and pairs are frequent over all shards. So shards first send hashes of
their words and pairs, which are summed up; each gets back those of its own that
are frequent, and sends hashes and counts of the phrases made of them. Once these
are summed up too, one shard spells out each frequent phrase.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microsurvey.llm.common import batch_texts, hashed_words, mixed, shared_folder, table, text_slices, written
from microsurvey.llm.phrase_index import DEPTH, PhraseIndex, Phrases, phrase_hashes

#: Words of a shard, and hashes that one task sums up (about).
SHARD_WORDS, RANGE_HASHES = 3 << 19, 1 << 21
_BREAKS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[65:91] += 32
_WORD_BYTES[_BREAKS] = 10
_HALF = np.uint64(32)


class Shard:
    """The words of some texts, with the language of each."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, ...]] = []  # hash, language, first and end byte, whether a passage ends
        self.data: list[bytes] = []
        self.languages: dict[str, int] = {}
        self.words = self.size = 0

    def add(self, data: np.ndarray, offsets: np.ndarray, languages: list[str]) -> None:
        breaks, data = np.cumsum(_BREAKS[data]), _WORD_BYTES[data]
        hashes, starts, ends, begins = hashed_words(data, offsets)
        text = np.repeat(np.arange(len(languages)), np.diff(begins))
        numbers = np.array([self.languages.setdefault(name, len(self.languages)) for name in languages], np.int32)
        keys = language_keys(self.languages)
        language = numbers[text]
        last = np.ones(len(hashes), bool)
        last[:-1] = (np.diff(text) > 0) | (breaks[starts[1:]] > breaks[ends[:-1] - 1])
        self.parts.append((mixed(hashes ^ keys[language]), language, starts + self.size, ends + self.size, last))
        self.data.append(data.tobytes())
        self.size += len(data)
        self.words += len(hashes)

    def row(self, number: int) -> pa.RecordBatch:
        """Numbers of the words in order, packed, with 0 after each passage, and
        language and spelling of each number. Frequent words have small numbers,
        which take less room. Hashes take the most, so ``opened`` makes them anew."""
        hashes, language, starts, ends, last = (np.concatenate(part) for part in zip(*self.parts, strict=True))
        order = np.argsort(hashes)
        new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
        first = np.flatnonzero(new)
        by_count = np.argsort(-np.diff(np.append(first, len(order))), kind="stable")
        numbers = np.empty(len(first), np.uint32)
        numbers[by_count] = np.arange(1, len(first) + 1)
        text = np.zeros(len(hashes) + last.sum(), np.uint32)
        text[order + (np.cumsum(last) - last)[order]] = numbers[np.cumsum(new) - 1]
        kinds, data = order[first[by_count]], b"".join(self.data)
        names = [data[a:b].decode() for a, b in zip(starts[kinds].tolist(), ends[kinds].tolist(), strict=True)]
        languages = np.array(list(self.languages), object)[language[kinds]]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), pa.array(values, pa.string())) for values in (languages, names)]
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([_packed(text)]), *lists], ["shard", "text", "languages", "names"])


def language_keys(languages: Iterable[str]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in languages], np.uint64)


def opened(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of a stored shard, and the hash of each number."""
    names, languages = (pc.list_flatten(shard[c]).combine_chunks() for c in ("names", "languages"))
    languages = languages.dictionary_encode()
    hashes = np.concatenate([hashed_words(data, offsets)[0] for _, _, data, offsets in text_slices(names)])
    keys = language_keys(languages.dictionary.to_pylist())[np.asarray(languages.indices)]
    return _unpacked(shard["text"], np.uint32)[0].view(np.int32), np.append(np.uint64(0), mixed(hashes ^ keys))


def stored_shards(texts: DataFrame, buckets: int) -> DataFrame:
    """A table with one row for each shard of the texts (language, text), stored
    in buckets by shard, so that later steps find each shard in place instead of
    moving it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = Shard(), TaskContext.get().partitionId() << 32
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for first, last, data, offsets in text_slices(batch.column(1)):
                shard.add(data, offsets, languages[first:last])
                if shard.words >= SHARD_WORDS:
                    yield shard.row(number)
                    shard, number = Shard(), number + 1
        if shard.words:
            yield shard.row(number)

    shards = texts.select("language", "text").mapInArrow(gather, "shard long, text binary, languages array<string>, names array<string>")
    name = f"shards_{uuid.uuid4().hex}"
    path = f"{shared_folder(texts.sparkSession)}/{name}"
    shards.write.bucketBy(buckets, "shard").option("compression", "zstd").option("path", path).saveAsTable(name)
    return texts.sparkSession.table(name)


def _coded(phrases: Phrases, hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that sums up each phrase, and 24 other bits of its hash. Parts are
    of one size, so few phrases share these bits with a frequent one; they are
    dropped once whole hashes are summed up."""
    found = phrase_hashes(phrases.words, hashes)
    low = found & np.uint64(0xFFFFFF)
    return (found >> _HALF) * np.uint64(parts) >> _HALF << _HALF | low


def _steps(rising: np.ndarray) -> np.ndarray:
    return np.diff(rising, prepend=rising.dtype.type(0))


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers in few bytes: all first bytes, then all second ones, ..., compressed."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    width = np.dtype(kind).itemsize
    cells = (np.frombuffer(zstandard.decompress(cell), np.uint8) for cell in column.to_pylist())
    return [np.ascontiguousarray(cell.reshape(width, -1).T).view(kind)[:, 0] for cell in cells]


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(column).combine_chunks())


def _sent(shard: pa.Table, prints: np.ndarray, counts: np.ndarray, part: np.ndarray, parts: int, kind: type) -> pa.Table:
    """Hashes (their low bits, if ``kind`` is short) and counts, packed into one
    row for each part that sums them up. Parts rise with the hashes."""
    order = np.argsort(prints)
    prints, counts = prints[order].astype(kind), counts[order].astype(np.uint32)
    cuts = np.searchsorted(part[order], np.arange(parts + 1).astype(np.uint64))
    some = np.flatnonzero(np.diff(cuts))
    ranges = [slice(cuts[part], cuts[part + 1]) for part in some]
    packed = [[_packed(_steps(prints[here])) for here in ranges], [_packed(counts[here]) for here in ranges]]
    return pa.table([pa.repeat(shard["shard"][0], len(some)), some.astype(np.int32), *packed], _PRINTS)


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """Rows (language, phrase, n) for all phrases of 1 to DEPTH words that occur
    ``least`` times or more in a language.

    ``texts`` has (language, text); null texts have no words, a null language is
    ``und``. Words are parted by blanks and tabs, with A-Z in lower case, and
    passages by ``. , ; : ! ?`` and line ends; no phrase goes beyond its passage.
    The empty phrase stands for all words of a language.
    """
    spark = texts.sparkSession
    batch_texts(spark)
    texts = texts.select(F.coalesce("language", F.lit("und")).alias("language"), "text").where("text is not null")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // (8 * RANGE_HASHES)
    shards = stored_shards(texts, parts).groupBy("shard")

    def started(shard: pa.Table) -> pa.Table:
        """Hashes of the words and pairs of a shard, in 24 bits, and their counts."""
        text, hashes = opened(shard)
        index = PhraseIndex.of(text, len(hashes))
        words = index.single_words()
        pairs = index.longer(words, forwards=False)
        codes = np.concatenate([_coded(phrases, hashes, parts) for phrases in (words, pairs)])
        return _sent(shard, codes, np.concatenate([words.counts, pairs.counts]), codes >> _HALF, parts, np.uint32)

    def frequent(part: pa.Table) -> pa.Table:
        rows = [np.cumsum(steps, dtype=np.int32) for steps in _unpacked(part["prints"], np.uint32)]
        prints, counts = np.concatenate(rows), np.concatenate(_unpacked(part["counts"], np.uint32))
        order = np.argsort(prints)
        first = np.flatnonzero(np.diff(prints[order], prepend=np.int32(-1)))
        enough = np.empty(len(prints), bool)
        enough[order] = np.repeat(np.add.reduceat(counts[order], first, dtype=np.int64) >= least, np.diff(np.append(first, len(prints))))
        own = np.split(enough, np.cumsum([*map(len, rows)])[:-1])
        cells = [_packed(_steps(row[some])) if some.any() else None for row, some in zip(rows, own, strict=True)]
        return pa.table({"shard": part["shard"], "part": part["part"], "prints": pa.array(cells, pa.binary())}).drop_null()

    def grown(shard: pa.Table, found: pa.Table) -> pa.Table:
        if not len(shard):
            return _PRINTS.empty_table()
        text, hashes = opened(shard)
        rows = zip(np.asarray(found["part"]).astype(np.uint64), _unpacked(found["prints"], np.uint32), strict=True)
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(part << _HALF | np.cumsum(steps, dtype=np.uint64) for part, steps in rows)]))
        is_known = lambda phrases: np.isin(_coded(phrases, hashes, parts), known)
        index = PhraseIndex.of(text, len(hashes))
        phrases, prints, counts = index.single_words(), [], []
        for size in range(1, DEPTH + 1):
            if size > 1:  # pairs grow from their last word, longer phrases from their first ones, then from their last
                phrases = index.longer(phrases, forwards=size % 2 == 1)
            edge = phrases.words[:, -2:] if size % 2 else phrases.words[:, :2]
            phrases = phrases.where(is_known(Phrases(edge, phrases.rows, phrases.back, phrases.counts)))
            prints.append(phrase_hashes(phrases.words, hashes))
            counts.append(phrases.counts)
        prints = np.concatenate(prints)
        return _sent(shard, prints, np.concatenate(counts), (prints >> _HALF) * np.uint64(parts) >> _HALF, parts, np.uint64)

    def totals(part: pa.Table) -> pa.Table:
        """For each frequent phrase, how often all shards have it, and one of
        them to spell it: the same one if the task runs again."""
        part = part.take(np.argsort(np.asarray(part["shard"])))
        rows = [np.cumsum(steps, dtype=np.uint64) for steps in _unpacked(part["prints"], np.uint64)]
        prints, counts = np.concatenate(rows), np.concatenate(_unpacked(part["counts"], np.uint32))
        order = np.argsort(prints, kind="stable")
        first = np.flatnonzero(np.diff(prints[order], prepend=~prints[order[:1]]))
        sums, holders = np.add.reduceat(counts[order], first, dtype=np.int64), np.diff(np.append(first, len(prints)))
        enough = sums >= least
        first, sums, holders = first[enough], sums[enough], holders[enough]
        speaker = order[first + (prints[order[first]] % holders.astype(np.uint64)).astype(np.int64)]
        by_row = np.argsort(speaker)
        cuts = pa.array(np.searchsorted(speaker[by_row], np.cumsum([0, *map(len, rows)])), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, pa.array(values[by_row])) for values in (prints[speaker].view(np.int64), sums)]
        return pa.table([part["shard"], *lists], ["shard", "prints", "totals"])

    def spelled(shard: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(shard):
            return _COUNTS.empty_table()
        text, hashes = opened(shard)
        names, languages = (pc.list_flatten(shard[c]).combine_chunks() for c in ("names", "languages"))
        text = np.pad(text, (0, DEPTH))
        spoken, language = np.unique(languages.to_numpy(zero_copy_only=False), return_inverse=True)
        words = np.bincount(language, np.bincount(text, minlength=len(hashes))[1:]).astype(np.int64)
        found = [pa.table([pa.array(spoken, pa.string()), pa.array([""] * len(spoken)), words], _COUNTS)]
        prints, sums = _flat(asked["prints"]).view(np.uint64), _flat(asked["totals"])
        order = np.argsort(prints)
        prints, sums = prints[order], sums[order]
        for size in range(1, DEPTH + 1 if len(prints) else 0):
            windows = np.lib.stride_tricks.sliding_window_view(text, size)
            codes = phrase_hashes(windows, hashes)
            near = np.searchsorted(prints, codes) % len(prints)
            places = np.flatnonzero((prints[near] == codes) & (windows > 0).all(1))
            which, first = np.unique(near[places], return_index=True)
            words = windows[places[first]] - 1
            spelling = pc.binary_join_element_wise(*(names.take(pa.array(column)) for column in words.T), " ")
            found.append(pa.table([languages.take(pa.array(words[:, 0])), spelling, sums[which]], _COUNTS))
        return pa.concat_tables(found)

    sent = "shard long, part int, prints binary, counts binary"
    summed = shards.applyInArrow(started, sent).groupBy("part").applyInArrow(frequent, "shard long, part int, prints binary")
    phrases = shards.cogroup(summed.groupBy("shard")).applyInArrow(grown, sent)
    asked = phrases.groupBy("part").applyInArrow(totals, "shard long, prints array<long>, totals array<long>")
    counts = shards.cogroup(asked.groupBy("shard")).applyInArrow(spelled, "language string, phrase string, n long")
    return counts.groupBy("language", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


_PRINTS = pa.schema([("shard", pa.int64()), ("part", pa.int32()), ("prints", pa.binary()), ("counts", pa.binary())])
_COUNTS = pa.schema([("language", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def collocations(texts: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` firmest phrases of 2 to DEPTH words of each language.

    A phrase found a times, of which the parts on either side of a cut are found
    l and r times, scores 2000000 * a div (l + r) at its weakest cut. Phrases of
    which a longer one has 80 % or more of all occurrences are left out. Rows:
    language, rank, phrase, a, l, r, n (all words of the language) and score;
    equal scores by falling a, then by phrase. See ``phrase_counts`` for words.
    """
    counts = written(phrase_counts(texts, least))
    size = F.size(F.split("phrase", " "))
    long = counts.withColumn("size", size).where("size > 1")
    cuts = long.select("language", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("language", F.col("phrase").alias(part), F.col("n").alias(name)), ["language", part])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").alias("score")
    weakest = cuts.select("language", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut")).groupBy("language", "phrase", "a").agg(F.min("cut").alias("cut"))
    spans = [(first, n) for n in range(2, DEPTH) for first in range(1, DEPTH - n + 2)]
    words = F.split("phrase", " ")
    inner = F.array(*[F.when(F.col("size") >= max(first + n - 1, n + 1), F.array_join(F.slice(words, first, n), " ")) for first, n in spans])
    longer = long.where("size > 2").select("language", F.explode(inner).alias("phrase"), "n").where("phrase is not null").groupBy("language", "phrase").agg(F.max("n").alias("longer"))
    kept = weakest.join(longer, ["language", "phrase"], "left").where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")
    best = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    sizes = counts.where("phrase = ''").select("language", "n")
    return ranked.join(sizes, "language").select("language", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of each language of the corpus."""
    texts = table(spark, folder, "documents").select(F.col("lang").alias("language"), "text")
    return collocations(texts).withColumnRenamed("language", "lang")
