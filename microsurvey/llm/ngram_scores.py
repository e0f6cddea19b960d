"""Language-model scores of documents by Katz backoff.

The model is P(word | word before) over all words of the corpus, however rare:

* A pair seen r times has r over the count of the word before, times the
  Good-Turing discount of r.
* What the discounts of a word's followers leave over goes to the words never
  seen after it, in proportion to their own probabilities, so that all
  followers of a word add up to 1 exactly.
* A word's own probability is its count plus one over all; one more share is
  kept for all unknown words together.

Counts of words and pairs lie in ranges of their hashes, one for each task, so
no task and no worker holds the model. Documents are taken together in blocks of
a million words. A block asks for each of its distinct words and pairs once:
a word that stands in every document costs a task no more than one number a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import batch_texts, hashed_words, mixed, table, text_slices, written
from microsurvey.llm.exchange import deal, gathered, packed, partitions, unpacked

#: Words that are looked up together.
BLOCK_WORDS = 1 << 20
#: Counts up to this one have a Good-Turing discount; larger ones give up a
#: hundredth of a count, so that every word leaves something for new followers.
DISCOUNTED, LEFT = 5, 0.01
#: Kinds of rows: a block, and what it asks about words and about pairs.
BLOCK, WORDS, PAIRS = 0, 1, 2
#: Hash of the end of a text, which also stands before its first word.
END = np.uint64(0)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ASKED = "block long, kind int, part int, keys binary"


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing discounts for counts 0, 1, ... from the number of pairs with
    each count, the last of which has none; half a count is taken where the
    numbers of rare pairs are too few for an estimate."""
    n, r = np.asarray(seen, float), np.arange(1, len(seen) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (len(r) + 1) * n[-1] / n[1]
        found = ((r + 1) * n[r + 1] / n[r] / r - tail) / (1 - tail)
    return np.append(1.0, np.where((found > 0) & (found < 1), found, (r - 0.5) / r))


def discounted(counts: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Counts of pairs less what they leave for pairs not seen."""
    return np.where(counts < len(rates), counts * rates[np.minimum(counts, len(rates) - 1)], counts - LEFT)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, learns, text) as blocks: each distinct word once, in order
    of its hash, and the texts as places in that list."""
    held: list[tuple] = []
    made = 0

    def block() -> pa.RecordBatch:
        ids, learns, hashes, sizes = zip(*held, strict=True)
        size = np.concatenate(sizes)
        all_words = np.concatenate(hashes)
        text = np.full(len(all_words) + len(size), END)
        text[np.arange(len(all_words)) + np.repeat(np.arange(len(size)), size)] = all_words
        words, tokens = np.unique(text, return_inverse=True)
        docs = pa.concat_arrays(ids)
        row = {
            "block": pa.array([TaskContext.get().partitionId() + (made << 31)], pa.int64()),
            "kind": pa.array([BLOCK], pa.int32()),
            "docs": pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
        }
        parts = (np.concatenate(learns), (size + 1).astype(np.int32), tokens.astype(np.int32), np.diff(words, prepend=END))
        return pa.RecordBatch.from_pydict(row | {k: pa.array([packed(x)], pa.binary()) for k, x in zip(("learns", "sizes", "tokens", "words"), parts, strict=True)})

    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(2)):
            words, _, _, begins = hashed_words(_LOWER[data], offsets)
            ids, learns = (batch.column(i).slice(first, last - first) for i in (0, 1))
            held.append((ids, np.asarray(learns.cast(pa.int8())), words, np.diff(begins)))
            if sum(len(h[2]) for h in held) >= BLOCK_WORDS:
                yield block()
                held, made = [], made + 1
    if held:
        yield block()


def _contents(row: dict) -> tuple[np.ndarray, ...]:
    """Learns, sizes, tokens and words of a block."""
    kinds = {"learns": np.int8, "sizes": np.int32, "tokens": np.int32, "words": np.uint64}
    learns, sizes, tokens, words = (unpacked(row[k], kind) for k, kind in kinds.items())
    return learns, sizes, tokens, np.cumsum(words, dtype=np.uint64)


def _pairs(tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, word before and word of each distinct pair, in order of the hash,
    and the pair that ends at each token."""
    codes, at = np.unique(np.append(0, tokens[:-1]).astype(np.int64) * len(words) + tokens, return_inverse=True)
    before, now = np.divmod(codes, len(words))
    keys = mixed(words[before] * _ODD + words[now])
    order = np.argsort(keys, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return keys[order], before[order], now[order], place[at]


def _asked(block: int, kind: int, keys: np.ndarray, columns: list[np.ndarray], parts: int) -> pa.RecordBatch:
    dealt = deal(keys, columns, parts)
    head = {"block": pa.array(np.full(dealt.num_rows, block)), "kind": pa.array(np.full(dealt.num_rows, kind, np.int32))}
    return pa.RecordBatch.from_pydict(head | dict(zip(dealt.schema.names, dealt.columns, strict=True)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _joined(rows: list[dict], column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpacked(r[column], kind) for r in rows)])


def _keys(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all rows, and where each row's keys end."""
    keys = [np.cumsum(unpacked(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.cumsum([len(k) for k in keys])


def _answers(rows: list[dict], ends: np.ndarray, values: np.ndarray) -> Iterator[dict]:
    for row, answer in zip(rows, np.split(values, ends[:-1]) if len(rows) else [], strict=True):
        yield {"block": row["block"], "kind": row["kind"], "part": row["part"], "answer": packed(answer)}


def _by_block(rows: DataFrame, parts: int) -> DataFrame:
    """Each block in one task, followed by its answers in the order it asked."""
    return rows.repartitionById(parts, F.pmod("block", F.lit(parts)).cast("int")).sortWithinPartitions("block", "kind", "part")


def _counted(blocks: DataFrame, parts: int) -> DataFrame:
    """How often the learning texts have each word and pair that a block asks
    for, times two, plus one for one of the blocks that have it; and rows
    without a block that hold ``sums``: tokens, distinct words, and pairs seen
    0, 1, ... times."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            learns, sizes, tokens, words = _contents(row)
            weights = np.repeat(learns, sizes)
            yield _asked(row["block"], WORDS, words, [np.bincount(tokens, weights, len(words)).astype(np.int32)], parts)
            keys, _, _, at = _pairs(tokens, words)
            yield _asked(row["block"], PAIRS, keys, [np.bincount(at, weights, len(keys)).astype(np.int32)], parts)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = list(_rows(batches)), np.zeros(DISCOUNTED + 4, np.int64)
        schema = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("answer", pa.binary()), ("sums", pa.list_(pa.int64()))])
        for kind in (WORDS, PAIRS):
            mine = [r for r in rows if r["kind"] == kind]
            keys, ends = _keys(mine)
            n = _joined(mine, "c0", np.int32)
            distinct, at = np.unique(keys, return_inverse=True)
            totals = np.bincount(at, n, len(distinct)).astype(np.int64)
            having = np.flatnonzero(n)
            one = np.zeros(len(keys), np.int64)
            one[having[np.unique(at[having], return_index=True)[1]]] = 1
            yield pa.RecordBatch.from_pylist(list(_answers(mine, ends, totals[at] * 2 + one)), schema)
            if kind == WORDS:
                sums[:2] = totals.sum(), np.count_nonzero(totals)
            else:
                sums[2:] = np.bincount(totals[totals <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
        yield pa.RecordBatch.from_pylist([{"sums": sums.tolist()}], schema)

    asked = blocks.mapInArrow(ask, f"{_ASKED}, c0 binary")
    return written(gathered(asked, parts).mapInArrow(answer, "block long, kind int, part int, answer binary, sums array<long>"))


def _begun(blocks: DataFrame, counted: DataFrame, rates: np.ndarray, scale: int, parts: int) -> DataFrame:
    """Scores of all documents but for the share that a word leaves to new
    followers, where one is needed; and what each block knows of those shares
    (of every pair, one block) or asks for."""

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in groupby(_rows(batches), itemgetter("block")):
            first, *answers = rows
            _, sizes, tokens, words = _contents(first)
            count = _joined([r for r in answers if r["kind"] == WORDS], "answer", np.int64) >> 1
            found = _joined([r for r in answers if r["kind"] == PAIRS], "answer", np.int64)
            seen, mine = found > 1, found % 2 == 1
            found >>= 1
            kept = discounted(found, rates)
            _, before, now, at = _pairs(tokens, words)
            single = np.log10((count + 1) / scale)
            value = np.where(seen, np.log10(np.where(seen, kept, 1)), single[now]) - np.log10(np.maximum(count[before], 1))
            starts = np.cumsum(sizes) - sizes
            new = np.flatnonzero((~seen & (count[before] > 0))[at])
            needs = np.zeros(len(words), np.int8)
            needs[before[at[new]]] = 1
            numbers = {
                "sizes": sizes,
                "known": np.add.reduceat(count[tokens] > 0, starts, dtype=np.int32),
                "base": np.add.reduceat(single[tokens], starts),
                "score": np.add.reduceat(value[at], starts),
                "new_docs": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[new],
                "new_words": (np.cumsum(needs, dtype=np.int32) - 1)[before[at[new]]],
            }
            docs = pa.array([first["docs"]], pa.list_(pa.int64()))
            head = {"block": pa.array([block]), "kind": pa.array([BLOCK], pa.int32()), "docs": docs}
            yield _filled(head | {k: pa.array([packed(x)], pa.binary()) for k, x in numbers.items()})
            left = np.bincount(before[mine], (found - kept)[mine], len(words))
            taken = np.bincount(before[mine], count[now[mine]] + 1, len(words)).astype(np.int64)
            tells = (taken > 0) | (needs > 0)
            asked = _asked(block, WORDS, words[tells], [left[tells], taken[tells], needs[tells]], parts)
            yield _filled(dict(zip(asked.schema.names, asked.columns, strict=True)))

    kinds = {"block": pa.int64(), "kind": pa.int32(), "part": pa.int32(), "docs": pa.list_(pa.int64())}
    binaries = ["keys", "c0", "c1", "c2", "sizes", "known", "base", "score", "new_docs", "new_words"]
    kinds |= dict.fromkeys(binaries, pa.binary())

    def _filled(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(columns["block"])
        return pa.RecordBatch.from_pydict({k: columns.get(k, pa.nulls(n, kind)) for k, kind in kinds.items()})

    both = blocks.unionByName(counted.where("block is not null").drop("sums"), allowMissingColumns=True)
    return written(_by_block(both, parts).mapInArrow(begin, "block long, kind int, part int, docs array<long>, " + ", ".join(f"{c} binary" for c in binaries)))


def _backoff(begun: DataFrame, scale: int, parts: int) -> DataFrame:
    """Log10 of what each word that a block asks for leaves to its new
    followers, over the sum of their own probabilities."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(_rows(batches))
        keys, ends = _keys(rows)
        left, taken, needs = (_joined(rows, c, kind) for c, kind in (("c0", np.float64), ("c1", np.int64), ("c2", np.int8)))
        distinct, at = np.unique(keys, return_inverse=True)
        share = np.bincount(at, left, len(distinct)) / (1 - np.bincount(at, taken, len(distinct)) / scale)
        needed = np.flatnonzero(needs)
        values = np.log10(share[at[needed]])
        schema = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("answer", pa.binary())])
        yield pa.RecordBatch.from_pylist(list(_answers(rows, np.searchsorted(needed, ends), values)), schema)

    asked = begun.where(F.col("kind") == WORDS).select("block", "kind", "part", "keys", "c0", "c1", "c2")
    return gathered(asked, parts).mapInArrow(answer, "block long, kind int, part int, answer binary")


def scored(docs: DataFrame, learns: Column) -> DataFrame:
    """Rows (doc_id, n_tokens, n_known, train_tokens, base_score, score), one
    for each input row.

    Tokens are the words with A-Z as a-z, then one end. The model learns from
    the rows where ``learns`` holds. ``score`` is the log10 probability of the
    text under the Katz model, ``base_score`` that under single words;
    ``n_known`` counts the tokens seen in learning. Null and empty texts are an
    end alone. Repeated rows count and are scored each. With nothing to learn
    from, every token is unknown and has probability 1.
    """
    spark, parts = docs.sparkSession, partitions(docs)
    batch_texts(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(learns, F.lit(False)).alias("learns"), "text")
    blocks = written(rows.mapInArrow(_encoded, "block long, kind int, docs array<long>, learns binary, sizes binary, tokens binary, words binary"))
    counted = _counted(blocks, parts)
    sums = counted.where("sums is not null").agg(*[F.sum(F.col("sums")[i]) for i in range(DISCOUNTED + 4)]).first()
    train_tokens, kinds, *seen = (x or 0 for x in sums)
    scale = train_tokens + kinds + 1
    begun = _begun(blocks, counted, discounts(seen), scale, parts)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (row, *answers) in groupby(_rows(batches), itemgetter("block")):
            shares = _joined(answers, "answer", np.float64)
            new_docs, new_words = (unpacked(row[c], np.int32) for c in ("new_docs", "new_words"))
            sizes, known = (unpacked(row[c], np.int32).astype(np.int64) for c in ("sizes", "known"))
            score = unpacked(row["score"], np.float64) + np.bincount(new_docs, shares[new_words], len(sizes))
            columns = [row["docs"], sizes, known, np.full(len(sizes), train_tokens), unpacked(row["base"], np.float64), score]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *map(pa.array, columns[1:])], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    parted = begun.where(F.col("kind") == BLOCK).drop("keys", "c0", "c1", "c2").unionByName(_backoff(begun, scale, parts), allowMissingColumns=True)
    return _by_block(parted, parts).mapInArrow(finish, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document under a model learned from six sevenths of them;
    the others are held out, to measure how well it predicts new text."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = scored(table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
