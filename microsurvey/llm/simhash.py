"""Near-duplicates by SimHash fingerprints, compared in bit slices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import batch_texts, settled, table
from microsurvey.llm.components import connected_components

BITS = 64
SEED = 42
#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, RADIUS = 4, 4
#: Fingerprints that are compared with each other at a time.
TILE = 2048
_ONE = np.uint64(1)


def simhash_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is 1 if over
    half of the shingles' hashes have it. A-Z count as a-z; a text with fewer
    words is one shingle; without words the result is 0."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    starts, at = [], 0
    for word in found:
        starts.append(at)
        at += len(word) + 1
    ends = [s - 1 for s in starts[words:]] + [len(line)] if len(found) > words else [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends, strict=False)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 14):
        part = np.unpackbits(hashes[first : first + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text, words: int = SHINGLE_WORDS):
    """``simhash_of`` a text column, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash_of(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """One row of bits for each bit position: 64 fingerprints to a number."""
    bits = np.unpackbits(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, -(-len(prints) // 64) * 64), np.uint8)
    padded[:, : len(prints)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """For each query, bits that mark the fingerprints in ``planes`` at most
    ``radius`` away.

    Adds the difference in each bit position to counters that are held in bit
    slices, so that one operation moves 64 distances. A counter that passes the
    radius stays marked, and blocks with all marked are left out from then on.
    """
    width = planes.shape[1]
    near = np.zeros((len(queries), width), np.uint64)
    rows, columns = (x.ravel() for x in np.indices(near.shape))
    digits = int(radius + 1).bit_length()
    start = (1 << digits) - 1 - radius  # so that radius + 1 differences overflow
    slices = [np.full(len(rows), -(start >> d & 1), np.int64).view(np.uint64) for d in range(digits)]
    over = np.zeros(len(rows), np.uint64)
    for bit in range(BITS):
        asked = -(queries >> np.uint64(bit) & _ONE).view(np.int64)
        carry = planes[bit][columns] ^ asked.view(np.uint64)[rows]
        for d in range(digits):
            slices[d], carry = slices[d] ^ carry, slices[d] & carry
        over |= carry
        if bit % 8 == 7 and bit >= 15:
            live = ~over != 0
            if not live.all():
                rows, columns, over, slices = rows[live], columns[live], over[live], [s[live] for s in slices]
                if not len(rows):
                    break
    near[rows, columns] = ~over
    return near


def _forest(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Pairs (larger, smaller) of linked fingerprints that join all that are
    linked, one fewer than those at most."""
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    planes = bit_planes(prints)
    for first in range(0, len(prints), 256):
        near = within_radius(prints[first : first + 256], planes, radius)
        marks = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, : len(prints)]
        for i, j in np.argwhere(marks).tolist():
            a, b = i + first, j
            if a > b and (ra := root(a)) != (rb := root(b)):
                parent[max(ra, rb)] = min(ra, rb)
                yield a, b


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Last column of each run of rows that agree in all the others."""
    held = None
    for batch in batches:
        rows = np.stack([np.asarray(c) for c in batch.columns], axis=1)
        rows = rows if held is None else np.concatenate((held, rows))
        cuts = np.flatnonzero((rows[1:, :-1] != rows[:-1, :-1]).any(1)) + 1
        *whole, held = np.split(rows, cuts)
        yield from (x[:, -1].copy() for x in whole if len(x) > 1)
    if held is not None and len(held) > 1:
        yield held[:, -1].copy()


def near_links(prints: DataFrame, column: str, radius: int = RADIUS) -> DataFrame:
    """Rows (a, b) that join all fingerprints linked by at most ``radius``
    differing bits, directly or through others. ``column`` holds distinct ones.

    Cut into radius + 1 or more parts, linked fingerprints agree in all but
    ``radius`` parts. So each is compared with those that agree in one choice
    of parts; with more rows there are more parts, longer keys and as many
    comparisons a key. Keys with many fingerprints are dealt out in tiles, and
    every two tiles meet.
    """
    total = prints.count()
    parts = next(n for n in range(radius + 1, BITS) if total >> (BITS * (n - radius) // n) <= TILE or n == BITS - 1)
    cuts = [BITS * i // parts for i in range(parts + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in same) for same in combinations(range(parts), parts - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col(column).bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    rows = prints.select(F.col(column).alias("print"), F.explode(keys).alias("at")).select("print", "at.part", "at.key")
    heavy = rows.groupBy("part", "key").count().where(F.col("count") > 1).select("part", "key", F.ceil(F.col("count") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("print", F.lit(1)), F.col("tiles"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda t: F.struct(F.least(own, t).alias("one"), F.greatest(own, t).alias("two")))
    dealt = rows.join(heavy, ["part", "key"]).select("part", "key", F.explode(meets).alias("tile"), "print").select("part", "key", "tile.one", "tile.two", "print")
    group = ["part", "key", "one", "two"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints in _groups(batches):
            pairs = list(_forest(prints.view(np.uint64), radius))
            if pairs:
                a, b = prints[np.array(pairs)].T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Rows (doc_id, print, component_id), one for each input row.

    Documents are linked if their SimHash differs in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id that links lead to, the own one
    included. Documents with equal fingerprints enter the comparison as one.
    Null, empty and wordless texts share the fingerprint 0.
    """
    batch_texts(docs.sparkSession)
    prints = settled(docs.select("doc_id", simhash(F.col("text"), words).alias("print")))
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    reached = connected_components(near_links(classes, "print", radius), "a", "b")
    firsts = classes.join(reached, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("component", "print").alias("component"))
    lowest = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(firsts.join(lowest, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near-equal wording."""
    groups = simhash_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
