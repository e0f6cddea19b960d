"""Mixing sources to target weights by balanced sampling."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microsurvey.llm.common import settled, table, word_count

#: Units that one task balances at a time.
BLOCK_UNITS = 2048
#: Open units among which the last choice is made, trying all of them together.
LANDING_UNITS = 14
#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix, and of the most that it takes of a source, in times of what there is.
MIX_SHARE, MOST_REPEATS = 1.5, 2
_SURE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Rows (source, units, source_size, target) from rows (source, size).

    The mix has ``share`` times the size of all sources, dealt by weight. No
    target is above ``most`` times its source; what is over goes to the others
    by weight. So every target is the source's bound or its weight times one
    level, and the level is the highest that the sources beyond the bounds
    allow. Sources sort by code point, null last.
    """
    sums = sizes.groupBy("source").agg(F.count("*").alias("units"), F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    known = sums.select("*", F.array(*[F.lit(float(w)) for w in weights])[place].alias("weight"), (F.col("source_size") * most).alias("bound"))
    rising = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("bound").over(earlier), F.lit(0.0))
    level = known.select("*", (left / F.sum("weight").over(later)).alias("level"))
    target = F.least("bound", F.col("weight") * F.max("level").over(everything))
    return level.select("source", "units", "source_size", target.cast("double").alias("target"))


def balanced(units: list[tuple[float, float]], seed: int, land: bool) -> list[float]:
    """Move probabilities to 0 or 1, keeping their sum and the expected size.

    ``units`` has (probability, size), the largest first. Of any three open
    units, one direction changes neither total; going along it either way until
    a probability is 0 or 1 settles a unit, and the way is drawn so that each
    probability is kept on average. At most two units stay open.

    If ``land``, none does: units too large for the others to make up for are
    settled first, then all but a few of every size, and these end at the
    choice with the size nearest to the expected one.
    """
    draw = random.Random(seed)
    chances, sizes = np.array([p for p, _ in units], float), np.array([s for _, s in units], float)
    is_open = lambda i: _SURE < chances[i] < 1 - _SURE
    some = [i for i in range(len(units)) if is_open(i)]
    if not land:
        _fly(chances, sizes, some, draw)
        return [float(p) if is_open(i) else float(round(p)) for i, p in enumerate(chances)]
    while len(some) > LANDING_UNITS and sizes[some[0]] * LANDING_UNITS > sizes[some[1:]].sum():
        _settle_first(chances, sizes, some, draw)
        some = [i for i in some if is_open(i)]
    expected = float(chances[some] @ sizes[some])
    apart = set(np.linspace(0, len(some) - 1, LANDING_UNITS).astype(int).tolist()) if len(some) > LANDING_UNITS else set(range(len(some)))
    last = [i for k, i in enumerate(some) if k in apart]
    _fly(chances, sizes, [i for k, i in enumerate(some) if k not in apart], draw)
    last += [i for i in some if is_open(i) and i not in last]
    if last:
        expected -= float(sum(sizes[i] for i in set(some) - set(last) if chances[i] > 0.5))
        choices = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        off = np.abs(choices @ sizes[last] - expected)
        near = np.flatnonzero(off <= off.min() + _SURE)
        chances[last] = choices[near[np.abs(choices[near].sum(1) - chances[last].sum()).argmin()]]
    return [float(round(p)) for p in chances]


def _fly(chances: np.ndarray, sizes: np.ndarray, units: list[int], draw: random.Random) -> None:
    some: list[int] = []
    for i in units:
        some.append(i)
        while len(some) == 3:
            p, (a, b, c) = [float(chances[j]) for j in some], (float(sizes[j]) for j in some)
            way = (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0)
            up = min((1 - x) / w if w > 0 else x / -w for x, w in zip(p, way, strict=True) if w)
            down = min(x / w if w > 0 else (1 - x) / -w for x, w in zip(p, way, strict=True) if w)
            step = up if draw.random() * (up + down) < down else -down
            p = [min(1.0, max(0.0, x + step * w)) for x, w in zip(p, way, strict=True)]
            chances[some] = p
            some = [j for j, x in zip(some, p, strict=True) if _SURE < x < 1 - _SURE]


def _settle_first(chances: np.ndarray, sizes: np.ndarray, some: list[int], draw: random.Random) -> None:
    """Take the first unit or leave it, as its probability says where the
    others can make up for either, and move theirs so that they do."""
    first, others = some[0], some[1:]
    most, mean = sizes[others].sum(), chances[others] @ sizes[others]
    wanted = mean + chances[first] * sizes[first]
    left = [wanted, wanted - sizes[first]]  # to others, without and with it
    missed = [max(0.0, -x, x - most) for x in left]
    taken = int(draw.random() < chances[first]) if missed[0] == missed[1] else int(missed[1] < missed[0])
    chances[first], goal = taken, min(max(left[taken], 0.0), most)
    if goal < mean:
        chances[others] *= goal / mean
    elif most > mean:
        chances[others] += (1 - chances[others]) * (goal - mean) / (most - mean)


def mixed_units(docs: DataFrame, size: Column, **targets) -> DataFrame:
    """Rows (doc_id, source, size, source_size, target, copies): how often the
    mix takes each document, with ``source_targets`` for the sources.

    Every document of a source is as likely; copies differ by one at most. The
    fraction is drawn by balanced sampling, first in blocks of a source, then
    among the few units that these leave open, until one block is left. Order
    and draws follow from doc_id, so reruns agree. Each input row is one
    unit; rows without a doc_id or with a repeated one are as well. Sources of
    size 0 give nothing.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    sources = settled(source_targets(sizes, **targets))
    most = sources.agg(F.max("units")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    kind = docs.schema["doc_id"].dataType
    open_units = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        F.col("doc_id").cast("string"), F.xxhash64("doc_id").alias("draw"), sizes["source"], "size", "source_size", "target", "units", F.floor(rate + _SURE).alias("whole"), F.greatest(rate - F.floor(rate + _SURE), F.lit(0.0)).alias("chance")
    )
    done, columns = [], open_units.columns
    while True:
        last = most <= BLOCK_UNITS
        blocks = F.ceil(F.col("units") / BLOCK_UNITS)
        dealt = open_units.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(most)), blocks))
        kinds = ", ".join(f"{name} {kind}" for name, kind in open_units.dtypes)

        def balance(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["size", "draw"], ascending=[False, True], ignore_index=True)
            block["chance"] = balanced(list(zip(block["chance"], block["size"].astype(float), strict=True)), int(block["draw"].iloc[0]), last)
            return block.drop(columns="block")

        moved = settled(dealt.groupBy("source", "block").applyInPandas(balance, kinds))
        if last:
            done.append(moved)
            break
        still = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(moved.where(~still))
        most = -(-most // BLOCK_UNITS) * 4  # two open units a block, and room for uneven blocks
        open_units = moved.where(still).withColumn("units", F.ceil(F.col("units") / BLOCK_UNITS) * 4).select(columns)
    rows = done[0]
    for more in done[1:]:
        rows = rows.union(more)
    return rows.select(F.col("doc_id").cast(kind), "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document, so that the
    sources have their target weights."""
    units = mixed_units(table(spark, folder, "documents"), word_count(F.col("text")))
    return units.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
