"""Near-duplicate embeddings by neighbour graphs (NN-descent)."""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import settled, table
from microsurvey.llm.components import connected_components

THRESHOLD = 0.95
#: Neighbours that a list holds. Where all of them are links there may be more,
#: which are then looked for outside the vector's own component.
NEIGHBOURS = 10
#: Least number of orders in which the vectors meet those beside them, to start
#: the graph; larger tables take more.
ORDERS = 10
#: Vectors that are compared with each other at a time.
LEAF, TILE = 256, 1024
#: Links that are planted to audit the graph, the share of them that it must
#: find, and the rounds after which a graph that falls short is reported.
AUDITED, RECALL, ROUNDS = 256, 0.995, 10
_LISTS = "node long, found array<struct<sim:double,other:long>>"


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of length 1 in double precision; shorter ones end in zeros."""
    sizes = np.asarray(pc.list_value_length(vectors))
    out = np.zeros((len(vectors), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten(), np.float64)
    out /= np.abs(out).max(1, keepdims=True, initial=1e-300)
    return out / np.sqrt((out * out).sum(1, keepdims=True))


def _groups(batches: Iterator[pa.RecordBatch], keys: int, most: int | None = None) -> Iterator[pa.Table]:
    """Runs of rows with equal values in the first ``keys`` columns, in pieces
    of at most ``most`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in _and_end(batches):
        rows = pa.Table.from_batches([*held, *([batch] if batch else [])]).combine_chunks() if held or batch else None
        if rows is None or not rows.num_rows:
            continue
        columns = np.stack([np.asarray(rows.column(i)) for i in range(keys)], axis=1)
        cuts = [0, *(np.flatnonzero((columns[1:] != columns[:-1]).any(1)) + 1).tolist(), rows.num_rows]
        if batch:
            held = rows.slice(cuts[-2]).to_batches()
            cuts.pop()
        for a, b in zip(cuts, cuts[1:], strict=False):
            for first in range(a, b, most or b - a):
                yield rows.slice(first, min(most or b - a, b - first))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _best(rows: pa.Table, nodes: str, bounds: np.ndarray) -> pa.RecordBatch:
    """For each vector the most similar ones of other components, if above its
    bound."""
    nodes, components = np.asarray(rows.column(nodes)), np.asarray(rows.column("component"))
    units = unit_rows(rows.column("vector").combine_chunks())
    near = units @ units.T
    near[components[:, None] == components] = -2
    k = min(NEIGHBOURS, len(nodes) - 1)
    other = np.argpartition(-near, k - 1, axis=1)[:, :k]
    sims = (units[:, None, :] * units[other]).sum(2)  # the same for either order and in any company
    good = (sims > bounds[:, None]) & (components[:, None] != components[other])
    found = pa.StructArray.from_arrays([pa.array(sims[good]), pa.array(nodes[other][good])], ["sim", "other"])
    counts = good.sum(1)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[counts > 0])), pa.int32()), found)
    return pa.RecordBatch.from_arrays([pa.array(nodes[counts > 0]), lists], ["node", "found"])


def orders_for(size: int, threshold: float) -> int:
    """Orders after which all but ``1 - RECALL`` of the pairs at the threshold
    have met in a stretch, if the vectors lie evenly: a pair meets if it is on
    the same side of as many planes as cut the table down to a stretch."""
    same_side = 1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    meets = same_side ** math.log2(max(2.0, size / (LEAF / 2)))
    return ORDERS if meets > RECALL else max(ORDERS, math.ceil(math.log(1 - RECALL) / math.log1p(-meets)))


def _first_lists(vectors: DataFrame, orders: range) -> DataFrame:
    """Neighbours within short stretches of sorted orders. Each order sorts by
    the sides of random planes that a vector lies on, so similar vectors mostly
    stand close, and no stretch is longer however dense the vectors lie."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch.column(2))
            for order in orders:
                planes = np.random.default_rng(order).standard_normal((62, units.shape[1] or 1))[:, : units.shape[1]]
                codes = ((units @ planes.T) > 0) @ (1 << np.arange(61, -1, -1))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), order, np.int32)), pa.array(codes), *batch.columns], ["order", "code", "node", "component", "vector"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for rows in _groups(batches, 1, LEAF // 2):
            both = pa.concat_tables([before, rows]).combine_chunks() if before and before.column(0)[0] == rows.column(0)[0] else rows
            before = rows
            if both.num_rows > 1:
                yield _best(both, "node", np.full(both.num_rows, -1.0))

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.select("node", "component", "vector").mapInArrow(place, f"order int, code long, node long, component long, vector {kind}")
    return placed.repartitionByRange("order", "code").sortWithinPartitions("order", "code", "node").mapInArrow(meet, _LISTS)


def _merged(lists: DataFrame) -> DataFrame:
    """One list for each node, with its nearest neighbours of all lists."""
    every = F.array_distinct(F.flatten(F.collect_list("found")))
    return lists.groupBy("node").agg(F.slice(F.sort_array(every, asc=False), 1, NEIGHBOURS).alias("found"))


def _descended(vectors: DataFrame, graph: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """The graph after one round: all that have a neighbour in common, or are
    its neighbours, are compared where that neighbour is. ``paths`` has further
    lists, which lead to places to meet but are not added to."""
    pairs = (graph.union(paths) if paths else graph).select("node", F.explode("found.other").alias("other"))
    met = pairs.union(pairs.select("other", "node")).distinct()
    bound = F.when(F.size("found") == NEIGHBOURS, F.element_at("found", -1)["sim"]).otherwise(-1.0)
    members = vectors.join(graph, "node", "left").select(F.col("node").alias("other"), "component", "vector", F.coalesce(bound, F.lit(-1.0)).alias("bound"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, 1, TILE):
            if rows.num_rows > 1:
                yield _best(rows, "other", np.asarray(rows.column("bound")))

    joined = met.join(members, "other").select("node", "other", "component", "vector", "bound")
    return _merged(graph.union(joined.repartition("node").sortWithinPartitions("node").mapInArrow(meet, _LISTS)))


def _planted(vectors: DataFrame, threshold: float) -> DataFrame:
    """Rows (node, component, vector, source): for some of the vectors another
    one, just similar enough for a link. So there are links to audit however
    rare they are in the table. Their nodes are below all others."""
    sample = vectors.orderBy(F.xxhash64("node")).limit(AUDITED).select("node", "vector").toArrow().combine_chunks()
    rows = []
    if sample.num_rows:
        units, lowest = unit_rows(sample.column("vector").combine_chunks()), vectors.agg(F.min("node")).first()[0]
        aside = np.random.default_rng(0).standard_normal(units.shape)
        aside -= (aside * units).sum(1, keepdims=True) * units
        aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-9)
        cosine = threshold + (1 - threshold) / 1000
        partners = cosine * units + math.sqrt(max(0.0, 1 - cosine * cosine)) * aside
        rows = [(lowest - 1 - i, lowest - 1 - i, v, n) for i, (v, n) in enumerate(zip(partners.tolist(), sample.column("node").to_pylist(), strict=True))]
    made = vectors.sparkSession.createDataFrame(rows, "node long, component long, vector array<double>, source long")
    return made.withColumn("vector", F.col("vector").cast(vectors.schema["vector"].dataType))


def _full(threshold: float) -> Column:
    """Whether a list has room for no further link."""
    return (F.size("found") == NEIGHBOURS) & (F.element_at("found", -1)["sim"] >= threshold)


def _graph(vectors: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The neighbour graph, and the planted vectors that are in it too. Rounds
    go on until one adds no link and the planted links are found; while they
    are not, each round starts from further orders."""
    planted = settled(_planted(vectors, threshold))
    every = settled(vectors.select("node", "component", "vector").union(planted.drop("source")))
    orders = orders_for(every.count(), threshold)
    graph = settled(_merged(_first_lists(every, range(orders))))
    before, rounds = _extent(graph, planted, threshold), 0
    while True:
        graph, rounds = settled(_descended(every, graph)), rounds + 1
        has = F.exists("found", lambda x: x["other"] == F.col("source")) | _full(threshold)
        recall = planted.join(graph, "node", "left").agg(F.avg(F.coalesce(has, F.lit(False)).cast("int"))).first()[0]
        short, state = recall is not None and recall < RECALL, _extent(graph, planted, threshold)
        if short and rounds >= ROUNDS:
            warnings.warn(f"the neighbour graph finds {recall:.1%} of the links at the threshold", RuntimeWarning, stacklevel=3)
            return graph, planted
        if not short and state == before:
            return graph, planted
        if short:
            graph = settled(_merged(graph.union(_first_lists(every, range(rounds * orders, (rounds + 1) * orders)))))
        before = state


def _links(graph: DataFrame, planted: DataFrame, threshold: float) -> DataFrame:
    """Rows (node, other) for the links in the lists, without planted ones."""
    links = graph.select("node", F.explode("found").alias("x")).where(F.col("x.sim") >= threshold).select("node", "x.other")
    made = F.broadcast(planted.select(F.col("node").alias("made")))
    return links.join(made, F.col("node") == F.col("made"), "left_anti").join(made, F.col("other") == F.col("made"), "left_anti")


def _joined(vectors: DataFrame, graph: DataFrame, planted: DataFrame, threshold: float) -> DataFrame:
    """Components of all links, also of those that full lists have no room for.

    A link that neither end lists has two ends whose lists are full of nearer
    links. So these vectors alone get new lists, of neighbours outside their
    component, until no list is full of links or all are in one component. No
    list grows with the size of a dense group.
    """
    links, lists = settled(_links(graph, planted, threshold)), graph
    while True:
        components = settled(connected_components(links, "node", "other"))
        full = lists.where(_full(threshold)).select("node").join(F.broadcast(planted.select("node")), "node", "left_anti")
        crowded = settled(full.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component")))
        if crowded.select("component").distinct().limit(2).count() < 2:
            return components
        members = settled(crowded.join(vectors.select("node", "vector"), "node"))
        lists, before = settled(_merged(_first_lists(members, range(orders_for(members.count(), threshold))))), None
        while (state := _extent(lists, planted, threshold)) != before:
            lists, before = settled(_descended(members, lists, graph)), state
        links = settled(links.union(_links(lists, planted, threshold)))


def _extent(graph: DataFrame, planted: DataFrame, threshold: float) -> tuple[int, int]:
    """Number of lists, and of links in them."""
    return graph.count(), _links(graph, planted, threshold).count()


def _all_links(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """Rows (node, links): lists enlarged to the whole component, and counted
    instead of kept. Large components are compared tile by tile."""
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda t: F.struct(F.least(own, t).alias("one"), F.greatest(own, t).alias("two")))
    dealt = components.join(sizes, "component").select("component", "node", own.alias("own"), F.explode(meets).alias("at"))
    rows = dealt.join(vectors, "node").select("component", "at.one", "at.two", "own", "node", "copies", "vector")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, 3):
            units, own = unit_rows(rows.column("vector").combine_chunks()), np.asarray(rows.column("own"))
            links = units @ units.T >= threshold
            np.fill_diagonal(links, False)
            if rows.column("one")[0] != rows.column("two")[0]:
                links &= own[:, None] != own
            yield pa.RecordBatch.from_arrays([rows.column("node").combine_chunks(), pa.array(links @ np.asarray(rows.column("copies")))], ["node", "links"])

    group = ["component", "one", "two"]
    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def linked_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one for each input row.

    Vectors with a cosine of at least ``threshold`` are linked; ``n_links``
    counts the others linked directly, ``component_id`` is the smallest vec_id
    that links lead to, and ``kept`` marks the row that has it. Equal vectors
    enter as one. A neighbour graph is started from sorted orders and refined
    through neighbours of neighbours until no round adds a link and nearly all
    links that were planted for an audit are found; if they never are, a warning
    gives their share.
    Vectors with more links than a list holds are compared with those outside
    their component until nothing more joins; then all links within each
    component are counted.
    Vectors that are null, empty or zero, or that hold null or non-finite
    numbers, link with nothing. Missing last components count as 0.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = settled(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("component", F.col("node")))
    graph, planted = _graph(classes, threshold)
    classes = classes.drop("component")
    components = _joined(classes, graph, planted, threshold)
    links = _all_links(classes, components, threshold)
    known = classes.join(components, "node", "left").join(links, "node", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    found = rows.join(known, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings by near-equal direction, whatever their labels."""
    return linked_vectors(table(spark, folder, "embeddings"))
