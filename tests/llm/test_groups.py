"""Components, near duplicates and URL decisions against brute force."""

from __future__ import annotations

import warnings
from itertools import combinations

import numpy as np
from helpers import documents, made_up_texts, odd_texts
from microsurvey.llm import embeddings
from microsurvey.llm.components import connected_components
from microsurvey.llm.embeddings import linked_vectors, orders_for
from microsurvey.llm.simhash import bit_planes, simhash_groups, simhash_of, within_radius
from microsurvey.llm.url_filter import judge_urls, page_links


def smallest_reachable(nodes, edges):
    lowest = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (101, 100), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a int, b int"), "a", "b").count() == 0


def test_bit_slices_count_differences():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 2**63, 200, dtype=np.uint64)
    prints[1::2] = prints[::2] ^ np.uint64(0b1011) << draw.integers(0, 60, 100, dtype=np.uint64)
    for radius in (0, 2, 3, 4, 31):
        near = np.unpackbits(within_radius(prints, bit_planes(prints), radius).view(np.uint8), axis=1, bitorder="little")[:, :200]
        assert (near == (np.bitwise_count(prints[:, None] ^ prints) <= radius)).all()


def test_simhash_groups_equal_all_pairs(spark):
    texts = made_up_texts(60)
    texts += [t + " more" for t in texts[:20]] + texts[:10] + odd_texts() + odd_texts()
    prints = [simhash_of(t) for t in texts]
    edges = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    found = {r.doc_id: r.component_id for r in simhash_groups(documents(spark, texts)).collect()}
    assert found == smallest_reachable(range(len(texts)), edges)
    assert simhash_groups(documents(spark, texts).limit(0)).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((150, 16))
    rows = [*centres, *(centres[:60] + 0.05 * draw.standard_normal((60, 16))), *(centres[0] + 0.02 * draw.standard_normal((40, 16))), *centres[:5]]
    units = np.stack(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    table = spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table).collect()}
    lowest = smallest_reachable(range(len(found)), np.argwhere(near).tolist())
    links = [*near.sum(1).tolist(), *[0] * len(odd)]
    assert found == {i: (links[i], lowest[i], lowest[i] == i) for i in range(len(links))}
    assert linked_vectors(table.limit(0)).count() == 0


def test_dense_groups_join_through_their_weaker_links(spark):
    """No link between the groups is among the ten nearest of either end."""
    draw = np.random.default_rng(5)
    across = np.eye(32)[0] + np.array([[0.2], [-0.2]]) * np.eye(32)[1]
    groups = np.repeat(across, 12, axis=0) + 0.004 * draw.standard_normal((24, 32))
    rows = [*groups, *draw.standard_normal((400, 32))]
    units = np.stack(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T
    np.fill_diagonal(near, -1)
    assert 0.9 < near[:12, 12:24].min() < near[:12, 12:24].max() < near[:12, :12][~np.eye(12, dtype=bool)].min()
    threshold = float(near[:12, 12:24].min()) - 1e-6
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(table, threshold).collect()}
    assert found == {i: (23, 0) if i < 24 else (0, i) for i in range(len(rows))}


def test_rare_links_are_searched_until_planted_ones_are_found(spark, monkeypatch):
    """One order leaves most links out, and the only one in the table is not
    enough to notice."""
    assert [orders_for(n, 0.95) for n in (100, 10**6, 10**8)] == sorted({orders_for(n, 0.95) for n in (100, 10**6, 10**8)})
    monkeypatch.setattr(embeddings, "orders_for", lambda size, threshold: 1)
    monkeypatch.setattr(embeddings, "LEAF", 8)
    rows = np.random.default_rng(8).standard_normal((3000, 24))
    rows[2999] = rows[0] + 0.2 * rows[1]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    with warnings.catch_warnings():
        warnings.simplefilter("error", RuntimeWarning)
        linked = linked_vectors(table)
    assert [(r.vec_id, r.component_id) for r in linked.where("n_links > 0").orderBy("vec_id").collect()] == [(0, 0), (2999, 0)]


def test_relative_links_start_from_their_page(spark):
    page = "http://example.com/a/b?q=1"
    targets = {
        "/de/x": "http://example.com/de/x", "//host/x": "http://host/x", "c": "http://example.com/a/c", "../../de/./y?z": "http://example.com/de/y?z",
        "?r": "http://example.com/a/b?r", "/in?to=http://x/": "http://example.com/in?to=http://x/", "https://other/": "https://other/", "mailto:a": None,
    }
    rows = [(f"{page}&{i}", f'<link rel="canonical" href="{t}">') for i, t in enumerate(targets)]
    rows += [("http://bare", '<meta http-equiv="refresh" content="0;url=/de/x">'), ("http://h/", '<base href="/d/"><link rel=canonical href="x">'), ("no url", rows[0][1])]
    found = {r.url: r.target for r in page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert [found.get(url) for url, _ in rows] == [*targets.values(), "http://bare/de/x", "http://h/d/x", None]


def test_links_are_read_whatever_their_case_and_references(spark):
    rows = [("http://a/", '<LINK REL="CANONICAL" HREF="http://b/?x=1&amp;y=2">'), ("http://c/", "<META HTTP-EQUIV=Refresh CONTENT='0;URL=http:&#x2F;&#47;d/'>")]
    found = {r.url: r.target for r in page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found == {"http://a/": "http://b/?x=1&y=2", "http://c/": "http://d/"}


def test_aliases_take_over_decisions(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("fine.bad.org", "/a", "allow")], "host string, path string, verdict string")
    urls = ["http://x.bad.org/", "http://notbad.org/", "http://FINE.bad.org/a?q", "http://alias/1", "http://alias/2", "http://both/", "no url", "", None]
    links = [("http://alias/1", "http://alias/2"), ("http://alias/2", "http://x.bad.org/"), ("http://both/", "http://FINE.bad.org/a?q")]
    table = spark.createDataFrame([(u,) for u in urls * 2], "url string")
    found = {r.url: (r.rule, r.verdict) for r in judge_urls(table, rules, spark.createDataFrame(links, "url string, target string")).collect()}
    blocked, allowed = ("bad.org/", "block"), ("fine.bad.org/a", "allow")
    assert found == dict(zip(urls[:8], [blocked, (None, "allow"), allowed, (None, "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")], strict=True))
    assert judge_urls(table.limit(0), rules, spark.createDataFrame([], "url string, target string")).count() == 0
