"""Searches against brute force over rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from helpers import documents, made_up_texts, odd_texts

from microsurvey.llm import collocations as firm
from microsurvey.llm import ranked_search
from microsurvey.llm import top_products as products


@pytest.mark.parametrize("most", [3, 200, 2**20, 2**29])
def test_largest_products_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(products, "BLOCK_QUERIES", 7)
    draw = random.Random(most)
    rows = [(i, [draw.randint(-most, most) for _ in range(9)]) for i in range(300)]
    rows += [(300 + i, rows[3][1]) for i in range(20)] + [(400, None), (None, rows[0][1]), (401, [1, None] + [0] * 7), (402, [5, 6]), (403, [1, 2]), (404, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    found = {}
    for r in products.top_products(table, table.where("vec_id % 20 = 3 or vec_id > 400"), 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    expected = {}
    for q, a in whole:
        if q % 20 == 3 or q > 400:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in whole if i != q and len(a) == len(b))
            expected[q] = {rank: (i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert found == {q: best for q, best in expected.items() if best}


def test_cutoffs_leave_few_rows_to_resolve():
    draw = np.random.default_rng(5)
    rows = draw.integers(-99, 99, (2000, 16))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(2000)), pa.array(rows.tolist(), pa.list_(pa.int64()))], ["vec_id", "vector"])
    block = products.QueryBlock(np.arange(0, 2000, 100), rows[::100], 5)
    scores = rows[::100] @ rows.T
    scores[np.arange(20), np.arange(0, 2000, 100)] = np.iinfo(np.int64).min
    leading = next(block.gathered(iter([batch]))).to_pandas().groupby("query")["score"].min().to_numpy()
    assert (leading <= np.sort(scores, axis=1)[:, -5]).all()
    assert 100 <= next(block.collected(iter([batch]), leading)).num_rows == (scores >= leading[:, None]).sum() < scores.size / 20


def test_no_vectors_give_no_products(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert products.top_products(none, none, 5).count() == 0


def plain_ranking(texts: list[str | None], query: str | None, k: int) -> list[tuple[int, int]]:
    lower = {c: c + 32 for c in range(65, 91)}
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(lower))
    docs = [Counter(split(t)) for t in texts]
    n, length, df = sum(map(bool, docs)), sum(d.total() for d in docs), Counter(t for d in docs for t in d)
    found = []
    for i, doc in enumerate(docs):
        score = 0
        for term in split(query):
            if doc[term]:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                score += weight * (1_000_000_000 * doc[term] // (1000 * doc[term] + 12 * (75 + 25 * doc.total() * n // length)))
        if score > 0:
            found.append((-score, i))
    return [(i, -s) for s, i in sorted(found)[:k]]


@pytest.mark.parametrize("postings", [40, 1 << 20])
def test_ranked_documents_equal_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "_WAVE", 4)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 3)
    texts = [*made_up_texts(200), *odd_texts()]
    texts += [texts[5]] * 30 + [texts[9].upper() + "!", "Ärger-ärger 12x", "the " * 500]
    queries = [texts[5], texts[9], texts[11][:40] + " " + texts[12], "ärger Ärger 12X", "word word", "nowhere", "", None, "long text the"]
    table = documents(spark, texts).repartition(3)
    asked = spark.createDataFrame([(f"q{i}", q, 0) for i, q in enumerate(queries)] * 2, "item_id string, text string, score int")
    found: dict[str, list] = {}
    for r in sorted(ranked_search.ranked_documents(table, asked, 7).collect(), key=lambda r: (r.item_id, r.rank)):
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    expected = {f"q{i}": plain_ranking(texts, q, 7) for i, q in enumerate(queries)}
    assert found == {q: rows for q, rows in expected.items() if rows}
    assert ranked_search.ranked_documents(table.limit(0), asked).count() == 0 == ranked_search.ranked_documents(table, asked.limit(0)).count()


def plain_collocations(rows: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    lower, counts, sizes = {c: c + 32 for c in range(65, 91)}, Counter(), Counter()
    for language, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            sizes[language or "und"] += len(words)
            counts.update((language or "und", tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found: dict[str, list] = {}
    for (language, phrase), a in counts.items():
        if a < least or len(phrase) == 1:
            continue
        cuts = [(2_000_000 * a // (counts[language, phrase[:k]] + counts[language, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
        if not any(n >= least and 100 * n >= 80 * a and len(p) > len(phrase) and other == language and inside(p) for (other, p), n in counts.items()):
            found.setdefault(language, []).append((-score, -a, " ".join(phrase).encode(), counts[language, phrase[:k]], counts[language, phrase[k:]]))
    return sorted((lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for lang, some in found.items() for rank, (s, a, p, l, r) in enumerate(sorted(some)[:most], 1))


@pytest.mark.parametrize("words", [150, 1 << 20])
def test_collocations_equal_brute_force(spark, monkeypatch, words):
    monkeypatch.setattr(firm, "SHARD_WORDS", words)
    monkeypatch.setattr(firm, "RANGE_HASHES", 500)
    draw = random.Random(3)
    speak = lambda: "".join(draw.choice(["a", "b", "C", "é", "new york", "A b c d", "x\ty"]) + draw.choice([" ", " ", " ", "  ", ", ", ".", "\n"]) for _ in range(60))
    rows = [(draw.choice(["en", "fr", None, "und"]), speak()) for _ in range(150)] + [("en", t) for t in odd_texts()] + [("de", "one two"), ("en", None)]
    table = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "language string, text string, phrase string, n int").repartition(3)
    got = [tuple(r) for r in firm.collocations(table, least=5, most=40).collect()]
    assert sorted(got) == plain_collocations(rows, 5, 40)
    assert firm.collocations(table.limit(0)).count() == 0
