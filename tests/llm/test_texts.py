"""Operators on single texts and passages: brute force, round trips, held-out rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from helpers import documents, made_up_texts, odd_texts
from microsurvey.llm.fingerprints import PrefixHashes, likeness_of
from microsurvey.llm.language import identified, learned_trees
from microsurvey.llm.licences import KNOWN_LICENCES, scan_licences
from microsurvey.llm.mixing import mixed_units, source_targets
from microsurvey.llm.common import word_count
from microsurvey.llm.ngram_scores import DISCOUNTED, LEFT, discounts, scored
from microsurvey.llm.piece_tokenizer import PieceTokenizer
from microsurvey.llm.substrings import without_repeats
from pyspark.sql import functions as F


def test_pieces_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        own = PieceTokenizer(f.read())
    draw = random.Random(2)
    texts = [*made_up_texts(50), *odd_texts(), *("".join(draw.choices("     aethionsTH\n\t.,01é中🎉▁", k=30)) for _ in range(2000)), " " * 70 + "x"]
    for text in texts:
        ids = library.encode(text or "")
        assert own.encode(text).tolist() == ids
        assert own.decode(ids) == library.decode(ids)


def test_repeated_windows_are_removed(spark):
    texts = made_up_texts(60)
    texts += [f"{texts[3]} new words {texts[40]}", texts[5], texts[7][5:], *odd_texts(), "a b " * 40]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words, covered = (text or "").encode().split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            covered.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        expected[i] = (b" ".join(w for j, w in enumerate(words) if j not in covered).decode(), len(words), len(covered))
    found = without_repeats(documents(spark, texts, source=["s"] * len(texts)), carry=["source"])
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in found.collect()} == expected
    assert without_repeats(documents(spark, ["x"]).limit(0)).count() == 0


def test_prefix_hashes_find_common_text():
    a, b = PrefixHashes("xx" + "the same long text" * 9 + "!"), PrefixHashes("the same long text" * 9 + "?")
    assert a.common_extension(b, 2) == 18 * 9 and a.common_extension(b) == 0
    one, near, other = made_up_texts(3, 11)
    near = one[: len(one) * 3 // 4] + near[:20]
    prints = [PrefixHashes(t).fingerprint() for t in (one, near, other, one)]
    assert prints[0] == prints[3] and likeness_of(prints[0], prints[1]) > 0.3 > 0.1 > likeness_of(prints[0], prints[2])
    assert [len(PrefixHashes(t).fingerprint()) >= 16 for t in odd_texts()] and PrefixHashes(None).fingerprint() == PrefixHashes("").fingerprint()


def test_languages_are_told_apart(spark):
    draw = random.Random(4)
    make = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(30))
    kinds = {"aa": ["tha", "ing", "on"], "bb": ["ção", "eux", "lle"]}
    rows = [(make(parts), lang) for lang, parts in kinds.items() for _ in range(40)]
    table = documents(spark, [t for t, _ in rows] + odd_texts(), lang=[k for _, k in rows] + [None] * 7)
    trees = learned_trees(table.where("doc_id % 4 != 2"), "text", "lang")
    for context in range(len(trees.bits) // trees.size):
        assert np.allclose(np.exp2(-trees.bits.reshape(-1, trees.size, 2)[context].astype(float)).sum(0), 1, atol=1e-5)
    found = [r.x for r in table.orderBy("doc_id").select(identified(spark, F.col("text"), trees).alias("x")).collect()]
    assert [x.lang_pred for x in found[:80]] == [k for _, k in rows]
    assert [x.lang_pred == "und" for x in found[80:]] == [True, True, True, False, False, True, False]
    assert all(0 <= x.score <= 1 for x in found) and learned_trees(table.limit(0), "text", "lang") is None


def test_mix_meets_its_targets(spark):
    texts = [" ".join(["w"] * random.Random(i).randint(0, 90)) for i in range(6000)]
    sources = [None if i % 50 == 0 else "abcdef"[min(5, i % 11)] for i in range(6000)]
    table = documents(spark, texts, source=sources)
    rows = mixed_units(table, word_count(F.col("text"))).collect()
    taken, target, size = Counter(), {}, {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source], size[r.source] = r.target, r.source_size
    assert len(rows) == 6000 and sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] and abs(taken[s] - target[s]) <= 100 for s in target)
    assert sorted(rows) == sorted(mixed_units(table.repartition(5), word_count(F.col("text"))).collect())
    assert source_targets(spark.createDataFrame([("a", 0)], "source string, size long")).first().target == 0
    assert mixed_units(table.limit(0), word_count(F.col("text"))).count() == 0


def test_few_documents_of_very_different_sizes_meet_their_target(spark):
    sizes = [2900, 900, 333, 210, 98, 55, 21, 13, 8, 3]
    texts = [" ".join(["w"] * n) for n in sizes * 2]
    table = documents(spark, texts, source=["a"] * 10 + ["b"] * 10)
    taken, target = Counter(), {}
    for r in mixed_units(table, word_count(F.col("text"))).collect():
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 10 for s, t in target.items())


def test_mix_takes_documents_without_an_id(spark):
    rows = [(None, "a", "x y z"), (None, "a", "x"), (2**53 + 1, None, "b c")]
    mix = mixed_units(spark.createDataFrame(rows, "doc_id long, source string, text string"), word_count(F.col("text"))).collect()
    assert sorted((r.doc_id or 0, r.size) for r in mix) == [(0, 1), (0, 3), (2**53 + 1, 2)]


def test_scores_count_all_words(spark):
    texts = made_up_texts(80) + odd_texts()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total = sum(counts.values())
    found = {r.doc_id: r for r in scored(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert scored(documents(spark, texts), F.lit(False)).where("n_known = 0").count() == len(texts)


def test_scores_equal_a_plain_katz_model(spark):
    """Pair by pair with dictionaries; all followers of a word add up to 1."""
    texts = made_up_texts(300) + odd_texts() + ["a b"] * 9
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 3]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([None, *t], t))
    scale = sum(words.values()) + len(words) + 1
    seen = Counter(pairs.values())
    rates = discounts([0, *(seen[r] for r in range(1, DISCOUNTED + 2))])
    kept = {p: n * rates[n] if n <= DISCOUNTED else n - LEFT for p, n in pairs.items()}
    followers = {}
    for before, now in pairs:
        followers.setdefault(before, set()).add(now)

    def chance(before, now):
        if before not in followers:
            return (words[now] + 1) / scale
        if (before, now) in pairs:
            return kept[before, now] / words[before]
        left = 1 - sum(kept[before, w] for w in followers[before]) / words[before]
        return left * (words[now] + 1) / scale / (1 - sum(words[w] + 1 for w in followers[before]) / scale)

    for before in [*list(words)[:20], "unknown"]:
        assert sum(chance(before, w) for w in [*words, "unknown"]) == pytest.approx(1)
    table = documents(spark, texts).repartition(4)
    found = {r.doc_id: r.score for r in scored(table, F.col("doc_id") % 3 != 0).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(tokens):
        assert found[i] == pytest.approx(sum(math.log10(chance(*p)) for p in zip([None, *t], t)))
    assert scored(table.limit(0), F.lit(True)).count() == 0
    assert scored(table.union(table), F.lit(True)).count() == 2 * len(texts)


def test_common_licences_match_with_and_without_title(spark):
    known = dict(reversed(KNOWN_LICENCES))  # the first text of each name
    mit = next(text for name, text in KNOWN_LICENCES if name == "MIT" and len(text) > 500)
    bsd = next(text for _, text in KNOWN_LICENCES if "the copyright holder nor" in text).replace("* ", "1. ").replace("the copyright holder nor", "Some Company nor")
    apache = known["Apache-2.0"]
    texts = {
        "MIT License\n\nCopyright (c) 2020 Someone\n\n" + mit: "MIT",
        "The MIT License (MIT)\n\n" + mit: "MIT",
        "BSD 3-Clause License\n\nCopyright (c) 2020, Some Company\nAll rights reserved.\n\n" + bsd: "BSD-3-Clause",
        apache: "Apache-2.0",
        apache[apache.index("TERMS AND CONDITIONS") :]: "Apache-2.0",
        apache[: apache.index("APPENDIX")]: "Apache-2.0",
        **{known[name]: name for name in ("BSD-2-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0")},
        "MIT License\n\nand other words": None,
    }
    table = spark.createDataFrame(KNOWN_LICENCES, "license string, text string")
    found = {r.doc_id: r.license for r in scan_licences(documents(spark, list(texts)), table).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_fingerprints_cover_texts_without_spaces():
    draw = random.Random(4)
    text, other = ("".join(draw.choices("กขคงจฉชซฌญ", k=4000)) for _ in range(2))
    one, edited, next_one = (PrefixHashes(t).fingerprint() for t in (text, text[:3000] + other[:1000], text[:32] + other))
    assert 0.3 < likeness_of(one, edited) < 0.9 and likeness_of(one, next_one) < 0.1


def test_licences_match_whole_texts_and_lines(spark):
    mit = next(text for name, text in KNOWN_LICENCES if name == "MIT" and len(text) > 500)
    texts = [f"Copyright (c) 2019 Someone\n\n{mit.upper()}", "words\nReleased under the MIT Licence\nmore", mit[:-40], *odd_texts()]
    known = spark.createDataFrame(KNOWN_LICENCES, "license string, text string")
    found = {r.doc_id: (r.license, r.notices) for r in scan_licences(documents(spark, texts), known).collect()}
    assert found == {0: ("MIT", []), 1: (None, ["MIT"])} | {i: (None, []) for i in range(2, len(texts))}
    assert scan_licences(documents(spark, texts).limit(0), known).count() == 0
