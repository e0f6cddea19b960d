"""Rows that the corpus tests share; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def made_up_texts(n: int, seed: int = 7) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 7))) for _ in range(400)]
    return [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Nothing, only white space, one word, one very long text, no letters."""
    return [None, "", " \t\n ", "word", "long text " * 20_000, "12 34 -- !", "ÄÖ ß▁x y 😀"]


def documents(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """Documents 0, 1, ... with columns whose names operators may use inside."""
    names = list(columns)
    rows = [(i, t, *(columns[c][i] for c in names), i % 3, "x") for i, t in enumerate(texts)]
    kinds = "".join(f", {c} string" for c in names)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}, places int, component string")
