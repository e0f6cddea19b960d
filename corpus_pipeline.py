"""Prepares a corpus of documents for training: from raw rows to token ids.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it
kept, and returns a DataFrame; all but the last return the columns of the
documents table. ``sf_dir`` is the folder of the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.llm.common import table, word_count, written
from microsurvey.llm.language import UNDETERMINED, identified, learned_trees
from microsurvey.llm.mixing import mixed_units
from microsurvey.llm.piece_tokenizer import decoded, encoded
from microsurvey.llm.simhash import simhash_groups
from microsurvey.llm.substrings import without_repeats


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no language; ``lang`` becomes the
    predicted one where it was null."""
    found = identified(spark, F.col("text"), learned_trees(docs, "text", "lang"))["lang_pred"]
    rows = docs.select("*", found.alias("__lang_pred")).where(F.col("__lang_pred") != UNDETERMINED)
    return rows.withColumn("lang", F.coalesce("lang", "__lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near
    duplicates, once if its row is repeated. Different texts that share a
    doc_id, or have none, are documents of their own; null comes last."""
    none = F.lit(0).cast(docs.schema["doc_id"].dataType)
    key = F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", none).alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("__key", key)
    first = simhash_groups(keyed.select(F.col("__key").alias("doc_id"), "text")).where("doc_id = component_id").select(F.col("doc_id").alias("__key"))
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a doc_id of their own each, and the given one as
    ``__given_id``. Only documents without an id or with a shared one get a new
    one, above all others."""
    given = docs.withColumn("__given_id", F.col("doc_id"))
    shared = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select(F.col("doc_id").alias("__shared"))
    if shared.isEmpty():
        return given
    top = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    marked = given.join(shared, F.col("doc_id").eqNullSafe(F.col("__shared")), "left_semi")
    others = given.join(shared, F.col("doc_id").eqNullSafe(F.col("__shared")), "left_anti")
    return written(others.union(marked.withColumn("doc_id", F.monotonically_increasing_id() + F.lit(max(top, 0) + 1))))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus, and drop documents of
    which nothing is left. Texts that lose nothing keep their white space."""
    cut = without_repeats(_numbered(docs), carry=["__given_id", *(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))])
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    left = cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", text).withColumn("doc_id", F.col("__given_id"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of each source as often as its target weight asks
    for; what is taken twice has two rows."""
    rows = _numbered(docs)
    units = mixed_units(rows, word_count(F.col("text"))).where("copies > 0")
    taken = units.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("__copy"))
    return rows.join(taken, "doc_id").withColumn("doc_id", F.col("__given_id")).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text with an end id, and whether they decode to it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = docs.select("doc_id", "source", "text", encoded(spark, F.col("text"), model).alias("ids"))
    same = decoded(spark, F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", "source", "ids", same.alias("decodes_to_text"))


STAGES = [
    ("language identification", in_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated passage removal", without_repeated_passages),
    ("source mixing", mixed_sources),
    ("tokenization", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
