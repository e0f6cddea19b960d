"""Continuous ingest of wave deliveries with Structured Streaming.

Lines arrive as files of (file_name, chunk_id, delivered_at, line_no, line)
rows. Each micro-batch:

1. lands its raw lines, partitioned by (file, chunk, batch id); a replayed
   batch overwrites its own partitions, so a restart never doubles lines;
2. for every chunk the batch touched, reads that chunk's landed lines (all
   batches so far, by partition pruning), keeps the latest delivery, and
   rewrites the chunk's typed rows, quarantined lines and summary row,
   partitioned by chunk.

A later delivery of a chunk therefore replaces the chunk's rows, including
lines it no longer has: readers keep only rows stamped with the chunk's
latest delivery time. The file source and the checkpoint give each input
file to exactly one committed batch, and every write above is an idempotent
overwrite, so a stop and restart loses and doubles nothing. Batch boundaries
and arrival order do not change the final tables.

Optionally each batch also refreshes the yearly poverty report of the
ingested waves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.sources import waves as W

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("chunk_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
LINE_KEYS = ["file_name", "chunk_id", "delivered_at", "line_no"]


def _overwrite(df: DataFrame, path: str, parts: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


class WaveStreamTables:
    """Locations of the stream's tables under one output folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def landing(self) -> str:
        return f"{self.root}/landing"

    def typed(self, kind: str) -> str:
        return f"{self.root}/typed/{W.TABLE_OF_TYPE[kind]}"

    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def summary(self) -> str:
        return f"{self.root}/chunks"

    def report(self) -> str:
        return f"{self.root}/report"


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    epoch_id: int,
    tables: WaveStreamTables,
    manifest: DataFrame,
    wanted: dict[str, list[tuple[str, str]]],
) -> None:
    """Land one micro-batch and rebuild the chunks it touched."""
    landed = batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
    _overwrite(landed, tables.landing(), ["file_name", "chunk_id", "epoch"])
    touched = batch.select(*W.CHUNK).distinct()
    if touched.isEmpty():
        return
    landing = spark.read.schema(landed.schema).parquet(tables.landing())
    lines = landing.join(F.broadcast(touched), W.CHUNK, "left_semi").drop("epoch")
    # The touched chunks' latest lines feed six writes; keep them for the batch.
    latest = W.latest_deliveries(lines).dropDuplicates(LINE_KEYS).persist()
    try:
        _rebuild_chunks(latest, tables, manifest, wanted)
    finally:
        latest.unpersist()


def _rebuild_chunks(latest: DataFrame, tables: WaveStreamTables, manifest: DataFrame, wanted: dict[str, list[tuple[str, str]]]) -> None:
    """Rewrite the typed rows, quarantined lines and summary of the chunks in
    ``latest``."""
    lines_of_files = W.with_file_year(latest, manifest)
    for kind, variables in wanted.items():
        hdr = W.header_positions(W.header_table(lines_of_files), variables)
        data = lines_of_files.where((F.col("line_no") > 1) & (F.col("type") == kind)).join(F.broadcast(hdr), W.DELIVERY, "inner")
        typed = W.cut_lines(data).select("file_name", "chunk_id", "delivered_at", "__header", "line", *W.typed_columns(variables))
        _overwrite(typed, tables.typed(kind), ["file_name", "chunk_id"])

    bad = W.malformed_lines(latest)
    _overwrite(bad, tables.quarantine(), ["file_name", "chunk_id"])

    data = latest.where(F.col("line_no") > 1)
    hdr = W.header_table(latest).select(*W.DELIVERY, "n_expected")
    flagged = data.join(F.broadcast(hdr), W.DELIVERY, "left").withColumn(
        "__ok", W.field_count(F.col("line")) == F.col("n_expected")
    )
    counts = flagged.groupBy(*W.CHUNK).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_distinct(F.when(F.col("__ok"), F.col("line"))).alias("loaded"),
        F.count(F.when(~F.col("__ok") | F.col("__ok").isNull(), F.lit(1))).alias("quarantined"),
    )
    chunks = latest.groupBy(*W.CHUNK).agg(F.max("delivered_at").alias("last_delivered_at"))
    m = manifest.select(F.col("filename").alias("file_name"), "year", "type")
    summary = chunks.join(counts, W.CHUNK, "left").join(F.broadcast(m), ["file_name"], "left")
    summary = summary.select(
        "file_name", "chunk_id", F.col("year").cast("int").alias("year"), "type", "last_delivered_at",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce(F.col("loaded"), F.lit(0)).cast("long").alias("loaded"),
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("long").alias("quarantined"),
    )
    _overwrite(summary, tables.summary(), ["file_name", "chunk_id"])


def chunk_summary(spark: SparkSession, tables: WaveStreamTables) -> DataFrame:
    """One row per (file, chunk): its latest delivery and line counts."""
    s = spark.read.parquet(tables.summary())
    return s.select("file_name", F.col("chunk_id").cast("long").alias("chunk_id"), "year", "type", "last_delivered_at", "data_lines", "loaded", "quarantined")


def current_quarantine(spark: SparkSession, tables: WaveStreamTables) -> DataFrame:
    """Malformed lines of each chunk's latest delivery. A clean redelivery
    leaves none of its chunk."""
    latest = chunk_summary(spark, tables).select("file_name", "chunk_id", F.col("last_delivered_at").alias("delivered_at"))
    bad = spark.read.parquet(tables.quarantine())
    return bad.withColumn("chunk_id", F.col("chunk_id").cast("long")).join(latest, W.DELIVERY, "left_semi")


def current_typed(spark: SparkSession, tables: WaveStreamTables, kind: str, variables: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of one type from each chunk's latest delivery, repeated
    lines of a file once."""
    rows = spark.read.parquet(tables.typed(kind))
    latest = chunk_summary(spark, tables).select(
        "file_name", "chunk_id", F.col("last_delivered_at").alias("delivered_at")
    )
    rows = rows.join(latest, W.DELIVERY, "left_semi").dropDuplicates(["file_name", "__header", "line"])
    return rows.select(*[F.col(v).cast(t).alias(v) for v, t in variables])


def run_wave_stream(
    spark: SparkSession,
    source_dir: str,
    manifest: DataFrame,
    dictionary: DataFrame,
    out_root: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    on_batch: Callable[[SparkSession, WaveStreamTables], None] | None = None,
) -> WaveStreamTables:
    """Run the ingest stream over the files in ``source_dir`` until every
    available file is processed, then return the tables' locations."""
    tables = WaveStreamTables(out_root)
    wanted = W.wanted_variables(dictionary)
    manifest = manifest.select("filename", "year", "type")
    reader = spark.readStream.schema(LINE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source_dir)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        process_batch(spark, batch, epoch_id, tables, manifest, wanted)
        if on_batch is not None:
            on_batch(spark, tables)

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return tables


def refresh_poverty_report(spark: SparkSession, tables: WaveStreamTables, dictionary: DataFrame) -> None:
    """Recompute the yearly poverty report of the ingested waves."""
    from microsurvey.plans.households import income_rows
    from microsurvey.plans.income import poverty_report_of

    wanted = W.wanted_variables(dictionary)
    try:
        register = current_typed(spark, tables, "d", wanted["d"])
        detail = current_typed(spark, tables, "h", wanted["h"])
    except Exception as err:  # a type with no delivery yet has no table
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return
        raise
    report = poverty_report_of(income_rows(register, detail))
    report.write.mode("overwrite").parquet(tables.report())
