"""The stored survey tables, read from a folder of Parquet files.

Four stacked wave tables hold the yearly files:

- ``hh_register`` (D): one row per household and year;
- ``hh_detail`` (H): household income and housing detail;
- ``person_register`` (R): every person;
- ``adult_detail`` (P): persons aged 16 or more.

Household ids repeat across years, so every key includes the year. Person and
adult files may carry exact repeated rows; rows that share their (year, id)
key are copies, so de-duplicating on the key is exact and cheaper than
comparing whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over all shuffle partitions of the session.

    Without a number of partitions, adaptive execution joins them until they have
    some 64 MB on disk. Survey rows are mostly small codes and take some thirty
    times that in memory, which is too much for one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def without_repeats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys``.

    Rows first go to their key's partition. Few rows repeat, so a task that dropped
    repeats as it reads would hold nearly all rows of its file in memory.
    """
    return by_key(rows, *keys).dropDuplicates(keys)


class SurveyTables:
    """Lazy accessors for the survey's tables, from a folder or from frames.

    ``SurveyTables(spark, data_dir)`` reads ``<data_dir>/<name>.parquet``;
    ``SurveyTables.from_frames(spark, {...})`` serves given DataFrames, which
    is how tests feed small hand-made tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.frames = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "SurveyTables":
        return cls(spark, None, frames)

    def with_frames(self, **frames: DataFrame) -> "SurveyTables":
        """A copy in which the named tables are replaced by the given frames."""
        merged = dict(self.frames)
        merged.update(frames)
        return SurveyTables(self.spark, self.data_dir, merged)

    def raw(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.data_dir is None:
            raise KeyError(f"no table {name!r}")
        return read_table(self.spark, self.data_dir, name)

    def hh_register(self) -> DataFrame:
        """Household register; one row per (DB010, DB030)."""
        return self.raw("hh_register")

    def hh_detail(self) -> DataFrame:
        """Household detail; one row per (HB010, HB030)."""
        return self.raw("hh_detail")

    def person_register(self) -> DataFrame:
        """Person register with repeated rows removed."""
        return without_repeats(self.raw("person_register"), ["RB010", "RB030"])

    def adult_detail(self) -> DataFrame:
        """Adult detail with repeated rows removed."""
        return without_repeats(self.raw("adult_detail"), ["PB010", "PB030"])

    def region_labels(self) -> DataFrame:
        """Region code to three-letter label, with the labels' listing order."""
        return self.raw("region_labels")

    def wave_lines(self) -> DataFrame:
        return self.raw("wave_lines")

    def wave_manifest(self) -> DataFrame:
        return self.raw("wave_manifest")

    def variable_dictionary(self) -> DataFrame:
        return self.raw("variable_dictionary")
