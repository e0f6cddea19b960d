"""Typed ingest of raw wave lines against a plain-Python reading of the same
lines (csv module, one delivery at a time), and the streaming ingest against
the batch ingest with the lines split over several files and batches."""

from __future__ import annotations

import csv
import math
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from microsurvey.plans import jobs
from microsurvey.session import output_dir
from microsurvey.sources import waves as W
from microsurvey.sources.tables import SurveyTables
from microsurvey.streaming import waves as S

INT = re.compile(r"[+-]?\d+")


def _dictionary(path):
    rows = pq.read_table(path).to_pylist()
    out = {}
    for r in sorted(rows, key=lambda r: (r["kind"], r["line_no"])):
        t = r["line"].strip()
        if r["line_no"] == 1 or not t or t.startswith("#"):
            continue
        var, _, code = t.partition(",")
        var, code = var.strip(), code.strip()
        stype = {"i": "int", "d": "double", "c": "string", "": "bigint"}[code]
        if var.endswith("030") or var in ("RB220", "RB230", "RB240"):
            stype = "bigint"
        out.setdefault(r["kind"], []).append((var, stype))
    return out


def _cell(text, stype):
    text = text.strip()
    if len(text) >= 2 and text[0] == '"' and text[-1] == '"':
        text = text[1:-1].strip()
    text = text.strip('"').strip()
    if text in ("", "NA"):
        return None
    if stype == "string":
        return text
    if stype in ("int", "bigint"):
        if not INT.fullmatch(text):
            return None
        v = int(text)
        limit = 2**31 if stype == "int" else 2**63
        return v if -limit <= v < limit else None
    try:
        return float(text)
    except ValueError:
        return None


def expected_rows(folder, kind):
    lines = pq.read_table(f"{folder}/wave_lines.parquet").to_pylist()
    manifest = {r["filename"]: r["type"] for r in pq.read_table(f"{folder}/wave_manifest.parquet").to_pylist()}
    variables = _dictionary(f"{folder}/variable_dictionary.parquet")[kind]
    latest = {}
    for r in lines:
        k = (r["file_name"], r["chunk_id"])
        latest[k] = max(latest.get(k, r["delivered_at"]), r["delivered_at"])
    kept = [r for r in lines if manifest.get(r["file_name"]) == kind and r["delivered_at"] == latest[(r["file_name"], r["chunk_id"])]]
    headers = {}
    for r in kept:
        if r["line_no"] == 1:
            headers[(r["file_name"], r["chunk_id"])] = [c.strip().strip('"').strip() for c in next(csv.reader([r["line"]]))]
    seen, out = set(), []
    for r in sorted(kept, key=lambda r: (r["file_name"], r["chunk_id"], r["line_no"])):
        if r["line_no"] == 1 or (r["file_name"], r["line"]) in seen:
            continue
        seen.add((r["file_name"], r["line"]))
        names = headers[(r["file_name"], r["chunk_id"])]
        cells = next(csv.reader([r["line"]]))
        if len(cells) != len(names):
            continue
        pos = {}
        for i, n in enumerate(names):
            pos.setdefault(n, i)
        out.append(tuple(_cell(cells[pos[v]], t) if v in pos else None for v, t in variables))
    return out


def _norm(row):
    return tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("kind", ["d", "h", "r", "p"])
def test_ingest_matches_plain_reading(spark, data_root, folder, kind):
    d = f"{data_root}/{folder}"
    t = SurveyTables(spark, d)
    got = W.ingest_type(t.wave_lines(), t.wave_manifest(), t.variable_dictionary(), kind)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(map(_norm, (tuple(r) for r in got.collect())), key=key) == sorted(map(_norm, expected_rows(d, kind)), key=key)


def test_stream_equals_batch_over_split_files(spark, data_root):
    src = f"{data_root}/sf0.001"
    t = SurveyTables(spark, src)
    scratch = tempfile.mkdtemp(prefix="stream-src-")
    lines = t.wave_lines()
    # Later deliveries arrive in later files, so batches see them in order of arrival.
    for i, part in enumerate(sorted({r[0] for r in lines.select("delivered_at").distinct().collect()})):
        lines.where(lines.delivered_at == part).write.parquet(os.path.join(scratch, f"part{i:03d}"))
    src_files = os.path.join(scratch, "all")
    os.makedirs(src_files)
    for i, name in enumerate(sorted(os.listdir(scratch))):
        if name.startswith("part"):
            for f in os.listdir(os.path.join(scratch, name)):
                if f.endswith(".parquet"):
                    os.link(os.path.join(scratch, name, f), os.path.join(src_files, f"{i:03d}-{f}"))
    out = output_dir(spark, "stream_test", scratch)
    tables = S.run_wave_stream(
        spark, src_files, t.wave_manifest(), t.variable_dictionary(), out, f"{scratch}/checkpoint", max_files_per_trigger=3
    )
    wanted = W.wanted_variables(t.variable_dictionary())
    for kind in "dhrp":
        a = S.current_typed(spark, tables, kind, wanted[kind])
        b = W.ingest_type(t.wave_lines(), t.wave_manifest(), t.variable_dictionary(), kind)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    before = {tuple(r) for r in S.chunk_summary(spark, tables).collect()}
    # A restart over the same checkpoint changes nothing.
    S.run_wave_stream(spark, src_files, t.wave_manifest(), t.variable_dictionary(), out, f"{scratch}/checkpoint")
    assert {tuple(r) for r in S.chunk_summary(spark, tables).collect()} == before


def _with_lines(spark, source, folder, lines, parts):
    """A copy of a test folder's small tables with other raw lines."""
    for name in ("wave_manifest", "variable_dictionary"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    lines.repartition(parts).write.parquet(f"{folder}/wave_lines.parquet")


def test_streams_read_a_table_of_part_files(spark, data_root):
    src = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="stream-parts-")
    _with_lines(spark, src, folder, spark.read.parquet(f"{src}/wave_lines.parquet"), 3)
    one, many = jobs.stream_wave_ingest(spark, src), jobs.stream_wave_ingest(spark, folder)
    assert dict(many.dtypes)["chunk_id"] == "bigint"
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    log = {(r.file_name, r.chunk_id): r for r in jobs.delivery_log(spark, src).collect() if not r.superseded}
    counts = {(r.file_name, r.chunk_id): (r.data_lines, r.quarantined) for r in one.collect()}
    assert counts == {k: (r.data_lines, r.malformed) for k, r in log.items()}
    reports = [sorted(map(tuple, jobs.stream_new_wave_poverty(spark, d).collect())) for d in (src, folder)]
    assert len(reports[0]) == 3
    for a, b in zip(*reports, strict=True):
        assert a == pytest.approx(b)


def test_equal_lines_under_other_headers_are_different_records(spark):
    import datetime as dt

    at = dt.datetime(2025, 4, 1)
    rows = [("f", 1, at, 1, "DB010,DB030"), ("f", 1, at, 2, "7,8"), ("f", 2, at, 1, "DB030,DB010"), ("f", 2, at, 2, "7,8"), ("f", 2, at, 3, "7,8")]
    lines = spark.createDataFrame(rows, S.LINE_SCHEMA)
    manifest = spark.createDataFrame([(2022, "d", "f")], "year int, type string, filename string")
    names = [("DB010", "int"), ("DB030", "bigint")]
    assert sorted(map(tuple, W.typed_rows(W.parsed_lines(lines, manifest, "d", names), names).collect())) == [(7, 8), (8, 7)]


def test_long_quoted_lines_are_split(spark):
    # Made-up lines: many quoted cells, and one cell of many quoted parts.
    many = ",".join(f'"a,{i}"' for i in range(20_000))
    parts = "".join(f'"b,{i}"' for i in range(20_000))
    lines = spark.createDataFrame([(many,), (f",{parts},",), (',"x, y" ,,"open, end',), ("",), (",",)], "line string")
    got = lines.select(W.split_fields(F.col("line")), W.field_count(F.col("line"))).collect()
    assert [n for _, n in got] == [20_000, 3, 4, 1, 2] == [len(cells) for cells, _ in got]
    assert got[0][0][-1] == '"a,19999"' and got[1][0] == ["", parts, ""]
    assert got[2][0] == ["", '"x, y" ', "", '"open, end"']


def test_cells_are_cleaned_alike_with_and_without_quotes(spark):
    # Made-up cells: the second line is the first one with quotes and spaces.
    lines = spark.createDataFrame([("a,NA,,7,x7,NaN",), (' "a" ,"NA", ,"7",x7 ,"NaN"',)], "line string")
    names = [("A", "string"), ("B", "string"), ("C", "string"), ("D", "int"), ("E", "int"), ("F", "double"), ("G", "int"), ("B2", "int")]
    at = {f"__i_{name}": F.lit(i) for (name, _), i in zip(names, (1, 2, 3, 4, 5, 6, 0, 2), strict=True)}
    rows = W.cut_lines(lines.withColumns(at | {"n_expected": F.lit(6)})).select(*W.typed_columns(names)).collect()
    assert [str(tuple(r)) for r in rows] == ["('a', None, None, 7, None, nan, None, None)"] * 2


def test_stack_waves_is_idempotent(spark, data_root):
    d = f"{data_root}/sf0.001"
    first = {tuple(r) for r in jobs.stack_waves(spark, d).collect()}
    second = {tuple(r) for r in jobs.stack_waves(spark, d).collect()}
    assert first == second
    years = {(r[0], r[1]) for r in first}
    assert ("d", 2022) in years and ("p", 2004) in years


def test_export_writes_every_household_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = {r["ecv_year"]: (r["n_rows"], r["n_columns"]) for r in jobs.export_by_year(spark, d).collect()}
    table = {r["ecv_year"]: r["n"] for r in jobs.household_database(spark, d).groupBy("ecv_year").count().withColumnRenamed("count", "n").collect()}
    assert out == {y: (n, 68) for y, n in table.items()}


def test_export_takes_more_tasks_for_more_persons(spark, data_root, monkeypatch):
    d = f"{data_root}/sf0.001"
    persons = spark.read.parquet(f"{d}/person_register.parquet").count()
    monkeypatch.setattr(jobs, "PERSONS_PER_TASK", persons // 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = sum(r["n_rows"] for r in jobs.export_by_year(spark, d).collect())
    assert rows == spark.read.parquet(f"{d}/hh_register.parquet").count()
    files = spark.read.csv(output_dir(spark, "export", d)).inputFiles()
    assert len({re.search(r"part-(\d+)", f)[1] for f in files}) > 2 * int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_ingest_without_delivered_rows_is_an_empty_table(spark, data_root):
    folder = tempfile.mkdtemp(prefix="no-adults-")
    t = SurveyTables(spark, f"{data_root}/sf0.001")
    t.wave_lines().where("file_name not like '%p%.csv.xz'").write.parquet(f"{folder}/wave_lines.parquet")
    t.wave_manifest().write.parquet(f"{folder}/wave_manifest.parquet")
    t.variable_dictionary().write.parquet(f"{folder}/variable_dictionary.parquet")
    rows = jobs.ingest_adult_detail(spark, folder)
    assert rows.count() == 0
    assert rows.dtypes == W.wanted_variables(t.variable_dictionary())["p"]


def test_ingest_jobs_keep_their_quarantined_lines_apart(spark, data_root):
    folder = f"{data_root}/sf0.001"
    quarantine = jobs.malformed_line_quarantine(spark, folder)
    files = set(quarantine.inputFiles())
    jobs.ingest_household_register(spark, folder)
    assert set(spark.read.schema(quarantine.schema).parquet(output_dir(spark, "quarantine", folder)).inputFiles()) == files
