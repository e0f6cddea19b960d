"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "microsurvey" / "plans" / "sql"
TABLES = [
    "hh_register", "hh_detail", "person_register", "adult_detail", "region_labels",
    "wave_lines", "wave_manifest", "variable_dictionary",
]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (int,)) or hasattr(v, "__index__"):
        return int(v)
    if isinstance(v, str):
        return v
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, v) for v in row)


def same_rows(cols, expected, actual, rel=1e-9, abs_tol=1e-9):
    """Compare two row lists as multisets, floats within tolerance.

    Rows are ordered by their non-float columns (the keys), then by the rest.
    Returns a message describing the first difference, or None.
    """
    if len(expected) != len(actual):
        return f"row count {len(actual)} != expected {len(expected)}"
    exp = [tuple(_norm(v) for v in r) for r in expected]
    act = [tuple(_norm(v) for v in r) for r in actual]
    floats = [i for i in range(len(cols)) if any(isinstance(r[i], float) for r in exp + act)]
    keys = [i for i in range(len(cols)) if i not in floats]

    def order(r):
        return _key([r[i] for i in keys]) + _key([None if r[i] is None else round(r[i], 6) for i in floats])

    exp.sort(key=order)
    act.sort(key=order)
    for e, a in zip(exp, act):
        for i, c in enumerate(cols):
            ev, av = e[i], a[i]
            if ev is None or av is None:
                if ev is not av and not (ev is None and av is None):
                    return f"{c}: {av!r} != expected {ev!r} in {a} vs {e}"
                continue
            if isinstance(ev, float) or isinstance(av, float):
                if not math.isclose(float(ev), float(av), rel_tol=rel, abs_tol=abs_tol):
                    return f"{c}: {av!r} != expected {ev!r} in {a} vs {e}"
            elif ev != av:
                return f"{c}: {av!r} != expected {ev!r} in {a} vs {e}"
    return None


def compare_job(spark, job, data_dir: str, sql: str):
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    return same_rows(df.columns, expected, actual)
