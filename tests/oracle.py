"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ["predictions", "log_lines", "pseudo_labels", "payloads", "samples", "requests",
          "annotation_tasks", "annotation_events", "trigger_events", "model_versions",
          "run_epochs", "drift_baseline"]


def normal(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normal(x)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(normal(x) for x in r) for r in cur.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(_coarse(x))) for x in row)


def close(a, b) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sf_dir: str, sql: str) -> None:
    cols = spark_df.columns
    rows = [tuple(normal(x) for x in r) for r in spark_df.collect()]
    dcols, drows = duck_rows(sf_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols]
    assert len(rows) == len(drows), f"{len(rows)} rows against {len(drows)}"
    for a, b in zip(sorted(rows, key=_key), sorted(drows, key=_key)):
        assert close(a, b), f"{a} != {b}"
