"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb
import pandas as pd

JSON_COLUMNS = {"payload", "kpi_payload_json", "retrieved_documents"}
CLOCK_COLUMNS = {"silver_load_ts", "silver_evaluated_at", "evaluated_at", "generated_at", "asked_at"}


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))
                                        and getattr(v, "ndim", 0) == 1):
        return tuple(_norm_value(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    got = spark_frame(spark_df)
    want = duck_frame(sql, data_dir)
    cols = [c for c in want.columns if c in got.columns and c not in CLOCK_COLUMNS]
    missing = [c for c in want.columns if c not in got.columns]
    assert not missing, f"columns missing from the Spark result: {missing}"
    date_cols = [f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date" and f.name in cols]
    for c in date_cols:
        got[c] = got[c].map(lambda v: None if v is None else str(v)[:10])
        want[c] = want[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
                              else str(v)[:10])
    for c in cols:
        if c in JSON_COLUMNS:
            got[c] = got[c].map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
            want[c] = want[c].map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} rows differ; first: spark={diffs[0][0]} sql={diffs[0][1]}"
