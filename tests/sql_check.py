"""Comparison of a Spark result with the SQL statement of the same query, run by DuckDB over the same Parquet tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ["regions", "plants", "plant_map", "zone_links", "curve_points", "low_cut", "actuals", "cf_cells",
          "region_results", "plant_results", "model_inputs"]


def connect(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), (round(x, 4) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, con, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = con.execute(sql)
    cols = [d[0].lower() for d in res.description]
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert [c.lower() for c in df.columns] == cols
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first {bad[0]}"
