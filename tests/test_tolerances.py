"""Approximate outputs checked against exact ranks of the values they summarise."""

import bisect

from pyspark.sql import functions as F

from ventasol.operators import risk as risk_ops
from ventasol.plans import prices, profit


def rank_ok(values, v, q, slack):
    """True when ``v`` is one of ``values`` at some 1-based ascending rank r with |r - q n| <= slack."""
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target = q * len(values)
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack


def test_approx_price_percentiles_within_rank_tolerance(spark, small_dir):
    got = {(r["scenario"], r["region_id"]): r for r in prices.approx_price_percentiles(spark, small_dir).collect()}
    frame = prices.hourly_prices_frame(spark, small_dir).where(F.col("final_price").isNotNull())
    groups = {}
    for r in frame.select("scenario", "region_id", "final_price").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        row = got[key]
        assert row["n"] == len(vals)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert rank_ok(vals, row[col], q, 0.01 * len(vals) + 1)


def test_risk_summary_within_tolerance(spark, small_dir):
    pool = profit.profits_frame(spark, small_dir).select("plant_id", "scenario", "year", "profit_per_kw")
    totals = risk_ops.bootstrap_totals(pool, "plant_id", "profit_per_kw", n_draws=2000)
    summary = {r["plant_id"]: r for r in risk_ops.risk_summary(totals, "plant_id").collect()}
    per = {}
    for r in totals.collect():
        per.setdefault(r["plant_id"], []).append(r["total"])
    for plant, vals in per.items():
        vals.sort()
        row = summary[plant]
        assert row["n_draws"] == len(vals)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert rank_ok(vals, row[col], q, 1)
