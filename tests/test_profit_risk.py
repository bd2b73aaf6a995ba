import statistics

from pyspark.sql import functions as F

from ventasol.operators import profit as profit_ops
from ventasol.operators import risk as ops


def test_annual_profit_worked_case(spark):
    margins = spark.createDataFrame(
        [("WS1", 1, 1, 2031, h, 2.0, d, -5.0, p)
         for h, (p, d) in enumerate([(80.0, 100.0), (40.0, 50.0), (None, 70.0)])],
        "scenario string, plant_id long, region_id long, year int, hour int, capacity double, dispatch double, "
        "var_cost double, final_price double")
    margins = margins.withColumn("margin", (F.col("final_price") + F.col("var_cost")) * F.col("dispatch"))
    assert profit_ops.annual_profit_per_kw(margins).first()["profit_per_kw"] == 4.6


def test_annual_profit_all_null_and_zero_capacity(spark):
    schema = ("scenario string, year int, plant_id long, capacity double, margin double")
    margins = spark.createDataFrame([("WS1", 2031, 1, 2.0, None), ("WS1", 2031, 2, 0.0, 5.0)], schema)
    got = {r["plant_id"]: r["profit_per_kw"] for r in profit_ops.annual_profit_per_kw(margins).collect()}
    assert got == {1: 0.0, 2: None}


def test_technology_profit_example(spark):
    profits = spark.createDataFrame(
        [("WS1", 2033, 1, "X", "pv_2033", 10.0), ("WS1", 2033, 2, "X", "csp_2033", 20.0),
         ("WS1", 2033, 3, "X", "wind_on", 30.0), ("WS1", 2033, 4, "X", "wind_on", 50.0),
         ("WS1", 2033, 5, None, "wind_on", 70.0)],
        "scenario string, year int, plant_id long, region_name string, technology string, profit_per_kw double")
    got = {r["tech"]: (r["profit_per_kw"], r["shape"], r["group_key"])
           for r in profit_ops.technology_profit(profits).collect()}
    assert got == {"pv": (15.0, None, "X_pv"), "wind_on": (40.0, "b", "X_wind_on")}


def test_discount_and_shape_by_year(spark):
    df = spark.createDataFrame([(y, 108.0, "wind_on", "shape_a") for y in (2024, 2025, 2026)] +
                               [(2040, 5.0, "pv_2033", "pv")],
                               "year int, profit_per_kw double, technology string, shape string")
    out = ops.shape_by_year(ops.discount_profit(df, 2025, 0.08)).orderBy("year").collect()
    assert [round(r["discounted_profit"], 9) for r in out[:3]] == [108.0, 108.0, 100.0]
    assert [r["shape"] for r in out] == ["a", "a", "a", "pv"]


def pool(spark, values, target=1):
    return spark.createDataFrame([(target, f"WS{i}", 2031, v) for i, v in enumerate(values)],
                                 "plant_id long, scenario string, year int, profit_per_kw double")


def test_bootstrap_single_value_pool(spark):
    totals = ops.bootstrap_totals(pool(spark, [10.0]), "plant_id", "profit_per_kw", n_draws=50)
    assert {round(r["total"], 9) for r in totals.collect()} == {210.0}


def test_bootstrap_statistics_and_seed(spark):
    values = [1.0, 2.0, 3.0, 5.0, 8.0, 13.0, 21.0, None]
    p = pool(spark, values)
    totals = ops.bootstrap_totals(p, "plant_id", "profit_per_kw", n_draws=10000, seed=3)
    t = [r["total"] for r in totals.collect()]
    vals = [v or 0.0 for v in values]
    mu, sigma = statistics.fmean(vals), statistics.pstdev(vals)
    assert len(t) == 10000
    assert min(t) >= 21 * min(vals) and max(t) <= 21 * max(vals)
    assert abs(statistics.fmean(t) - 21 * mu) <= 4 * 21 ** 0.5 * sigma / 100
    assert abs(statistics.pstdev(t) - 21 ** 0.5 * sigma) <= 0.05 * 21 ** 0.5 * sigma
    again = ops.bootstrap_totals(p.repartition(3), "plant_id", "profit_per_kw", n_draws=10000, seed=3)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in totals.collect())
    joined = ops.bootstrap_totals(p, "plant_id", "profit_per_kw", n_draws=10000, seed=3, method="join")
    assert [(r[0], r[1], round(r[2], 9)) for r in sorted(map(tuple, joined.collect()))] == [
        (r[0], r[1], round(r[2], 9)) for r in sorted(map(tuple, totals.collect()))]


def totals(spark, values):
    return spark.createDataFrame([(1, v) for v in values], "plant_id long, total double")


def test_histogram_example(spark):
    got = sorted((r["bin_start"], r["count"]) for r in ops.histogram(totals(spark, [105.0, 130.0, 131.0]),
                                                                      "plant_id").collect())
    assert got == [(100.0, 1), (110.0, 0), (120.0, 0), (130.0, 2), (140.0, 0)]


def test_box_stats_example(spark):
    r = ops.box_stats(totals(spark, [1.0, 2.0, 3.0, 4.0, 8.0, 100.0]), "plant_id").first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (
        2.25, 3.5, 7.0, 1.0, 8.0, 1)


def test_ecdf_example(spark):
    got = sorted((r["position"], r["ecdf"]) for r in ops.ecdf(totals(spark, [5.0, 5.0, 7.0]), "plant_id").collect())
    assert got == [(1, 1 / 3), (2, 2 / 3), (3, 1.0)]


def test_risk_summary_percentiles_are_totals(spark):
    values = [float(v) for v in range(1, 101)]
    r = ops.risk_summary(totals(spark, values), "plant_id").first()
    assert r["n_draws"] == 100 and r["mean_total"] == 50.5
    for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
        assert v in values and abs(values.index(v) + 1 - q * 100) <= 1


def test_discounted_bootstrap_stays_within_pool_bounds(spark, small_dir):
    from ventasol.plans import profit, risk as risk_plans

    totals = risk_plans.bootstrap_discounted_income(spark, small_dir)
    flows = ops.lifetime_cash_flows(profit.profits_frame(spark, small_dir))
    bounds = {r["plant_id"]: (r["lo"], r["hi"]) for r in flows.groupBy("plant_id").agg(
        F.min(F.coalesce("discounted_profit", F.lit(0.0))).alias("lo"),
        F.max(F.coalesce("discounted_profit", F.lit(0.0))).alias("hi")).collect()}
    agg = totals.groupBy("plant_id").agg(F.min("total").alias("lo"), F.max("total").alias("hi"),
                                         F.count(F.lit(1)).alias("n")).collect()
    assert {r["plant_id"] for r in agg} == set(bounds)
    for r in agg:
        lo, hi = bounds[r["plant_id"]]
        assert r["n"] == 10000
        assert 21 * lo - 1e-9 <= r["lo"] and r["hi"] <= 21 * hi + 1e-9


def test_scarcity_hours_islands(spark):
    from ventasol.operators.prices import scarcity_hours

    # hour 2 appears twice (one price above, one below the threshold); hours 2-3 and 6 are scarce
    rows = [("WS1", 1, 2033, h, p) for h, p in [(1, 50.0), (2, 1500.0), (2, 10.0), (3, 1000.0), (4, None),
                                                (6, 3000.0)]]
    prices = spark.createDataFrame(rows, "scenario string, region_id long, year int, hour int, final_price double")
    r = scarcity_hours(prices).first()
    assert (r["n_hours"], r["n_scarcity_hours"], r["share"], r["longest_run"]) == (5, 3, 0.6, 2)
