"""Worked cases of the studies on deliveries, weather scenarios and income. All rows are made up for the tests."""

import datetime
import itertools
import os
import random

import numpy as np
import pytest

from ventasol.operators import profit, risk
from ventasol.operators.profiles import plant_labels
from ventasol.plans import profit as profit_jobs
from ventasol.plans.preparation import plant_labels as plant_labels_job
from ventasol.plans.risk import cumulative_income
from ventasol.session import dataset_tag
from ventasol.sources.tables import SCHEMAS

DAYS = [datetime.datetime(2026, 3, d) for d in (1, 2)]


def tables(spark, folder, **rows):
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def delivered_twice(spark, tmp_path_factory):
    """Two hours of one plant; WS1 was delivered twice with equal values, WS2 once. Each margin is (50 - 10) * 100."""
    region = lambda s, day: [(s, f"run_a_{s}.zip", f"R{day.day}", day, 1003, 1, 1, 2031, h, 50.0, 0.0, 0.0) for h in (1, 2)]
    plant = lambda s, day: [(s, f"run_a_{s}.zip", f"K{day.day}", day, 1003, 11, 1, 2031, h, -10.0, 1.0, 100.0) for h in (1, 2)]
    files = [("WS1", DAYS[0]), ("WS1", DAYS[1]), ("WS2", DAYS[0])]
    return tables(spark, tmp_path_factory.mktemp("tables"),
                  region_results=[r for f in files for r in region(*f)], plant_results=[r for f in files for r in plant(*f)] * 3,
                  plants=[(11, "pv_2033_qa", 1, True), (12, "pv_2033_qb", None, True)], regions=[(1, "A")],
                  low_cut=[(1, 0, 2031, h, 1.0) for h in (1, 2)])


def test_delivery_effect(spark, delivered_twice):
    # Plant rows are stored three times over: they count three times in profit_all and once in profit_latest.
    got = {r.scenario: tuple(r)[1:] for r in profit_jobs.delivery_effect(spark, delivered_twice).collect()}
    assert got == {"WS1": (2031, 11, 96.0, 8.0, -88.0, 10), "WS2": (2031, 11, 24.0, 8.0, -16.0, 4)}


def test_reduced_profits_equal_joined_ones(spark):
    pick = random.Random(7)
    some = lambda *values: pick.choice([*values, None])
    plants = spark.createDataFrame([(k, "n", k % 3, k != 4) for k in range(6)], SCHEMAS["plants"])
    rows = [("WS1", pick.randrange(6), 2031, pick.randrange(9), some(1.0, 2.0), some(5.0, 8.5), some(-1.5, -3.0)) for _ in range(400)]
    rows = spark.createDataFrame(rows + rows[:1] * 100, "scenario string, plant_id long, year int, hour int, capacity double, dispatch double, var_cost double")
    prices = spark.createDataFrame([("WS1", pick.randrange(3), 2031, pick.randrange(7), some(10.0, 99.5)) for _ in range(40)],
                                   "scenario string, region_id long, year int, hour int, final_price double")
    want = profit.annual_profit_per_kw(profit.hourly_margins(rows, plants, prices))
    got = profit.reduced_profits(rows, plants, prices)
    assert sorted(map(tuple, got.drop("n_rows", "has_gaps").collect())) == sorted(map(tuple, want.collect()))
    counts = {r.plant_id: r["count"] for r in rows.groupBy("plant_id").count().collect()}
    assert all(r.n_rows == counts[r.plant_id] for r in got.collect())


def test_missing_price_report_of_the_profit_job(spark, small_dir):
    profit_jobs.plant_profitability(spark, small_dir)
    runs = f"{spark.conf.get('ventasol.workspace')}/runs/{dataset_tag(small_dir)}/plant_profitability"
    report = spark.read.parquet(f"{runs}/{max(os.listdir(runs))}/missing_prices")
    want = profit_jobs.missing_prices(spark, small_dir)
    assert want.count() > 0 and want.exceptAll(report.select(want.columns)).isEmpty() and report.count() == want.count()


def test_income_follows_yield(spark):
    series = [(1, s, h, 1 - y) for s, y in (("WS1 ", 0.2), ("WS2", 0.3), ("WS3", 0.4), ("WS4", 0.9)) for h in (1, 2)] + [(1, "WS1", 3, None)]
    series = spark.createDataFrame(series, "kwid long, scenario string, hour int, unavailability double")
    profits = [("WS1", 2031, 1, 50.0), (" WS2", 2031, 1, 60.0), ("WS3", 2031, 1, 100.0), ("WS4", 2031, 1, None), ("WS9", 2031, 1, 5.0),
               ("WS1", 2032, 1, 7.0), ("WS1", 2033, 1, 7.0), ("WS2", 2033, 1, 7.0), ("WS1", 2031, 2, 1.0)]
    profits = spark.createDataFrame(profits, "scenario string, year int, plant_id long, profit_per_kw double")
    got = {r.year: [x if x is None else round(x, 4) for x in tuple(r)[2:]] for r in profit.weather_income_link(series, profits).collect()}
    assert got == {2031: [3, 0.3, 70.0, 250.0, 0.9449], 2032: [1, 0.2, 7.0, None, None], 2033: [2, 0.25, 7.0, 0.0, None]}


def test_cumulative_income_within_exact_distribution(spark, delivered_twice):
    pool = spark.createDataFrame([("WS1", 2031, 1, 0.0), ("WS2", 2031, 1, 10.0), ("WS3", 2031, 1, None), ("WS1", 2031, 2, 3.0)],
                                 "scenario string, year int, plant_id long, profit_per_kw double")
    got = {(r.plant_id, r.year): r for r in risk.cumulative_income(pool, 2030, life_time=3, rate=0.08).collect()}
    assert len(got) == 8
    for t in range(4):
        values = np.array([sum(v / 1.08 ** j for j, v in enumerate(draw)) for draw in itertools.product([0.0, 10.0, 0.0], repeat=t + 1)])
        row = got[1, 2030 + t]
        assert abs(row.mean_income - values.mean()) < 5 * values.std() / 100
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values <= v + 1e-9).mean() >= q - 0.025 and (values < v - 1e-9).mean() <= q + 0.025
        assert got[2, 2030 + t].p05 == pytest.approx(sum(3 / 1.08 ** j for j in range(t + 1)))
    again = {(r.plant_id, r.year): r for r in risk.cumulative_income(pool.repartition(3), 2030, life_time=3, rate=0.08).collect()}
    assert {k: r.p50 for k, r in again.items()} == {k: r.p50 for k, r in got.items()}
    with pytest.raises(ValueError, match="99"):
        cumulative_income(spark, delivered_twice, plants=[11, 99])
    assert cumulative_income(spark, delivered_twice, plants=[11], scenarios=["WS2", "WS8"], life_time=0).first().p50 == 24.0


def test_chosen_scenarios(spark, delivered_twice):
    got = profit_jobs.chosen_scenario_profits(spark, delivered_twice, ["WS2", "WS9", "WS2"])
    assert sorted(map(tuple, got.collect())) == [("WS2", 2031, 11, "A", "pv_2033", 24.0, True), ("WS9", None, None, None, None, None, False)]


def test_last_mapping_row_names_a_plant(spark, tmp_path):
    rows = [(f"R{i}", "Wind_Onshore", i % 40, "shape_a" if i % 3 else " SHAPE_B ", 1, "wind_on") for i in range(100)]
    spark.createDataFrame(rows, SCHEMAS["plant_map"]).coalesce(1).write.parquet(f"{tmp_path}/plant_map.parquet")
    got = {r.plant_id: (r.label, r.n_rows, r.repeated) for r in plant_labels_job(spark, str(tmp_path)).collect()}
    want = {k: [r for r in rows if r[2] == k] for k in range(40)}
    name = lambda r: f"{r[0].lower()}_2033_{r[0].lower()}" + ("_shape_a" if r[3] == "shape_a" else "")
    assert got == {k: (name(x[-1]), len(x), len(x) > 1) for k, x in want.items()}
    odd = spark.createDataFrame([(1, " QA ", None, 2), (1, "QB", "a", 1)], "kwid long, region string, shapetype string, place int")
    assert [tuple(r) for r in plant_labels(odd).collect()] == [(1, "qa_2033_qa", 2, True)]
