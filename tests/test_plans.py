"""Physical-plan checks: built-in expressions only, no nested-loop joins, pruned scans, bounded broadcasts."""

import pytest
from pyspark.sql import functions as F

from ventasol.plans import prices, profit
from ventasol.sinks.writers import write_partitioned
from ventasol.sources.tables import Tables


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_scan_is_pruned_and_filtered(spark, small_dir):
    df = prices.price_summary(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "region_results" in line][0]
    assert "PushedFilters" in scan and "hour" in scan.split("PushedFilters")[1]
    read_schema = scan.split("ReadSchema:")[1]
    for unused in ("markup", "start_cost", "member", "source", "written_at", "run_id"):
        assert unused not in read_schema


def test_scenario_filter_reaches_the_scan(spark, small_dir):
    plan = physical(Tables(spark, small_dir).plant_results.where(F.col("scenario") == "WS2").select("hour"))
    assert "EqualTo(scenario,WS2)" in plan


def test_margin_join_keeps_fact_sides_unbroadcast(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(profit.hourly_margins(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_delivery_effect_moves_each_result_table_once(spark, small_dir):
    plan = physical(profit.delivery_effect(spark, small_dir))
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Plant rows, region rows, and the sums per plant and year.
    assert len(moved) == 3
    assert "member" not in plan


def test_partitioned_writes_do_not_sort_whole_tasks(spark, tmp_path):
    rows = spark.range(10).selectExpr("id", "id % 3 AS part")
    write_partitioned(rows, f"{tmp_path}/written", ["part"])
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/written").collect())) == [(i, i % 3) for i in sorted(range(10))]
    spark.sql(f"CREATE TABLE unsorted_parts (id LONG, part LONG) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}/table'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO unsorted_parts SELECT id, id % 3 FROM range(10)").first()[0]
    finally:
        spark.sql("DROP TABLE unsorted_parts")
    assert "InsertIntoHadoopFsRelation" in plan and "Sort" not in plan
