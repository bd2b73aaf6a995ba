"""Behaviour of the jobs that keep state: reruns, restarts, merges and exports."""

import csv
import datetime
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ventasol.operators import results as result_ops
from ventasol.plans import prices, preparation, profit, results
from ventasol.sources.tables import SCHEMAS, Tables
from ventasol.streaming import monitors


def _null_last(row):
    return tuple((v is None, str(v)) for v in row)


def region_row(member, written, hour, price, scenario="WS1", year=2033, source=None):
    source = source or f"run_b_{scenario}.zip"
    return (scenario, source, member, written, 1003, 1, 1, year, hour, price, 0.0, 0.0)


def test_upsert_latest_wins_idempotent_and_order_free(spark, tmp_path):
    t0 = datetime.datetime(2026, 3, 2, 8, 0)
    t1 = datetime.datetime(2026, 3, 5, 8, 0)
    first = [region_row("a/SQLLoader_RegResults_2033_0_1.dat", t0, h, 10.0 + h) for h in (1, 2, 3)]
    # a rerun file written later replaces hour 2 only; an equal-time duplicate with a NULL price loses
    rerun = [region_row("a/SQLLoader_RegResults_2033_0_2.dat", t1, 2, 99.0),
             region_row("a/SQLLoader_RegResults_2033_0_1.dat", t0, 3, None)]
    schema = SCHEMAS["region_results"]
    data_dir = str(tmp_path / "upsert")
    a = results.upsert_results(spark, data_dir, "region", spark.createDataFrame(first, schema))
    assert sorted((r["hour"], r["price"]) for r in a.collect()) == [(1, 11.0), (2, 12.0), (3, 13.0)]
    b = results.upsert_results(spark, data_dir, "region", spark.createDataFrame(rerun, schema))
    want = [(1, 11.0), (2, 99.0), (3, 13.0)]
    assert sorted((r["hour"], r["price"]) for r in b.collect()) == want
    again = results.upsert_results(spark, data_dir, "region", spark.createDataFrame(first + rerun, schema))
    assert sorted((r["hour"], r["price"]) for r in again.collect()) == want
    other_order = str(tmp_path / "upsert_reversed")
    results.upsert_results(spark, other_order, "region", spark.createDataFrame(rerun, schema))
    c = results.upsert_results(spark, other_order, "region", spark.createDataFrame(first, schema))
    assert sorted((r["hour"], r["price"]) for r in c.collect()) == want


def test_ingest_quarantines_and_reload_does_not_double(spark, tmp_path):
    t0 = datetime.datetime(2026, 3, 2, 8, 0)
    rows = [region_row("x/SQLLoader_RegResults_2033_0_1.dat", t0, 1, 5.0),
            region_row("x/SQLLoader_RegResults_2033_0_1.dat", t0, 1, 5.0),
            region_row("x/SQLLoader_RegResults_2034_0_1.dat", t0, 1, 5.0),  # year disagrees with the name
            region_row("x/notes.dat", t0, 1, 5.0)]
    df = spark.createDataFrame(rows, SCHEMAS["region_results"])
    data_dir = str(tmp_path / "ingest")
    first = results.ingest_results(spark, data_dir, "region", df)
    assert first.count() == 2
    second = results.ingest_results(spark, data_dir, "region", df)
    assert second.count() == 2
    accepted, quarantined = result_ops.split_accepted(df, "region")
    assert sorted(r["reason"] for r in quarantined.collect()) == ["member_name", "year_mismatch"]


def test_resume_after_stop_gives_one_uninterrupted_run(spark, small_dir, monkeypatch):
    work = tempfile.mkdtemp(prefix="resume-")
    data_dir = os.path.join(work, "data")
    shutil.copytree(small_dir, data_dir)
    calls = {"n": 0}
    original = prices.write_partitioned

    def stop_after_first(df, path, partition_by):
        original(df, path, partition_by)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped")  # a stop after the second scenario's data, before its ledger entry

    monkeypatch.setattr(prices, "write_partitioned", stop_after_first)
    with pytest.raises(RuntimeError):
        prices.resume_hourly_prices(spark, data_dir)
    monkeypatch.setattr(prices, "write_partitioned", original)
    resumed = prices.resume_hourly_prices(spark, data_dir)
    once = prices.hourly_prices_frame(spark, data_dir)
    assert sorted(map(tuple, resumed.collect()), key=_null_last) == sorted(map(tuple, once.collect()), key=_null_last)


def test_evaluate_weather_year_rerun(spark, small_dir):
    a = profit.evaluate_weather_year(spark, small_dir, "WS2").collect()
    b = profit.evaluate_weather_year(spark, small_dir, "WS2").collect()
    full = profit.profits_frame(spark, small_dir).where(F.col("scenario") == "WS2").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str) == sorted(map(tuple, full), key=str)
    assert profit.evaluate_weather_year(spark, small_dir, "WS999").count() == 0


def test_export_files_layout(spark, small_dir):
    rows = preparation.export_model_input(spark, small_dir)
    root = spark.conf.get("ventasol.workspace")
    folders = glob.glob(os.path.join(root, "runs", "*", "export_model_input", "*", "model_input", "scenario=*"))
    scenarios = {r[0] for r in rows.select("scenario").distinct().collect()}
    assert {os.path.basename(f).split("=", 1)[1] for f in folders} == scenarios
    for folder in folders:
        files = glob.glob(os.path.join(folder, "*.csv"))
        assert len(files) == 1
        with open(files[0]) as fh:
            lines = list(csv.reader(fh))
        assert lines[0] == ["VARID", "KWID", "PKTNR", "REVNV", "RID"]
        body = lines[1:]
        assert all(r[4] == "" for r in body) and all("E" not in r[3] for r in body)
        keys = [(int(r[1]), int(r[2])) for r in body]
        assert keys == sorted(keys)


def test_select_scenarios_empty_choice_fails(spark, small_dir):
    with pytest.raises(ValueError):
        preparation.select_scenarios(spark, small_dir, spec=[])


def test_stream_restart_counts_each_file_once(spark, tmp_path, small_dir):
    landing = tmp_path / "landing"
    landing.mkdir()
    rows = Tables(spark, small_dir).region_results
    members = [r[0] for r in rows.select("member").distinct().orderBy("member").collect()]
    half = len(members) // 2
    for i, m in enumerate(members[:half]):
        rows.where(F.col("member") == m).coalesce(1).write.parquet(str(landing / f"m{i:03d}"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    monitors.stream_price_monitor(spark, str(landing), sink, ckpt, files_per_batch=2)
    for i, m in enumerate(members[half:], start=half):
        rows.where(F.col("member") == m).coalesce(1).write.parquet(str(landing / f"m{i:03d}"))
    monitors.stream_price_monitor(spark, str(landing), sink, ckpt, files_per_batch=2)
    final = monitors.stream_price_monitor(spark, str(landing), sink, ckpt)
    batch = monitors.price_monitor_aggregates(rows)
    got = sorted(map(tuple, final.collect()), key=_null_last)
    want = sorted(map(tuple, batch.collect()), key=_null_last)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[5:] == w[5:]
        assert g[4] == pytest.approx(w[4], rel=1e-9)


def test_rerun_monitor_flags_redeliveries_across_restarts(spark, tmp_path):
    schema = SCHEMAS["region_results"]
    t0 = datetime.datetime(2026, 3, 2, 8, 0)
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(name, member, written, year, hours):
        rows = [region_row(member, written, h, 1.0, year=year) for h in hours]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(landing / name))

    land("f1", "a/SQLLoader_RegResults_2033_0_1.dat", t0, 2033, [1, 2, 3, 3])
    land("f2", "b/SQLLoader_RegResults_2033_0_1.dat", t0 + datetime.timedelta(hours=1), 2033, [2, 3, 4])
    land("f3", "a/SQLLoader_RegResults_2034_0_1.dat", t0, 2034, [1, 2])
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    monitors.stream_rerun_monitor(spark, str(landing), sink, ckpt, files_per_batch=2)
    land("f4", "b/SQLLoader_RegResults_2033_0_2.dat", t0 + datetime.timedelta(days=3), 2033, [1])
    monitors.stream_rerun_monitor(spark, str(landing), sink, ckpt, files_per_batch=2)
    final = monitors.stream_rerun_monitor(spark, str(landing), sink, ckpt)
    got = sorted((r["member"], r["year"], r["n_rows"], r["n_hours"], r["n_hours_redelivered"], r["is_rerun"])
                 for r in final.collect())
    assert got == [("a/SQLLoader_RegResults_2033_0_1.dat", 2033, 4, 3, 0, False),
                   ("a/SQLLoader_RegResults_2034_0_1.dat", 2034, 2, 2, 0, False),
                   ("b/SQLLoader_RegResults_2033_0_1.dat", 2033, 3, 3, 2, True),
                   ("b/SQLLoader_RegResults_2033_0_2.dat", 2033, 1, 1, 1, True)]
