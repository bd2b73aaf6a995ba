"""Outputs without an SQL statement, checked against brute-force versions built from verified outputs."""

import csv
import glob
import math
import os
import re

import numpy as np

from ventasol.operators import risk as risk_ops
from ventasol.plans import preparation, profit


def test_prepare_model_input_equals_plant_series(spark, small_dir):
    rows = preparation.prepare_model_input(spark, small_dir)
    series = preparation.plant_profiles(spark, small_dir).collect()
    chosen = {f"WS{i}" for i in range(1, 37)}
    want = sorted((r["scenario"], 1003, r["kwid"], r["hour"],
                   None if r["unavailability"] is None else float(np.round(r["unavailability"], 4)))
                  for r in series if r["scenario"] in chosen)
    got = sorted((r["scenario"], r["VARID"], r["KWID"], r["PKTNR"], r["REVNV"]) for r in rows.collect())
    assert got == want
    assert all(r["RID"] is None for r in rows.collect())


def test_profile_matrix_export_maps_and_files(spark, small_dir):
    maps = preparation.profile_matrix_export(spark, small_dir).collect()
    zones = preparation.zone_unavailability(spark, small_dir).collect()
    want = {}
    for r in zones:
        want.setdefault((r["profile"], r["hour"]), {})[r["scenario"]] = r["unavailability"]
    got = {(r["profile"], r["hour"]): dict(r["values"]) for r in maps}
    assert got == want
    root = spark.conf.get("ventasol.workspace")
    folders = sorted(glob.glob(os.path.join(root, "runs", "*", "profile_matrix_export", "*", "matrices")))
    files = glob.glob(os.path.join(folders[-1], "profile=*", "*.csv"))
    profiles = {os.path.basename(os.path.dirname(f)).split("=", 1)[1] for f in files}
    assert profiles == {p for p, _ in want}
    with open(files[0]) as fh:
        header = next(csv.reader(fh))
    labels = header[1:]
    assert labels == sorted(labels, key=lambda x: [int(t) if t.isdigit() else t for t in re.split(r"([0-9]+)", x)])


def test_distribution_outputs_match_python(spark, small_dir):
    pool = profit.profits_frame(spark, small_dir).select("plant_id", "scenario", "year", "profit_per_kw")
    totals = risk_ops.bootstrap_totals(pool, "plant_id", "profit_per_kw", n_draws=500).cache()
    per = {}
    for r in totals.collect():
        per.setdefault(r["plant_id"], []).append(r["total"])
    hist = {}
    for r in risk_ops.histogram(totals, "plant_id").collect():
        hist.setdefault(r["plant_id"], {})[r["bin_start"]] = r["count"]
    box = {r["plant_id"]: r for r in risk_ops.box_stats(totals, "plant_id").collect()}
    ecdf = {}
    for r in risk_ops.ecdf(totals, "plant_id").collect():
        ecdf.setdefault(r["plant_id"], []).append((r["position"], r["total"], r["ecdf"]))
    for plant, vals in per.items():
        vals = sorted(vals)
        start = math.floor(vals[0] / 100) * 100
        k = math.ceil((vals[-1] - start) / 10) + 1
        want = {float(start + 10 * i): 0 for i in range(k)}
        for v in vals:
            want[float(start + 10 * math.floor((v - start) / 10))] += 1
        assert hist[plant] == want and sum(hist[plant].values()) == len(vals)
        q1, med, q3 = np.percentile(vals, [25, 50, 75])
        iqr = q3 - q1
        inside = [v for v in vals if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
        b = box[plant]
        assert math.isclose(b["q1"], q1, abs_tol=1e-9) and math.isclose(b["median"], med, abs_tol=1e-9)
        assert math.isclose(b["q3"], q3, abs_tol=1e-9)
        assert b["whisker_low"] == min(inside) and b["whisker_high"] == max(inside)
        assert b["n_outliers"] == len(vals) - len(inside)
        e = sorted(ecdf[plant])
        assert [t for _, t, _ in e] == vals and e[-1][2] == 1.0
        assert all(math.isclose(c, p / len(vals)) for p, _, c in e)
