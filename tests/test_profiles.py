import bisect
import random

import pytest

from ventasol.operators import profiles as ops
from ventasol.sources.tables import SCHEMAS

LINKS = SCHEMAS["zone_links"]


def zone_series(spark, rows):
    return spark.createDataFrame(
        rows, "zone string, technology string, scenario string, hour int, unavailability double")


def links(spark, rows):
    return spark.createDataFrame(rows, LINKS)


def weighted_link(zones, region="R", tech="LFSolarPV"):
    return (region, tech, 1, None, None, [z for z, _ in zones], [(z, 1.0, w) for z, w in zones])


def test_weighted_region_sum(spark):
    series = zone_series(spark, [("A", "LFSolarPV", "WS1", 1, 0.5), ("B", "LFSolarPV", "WS1", 1, 0.25),
                                 ("C", "LFSolarPV", "WS1", 1, 0.75)])
    zl = links(spark, [weighted_link([("A", 0.2), ("B", 0.3), ("C", 0.5)])])
    assert ops.region_profiles(series, zl).collect()[0]["unavailability"] == 0.55


def test_weighted_region_skips_absent_zone(spark):
    series = zone_series(spark, [("A", "LFSolarPV", "WS1", 1, 0.5), ("C", "LFSolarPV", "WS1", 1, 0.75)])
    zl = links(spark, [weighted_link([("A", 0.2), ("B", 0.3), ("C", 0.5)])])
    assert ops.region_profiles(series, zl).collect()[0]["unavailability"] == 0.475


def test_weighted_region_null_cell_gives_null(spark):
    series = zone_series(spark, [("A", "LFSolarPV", "WS1", 1, 0.5), ("B", "LFSolarPV", "WS1", 1, None),
                                 ("C", "LFSolarPV", "WS1", 1, 0.75)])
    zl = links(spark, [weighted_link([("A", 0.2), ("B", 0.0), ("C", 0.5)])])
    assert ops.region_profiles(series, zl).collect()[0]["unavailability"] is None


def test_first_present_zone_sets_rows_and_missing_cell_gives_null(spark):
    # zone B lacks hour 2; zone C has an extra hour 3 that the first zone does not have
    series = zone_series(spark, [("A", "LFSolarPV", "WS1", 1, 0.5), ("A", "LFSolarPV", "WS1", 2, 0.5),
                                 ("B", "LFSolarPV", "WS1", 1, 0.5), ("B", "LFSolarPV", "WS1", 3, 0.5)])
    zl = links(spark, [weighted_link([("A", 0.5), ("B", 0.5)])])
    got = {r["hour"]: r["unavailability"] for r in ops.region_profiles(series, zl).collect()}
    assert got == {1: 0.5, 2: None}


def test_single_zone_and_unusable_rows(spark):
    series = zone_series(spark, [("A", "Wind_Onshore", "WS1", 1, 0.4), ("B", "Wind_Onshore", "WS1", 1, 0.6)])
    zl = links(spark, [("One", "Wind_Onshore", None, 1, 2, ["A"], None),
                       ("Two", "Wind_Onshore", None, 3, 4, ["A", "B"], None),
                       ("Fed", "Wind_Onshore", None, 5, 6, ["A"], None)])
    got = sorted((r["region"], r["unavailability"]) for r in ops.region_profiles(series, zl).collect())
    assert got == [("Fed", 0.4), ("One", 0.4)]


CURVE = [(1, "1", "1"), (2, "0.9", "1"), (3, "0.625", "0.75"), (4, "0.7", "0.875"), (5, "0.125", "0.25"),
         (6, "0", "0")]


def curve_df(spark, rows, tech="wind_on"):
    return spark.createDataFrame([(tech, n, b, a) for n, b, a in rows], SCHEMAS["curve_points"])


def test_monotone_curve(spark):
    knots = sorted((r["a"], r["b"]) for r in ops.monotone_curves(curve_df(spark, CURVE)).collect())
    assert knots == [(0.0, 0.0), (0.25, 0.125), (0.75, 0.625), (1.0, 1.0)]


def test_monotone_curve_drops_non_numbers_and_rising_input(spark):
    rows = [(1, None, "0.9"), (2, "0.5", "n.v."), (3, "0,4", "0,5"), (4, "0.3", "0.6")]
    knots = [(r["a"], r["b"]) for r in ops.monotone_curves(curve_df(spark, rows)).collect()]
    assert knots == [(0.5, 0.4)]


def test_nearest_knot_examples(spark):
    knots = ops.monotone_curves(curve_df(spark, CURVE))
    region = spark.createDataFrame(
        [("R", "Wind_Onshore", "WS1", i, v) for i, v in enumerate([-0.1, 0.25, 0.5, 0.5001, 1.3, None])],
        "region string, technology string, scenario string, hour int, unavailability double")
    got = {r["hour"]: r["unavailability_b"] for r in ops.shape_b_profiles(region, knots).collect()}
    assert got == {0: 0.0, 1: 0.125, 2: 0.125, 3: 0.625, 4: 1.0, 5: None}


def brute_nearest(knots, v):
    a = [k[0] for k in knots]
    i = bisect.bisect_left(a, v)
    if i == 0:
        return knots[0][1]
    if i == len(a):
        return knots[-1][1]
    lo, hi = knots[i - 1], knots[i]
    if a[i] == v:
        return hi[1]
    return hi[1] if hi[0] - v < v - lo[0] else lo[1]


def test_nearest_knot_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = sorted({round(rnd.uniform(0, 1), 3) for _ in range(60)}, reverse=True)
    rows = [(i + 1, str(round(a * 0.9, 4)), str(a)) for i, a in enumerate(pts)]
    knots_df = ops.monotone_curves(curve_df(spark, rows))
    knots = sorted((r["a"], r["b"]) for r in knots_df.collect())
    values = sorted({round(rnd.uniform(-0.2, 1.2), 4) for _ in range(400)} | {k[0] for k in knots})
    region = spark.createDataFrame([("R", "Wind_Onshore", "WS1", i, v) for i, v in enumerate(values)],
                                   "region string, technology string, scenario string, hour int, unavailability double")
    got = {r["unavailability_a"]: r["unavailability_b"] for r in ops.shape_b_profiles(region, knots_df).collect()}
    assert got == {v: brute_nearest(knots, v) for v in values}


def test_file_manifest_rules(spark):
    names = ["QA00_CapacityFactors_LFSolarPV_2033.csv", "QB00_CapacityFactors_Solar PV farm_2033.CSV",
             "QC00_CapacityFactors_Wind_Onshore_2033 - Kopie.csv", "QD00_CapacityFactors_Geothermal_2033.csv",
             "qa00_CapacityFactors_LFSolarPV_2033.csv", "ES00_CapacityFactors_CSP_noStorage_0h_dispatched_2035.csv",
             "QA00_CapacityFactors_LFSolarPV_2033.txt", None]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = sorted(tuple(r) for r in ops.file_manifest(df).collect())
    assert got == [("ES00_CapacityFactors_CSP_noStorage_0h_dispatched_2035.csv", "ES00", "CSP_noStorage_0h_dispatched",
                    "csp", 2035),
                   ("QA00_CapacityFactors_LFSolarPV_2033.csv", "QA00", "LFSolarPV", "pv", 2033),
                   ("QB00_CapacityFactors_Solar PV farm_2033.CSV", "QB00", "Solar PV farm", "pv", 2033)]


def test_plant_mapping_requires_columns(spark):
    df = spark.createDataFrame([("R", "LFSolarPV", 1, "", 1)], " Region string, TECHNOLOGY string, kwid long, "
                                                              "shapetype string, regid long")
    assert ops.plant_mapping_clean(df).columns == ["region", "technology", "kwid", "shape", "regid", "tech_abb"]
    with pytest.raises(ValueError):
        ops.plant_mapping_clean(df.drop("regid"))


def test_scenario_choice():
    assert ops.scenario_choice(range(1982, 1985)) == ["1982", "1983", "1984"]
    assert ops.scenario_choice((1982, 1984)) == ["1982", "1983"]
    assert ops.scenario_choice(3) == ["WS1", "WS2", "WS3"]
    assert ops.scenario_choice(["WS7"]) == ["WS7"]
    for empty in (range(1990, 1990), [], 0):
        with pytest.raises(ValueError):
            ops.scenario_choice(empty)


def test_plant_profiles_shape_resolution(spark):
    region = spark.createDataFrame([("R", "Wind_Onshore", "WS1", 1, 0.4), ("R", "LFSolarPV", "WS1", 1, 0.7)],
                                   "region string, technology string, scenario string, hour int, unavailability double")
    shape_b = spark.createDataFrame([("R", "Wind_Onshore", "WS1", 1, 0.4, 0.3)],
                                    "region string, technology string, scenario string, hour int, "
                                    "unavailability_a double, unavailability_b double")
    mapping = spark.createDataFrame(
        [("R", "Wind_Onshore", 1, "a", 1, "wind_on"), ("R", "Wind_Onshore", 2, "b", 1, "wind_on"),
         ("R", "Wind_Onshore", 3, None, 1, "wind_on"), ("R", "LFSolarPV", 4, None, 1, "pv"),
         ("R", "LFSolarPV", 4, None, 1, "pv"), ("R", "Wind_Onshore", 5, "c", 1, "wind_on"),
         ("r ", "Wind_Onshore", 6, "a", 1, "wind_on")],
        "region string, technology string, kwid long, shape string, regid int, tech_abb string")
    got = sorted((r["kwid"], r["unavailability"]) for r in ops.plant_profiles(mapping, region, shape_b).collect())
    assert got == [(1, 0.4), (2, 0.3), (3, 0.3), (4, 0.7), (4, 0.7)]
    report = ops.mapping_without_series(mapping, region, shape_b).collect()
    assert sorted((r["kwid"], r["expected_series"]) for r in report) == [
        (5, "wind_on_2033_R_shape_c"), (6, "wind_on_2033_r _shape_a")]
