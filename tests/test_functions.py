import datetime

import pytest

from ventasol import functions as vf


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_unavailability_rounds_half_even_without_clamping(spark):
    # cell texts as found in capacity-factor files, including a non-number and an out-of-range value
    df = one_col(spark, ["0.25", "0.12344", "x", "1.2", " 0.5 ", None, "", "n/a", "1e-2"])
    got = [r[0] for r in df.select(vf.round_half_even(1 - vf.decimal_number("v"), 4)).collect()]
    assert got == [0.75, 0.8766, None, -0.2, 0.5, None, None, None, 0.99]


def test_round_half_even_matches_numpy():
    import numpy as np
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    values = [0.00005, 0.00015, 0.00025, 0.12345, 0.87655, -0.00035, 2.5e-5, 0.3]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(vf.round_half_even("v", 4)).collect()]
    assert got == [float(np.round(v, 4)) for v in values]


def test_decimal_comma(spark):
    df = one_col(spark, ["0,9996", "1,0000", "n.v.", None])
    got = [r[0] for r in df.select(vf.decimal_number("v", decimal_comma=True)).collect()]
    assert got == [0.9996, 1.0, None, None]


def test_tech_code_and_scenario_label(spark):
    df = one_col(spark, ["LFSolarPV", "Solar PV farm", "CSP_noStorage_0h_dispatched", "Wind_Offshore", "Geothermal"])
    assert [r[0] for r in df.select(vf.tech_code("v")).collect()] == ["pv", "pv", "csp", "wind_off", "Geothermal"]
    df = one_col(spark, [" WS3 ", "1982.0", "1982", "WS10"])
    assert [r[0] for r in df.select(vf.scenario_label("v")).collect()] == ["WS3", "1982", "1982", "WS10"]


def test_shape_label(spark):
    df = one_col(spark, ["shape_a", " SHAPE_B ", "", "nan", "NaN", None, "Shape_A", "x"])
    assert [r[0] for r in df.select(vf.shape_label("v")).collect()] == ["a", "b", None, None, None, None, "a", "x"]


def test_hour_timestamp_leap_year(spark):
    df = spark.createDataFrame([(2023, 1), (2024, 8760), (2032, 8784)], "year int, hour int")
    got = [tuple(r) for r in df.select(vf.hour_timestamp("year", "hour"), vf.hour_date("year", "hour")).collect()]
    assert got[0] == (datetime.datetime(2023, 1, 1, 0, 0), datetime.date(2023, 1, 1))
    assert got[1] == (datetime.datetime(2024, 12, 30, 23, 0), datetime.date(2024, 12, 30))
    assert got[2] == (datetime.datetime(2032, 12, 31, 23, 0), datetime.date(2032, 12, 31))


def test_plant_name_parts(spark):
    df = one_col(spark, [" pv_2033_XX00 ", "WIND_ON_2033_XX00_SHAPE_B", "csp", None])
    name = vf.normalized_name("v")
    got = [tuple(r) for r in df.select(vf.plant_technology(name), vf.plant_shape(name),
                                       vf.harmonize_tech(vf.plant_technology(name))).collect()]
    assert got == [("pv_2033", "pv", "pv"), ("wind_on", "shape_b", "wind_on"), ("csp", "pv", "pv"),
                   (None, None, None)]


@pytest.mark.parametrize("label,code", [
    ("12_ES_CSP", "12_ES_CSP"), ("7_IT_CN_ShpB", "ITCN"), ("3_DE_ShpB", "DE"), ("SE01", "SE"), ("2016", "2016"),
    ("SO3", "SO"), ("IT_XS", "ITXS"), ("1_QB_OFF", "QB"), ("ES00", "ES00"), ("__ESx", "__ESx"), ("S1", "S"),
])
def test_zone_code(spark, label, code):
    assert one_col(spark, [label]).select(vf.zone_code("v")).first()[0] == code


def test_group_key_null(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b")], "x string, y string")
    assert [r[0] for r in df.select(vf.group_key("x", "y")).collect()] == ["a_b", None]


def test_no_python_udf_in_function_plans(spark):
    df = one_col(spark, ["7_IT_CN_ShpB"]).select(vf.zone_code("v"), vf.tech_code("v"), vf.shape_label("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
