"""Jobs return the rows of their current input, and accept the input's odd spellings. Small tables made for the tests."""

import datetime

import pytest

from ventasol.functions.columns import LOOSE_DECIMAL_PATTERN, decimal_number, scenario_label
from ventasol.plans import preparation, prices, profit, results
from ventasol.sources.tables import SCHEMAS

WRITTEN = datetime.datetime(2030, 1, 1)


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def save_results(spark, folder, years):
    """Two hours for each (scenario, year): price 50, markup 5, start cost 1; dispatch 10 at cost -3 with 5 MW."""
    member = "out/SQLLoader_{}_{}_0_1.dat"
    save(spark, folder, "region_results", [
        (s, "a.zip", member.format("RegResults", y), WRITTEN, 1, 7, 1, y, h, 50.0, 5.0, 1.0) for s, y in years for h in (1, 2)])
    save(spark, folder, "plant_results", [
        (s, "a.zip", member.format("KWResults", y), WRITTEN, 1, 3, 1, y, h, -3.0, 5.0, 10.0) for s, y in years for h in (1, 2)])


@pytest.fixture
def folder(spark, tmp_path):
    save(spark, tmp_path, "regions", [(7, "North")])
    save(spark, tmp_path, "plants", [(3, "wind_on_2033_QA_shape_a", 7, True)])
    save(spark, tmp_path, "low_cut", [(1, 0, y, h, 0.5) for y in (2031, 2032) for h in (1, 2)])
    return str(tmp_path)


def test_removed_scenarios_and_years_do_not_return(spark, folder):
    jobs = {prices.hourly_prices: 2, prices.resume_hourly_prices: 2, profit.plant_profitability: 1, results.ingest_region_results: 2,
            results.ingest_plant_results: 2}
    save_results(spark, folder, [("WS1", 2031), ("WS1", 2032), ("WS2", 2031)])
    for job, n in jobs.items():
        assert job(spark, folder).count() == 3 * n, job.__name__
    assert profit.evaluate_weather_year(spark, folder, "WS2").count() == 1
    save_results(spark, folder, [("WS1", 2031)])
    for job, n in jobs.items():
        found = job(spark, folder)
        assert {(r.scenario, r.year) for r in found.collect()} == {("WS1", 2031)} and found.count() == n, job.__name__
    assert profit.evaluate_weather_year(spark, folder, "WS2").count() == 0
    assert {r.final_price for r in prices.hourly_prices(spark, folder).collect()} == {28.0}


def test_changed_added_and_removed_rows(spark, folder):
    """Each job over the same path returns what the tables hold now, and again so when nothing has changed."""
    state = lambda price, hours: save(spark, folder, "region_results", [
        ("WS1", "a.zip", "out/SQLLoader_RegResults_2031_0_1.dat", WRITTEN, 1, 7, 1, 2031, h, price, 0.0, 0.0) for h in hours])
    jobs = (prices.resume_hourly_prices, results.ingest_region_results, results.upsert_region_results)
    for price, hours in ((50.0, [1, 2]), (80.0, [1, 2]), (40.0, [1]), (40.0, [1])):
        state(price, hours)
        for job in jobs:
            assert sorted((r.hour, r.price) for r in job(spark, folder).collect()) == [(h, price) for h in hours], job.__name__


def test_mapping_header_is_checked_as_stored(spark, tmp_path):
    columns = [" Region", "TECHNOLOGY", "kwid", "ShapeType", "regid"]
    row = [("North", "Wind_Onshore", 3, "\tSHAPE_B\n", 7)]
    spark.createDataFrame(row, columns).write.parquet(f"{tmp_path}/a/plant_map.parquet")
    found = preparation.plant_mapping_clean(spark, f"{tmp_path}/a").first()
    assert (found.region, found["shape"], found.regid) == ("North", "b", 7)
    spark.createDataFrame(row, columns).drop("regid").write.parquet(f"{tmp_path}/b/plant_map.parquet")
    with pytest.raises(ValueError, match="regid"):
        preparation.plant_mapping_clean(spark, f"{tmp_path}/b")


def test_numbers_and_white_space(spark):
    row = spark.createDataFrame([(".5", "5.", "-.25", ".", "\t1982.0\r\n")], "a string, b string, c string, d string, e string").select(
        *(decimal_number(c, pattern=LOOSE_DECIMAL_PATTERN) for c in "abcd"), decimal_number("a"), scenario_label("e")).first()
    assert tuple(row) == (0.5, 5.0, -0.25, None, None, "1982")
