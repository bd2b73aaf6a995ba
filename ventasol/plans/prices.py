"""Price jobs over the market-model region results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventasol.operators import prices as ops
from ventasol.session import cut_lineage, input_state, run_path, table_path
from ventasol.sinks.writers import read_back, write_partitioned, write_table
from ventasol.sources.tables import Tables, table_location

log = logging.getLogger(__name__)

# Final hourly prices, as a DuckDB SQL statement over the input tables.
HOURLY_PRICES_SQL = """
SELECT r.scenario, r.variant_id, r.region_id, r.run_id, r.year, r.hour,
       make_timestamp(r.year, 1, 1, 0, 0, 0) + to_hours(r.hour - 1) AS ts,
       r.price, r.markup, r.start_cost, l.low_cut,
       (r.price + r.markup + r.start_cost) * l.low_cut AS final_price,
       g.region_name
FROM region_results r
JOIN low_cut l ON l.year = r.year AND l.hour = r.hour
LEFT JOIN regions g ON g.region_id = r.region_id
WHERE r.hour BETWEEN 1 AND 8760
"""

_PRICES_CTE = """
WITH p AS (
  SELECT r.scenario, r.region_id, r.year, r.hour,
         (r.price + r.markup + r.start_cost) * l.low_cut AS final_price
  FROM region_results r JOIN low_cut l ON l.year = r.year AND l.hour = r.hour
  WHERE r.hour BETWEEN 1 AND 8760)
"""

YEARLY_PRICE_MATRIX_SQL = """
SELECT r.scenario, g.region_name, r.year,
       avg((r.price + r.markup + r.start_cost) * l.low_cut) AS mean_final_price
FROM region_results r
JOIN low_cut l ON l.year = r.year AND l.hour = r.hour
JOIN regions g ON g.region_id = r.region_id
WHERE r.hour BETWEEN 1 AND 8760
GROUP BY 1, 2, 3
"""

_RAW_ROWS = """
WITH raw AS (
  SELECT scenario, region_id, year, price,
         CAST(make_timestamp(year, 1, 1, 0, 0, 0) + to_hours(hour - 1) AS DATE) AS day
  FROM region_results
  WHERE hour BETWEEN 1 AND 8760 AND year > 1900 AND year < 2100)
"""

DAILY_PRICES_SQL = _RAW_ROWS + """
SELECT scenario, region_id, year, day, avg(price) AS mean_price, count(*) AS n_rows
FROM raw GROUP BY 1, 2, 3, 4
"""

WEEKLY_PRICES_SQL = _RAW_ROWS + """
, w AS (
  SELECT scenario, region_id, year, CAST(date_trunc('week', day) AS DATE) AS week_start,
         avg(price) AS mean_price, count(*) AS n_rows
  FROM raw GROUP BY 1, 2, 3, 4)
SELECT scenario, region_id, year, week_start,
       CAST(dense_rank() OVER (PARTITION BY scenario, region_id, year ORDER BY week_start) AS INTEGER) AS week_no,
       mean_price, n_rows
FROM w
"""

MONTHLY_PRICES_SQL = _RAW_ROWS + """
SELECT scenario, region_id, year, CAST(date_trunc('month', day) AS DATE) AS month_start,
       avg(price) AS mean_price, count(*) AS n_rows
FROM raw GROUP BY 1, 2, 3, 4
"""

PRICE_SUMMARY_SQL = """
SELECT scenario, region_id, avg(price) AS mean_price, var_samp(price) AS var_price,
       median(price) AS median_price, max(price) AS max_price, min(price) AS min_price,
       count(price) AS n_values
FROM region_results
WHERE hour BETWEEN 1 AND 8760 AND year > 1900 AND year < 2100
GROUP BY 1, 2
"""

PRICE_DURATION_CURVE_SQL = _PRICES_CTE + """
SELECT scenario, region_id, year,
       CAST(row_number() OVER (PARTITION BY scenario, region_id, year
                               ORDER BY final_price DESC NULLS LAST, hour) AS INTEGER) AS rank,
       hour, final_price
FROM p
"""

ENSEMBLE_HOURLY_PRICE_SQL = _PRICES_CTE + """
SELECT region_id, year, hour, avg(final_price) AS mean_final_price,
       count(DISTINCT CASE WHEN final_price IS NOT NULL THEN scenario END) AS n_scenarios
FROM p GROUP BY 1, 2, 3
"""

SCENARIO_PRICE_RANKING_SQL = _PRICES_CTE + """
, m AS (SELECT scenario, region_id, year, avg(final_price) AS mean_final_price FROM p GROUP BY 1, 2, 3)
SELECT region_id, year, scenario, mean_final_price,
       CAST(row_number() OVER (PARTITION BY region_id, year
                               ORDER BY mean_final_price DESC NULLS LAST, scenario) AS INTEGER) AS rank
FROM m
"""


def _prices(spark: SparkSession, data_dir: str, with_names: bool = True) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.hourly_prices(t.region_results, t.low_cut, t.regions if with_names else None)


def _price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.price_rows(t.region_results, t.low_cut)


def hourly_prices_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly prices of all scenarios, computed lazily without writing."""
    return _prices(spark, data_dir)


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price job: write final hourly prices partitioned by scenario and year, and the yearly matrix.

    Returns the stored price table. Every run writes a folder of its own, so rows that the input no longer holds never
    come back.
    """
    prices = _prices(spark, data_dir)
    run = run_path(spark, "hourly_prices", data_dir)
    path = run + "/prices"
    write_partitioned(ops.order_results(prices, ("scenario", "year")), path, ["scenario", "year"])
    stored = read_back(spark, path, prices.schema).select(*ops.PRICE_COLUMNS)
    # The years are partitions of the stored table, so the matrix needs no second pass over the input to find its columns.
    years = sorted(r.year for r in stored.select("year").distinct().collect())
    write_table(ops.pivot_years(ops.yearly_price_matrix(stored), years), run + "/yearly_price_matrix")
    return stored


def yearly_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final price per scenario, region name and year; also written with one column per year."""
    matrix = cut_lineage(ops.yearly_price_matrix(_prices(spark, data_dir)))
    write_table(ops.pivot_years(matrix), run_path(spark, "yearly_price_matrix", data_dir) + "/matrix")
    return matrix


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean raw price per scenario, region and year."""
    return ops.resample_prices(Tables(spark, data_dir).region_results, "day")


def weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-to-Sunday mean raw price per scenario, region and year, weeks numbered per year."""
    return ops.resample_prices(Tables(spark, data_dir).region_results, "week")


def monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean raw price per scenario, region and year."""
    return ops.resample_prices(Tables(spark, data_dir).region_results, "month")


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance, exact median, maximum and minimum raw price per scenario and region."""
    return ops.price_summary(Tables(spark, data_dir).region_results)


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of each region-year ranked by final price, highest first."""
    return ops.price_duration_curve(_price_rows(spark, data_dir))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th final-price percentiles per scenario and region."""
    return ops.approx_price_percentiles(_price_rows(spark, data_dir))


def ensemble_hourly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final price across all scenarios per region, year and hour."""
    return ops.ensemble_hourly_price(_price_rows(spark, data_dir))


def scenario_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios ranked by mean final price within each region and year."""
    return ops.scenario_price_ranking(_price_rows(spark, data_dir))


def resume_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restartable price job: one scenario at a time, with a ledger of finished scenarios.

    A scenario's prices are written into its own partition (replacing whatever an interrupted attempt
    left), and only then is the scenario recorded as finished. A restart skips finished scenarios and
    redoes the rest from scratch. Readers see finished scenarios only, so a half-written scenario is
    never exposed and none is lost or doubled. A changed input has a ledger of its own.
    """
    state = input_state(spark, *[table_location(data_dir, name) for name in ("region_results", "low_cut", "regions")])
    base = table_path(spark, "resume_hourly_prices", data_dir, f"{state}/")
    prices_path, ledger_path = base + "prices", base + "finished"
    t = Tables(spark, data_dir)
    scenarios = sorted(r[0] for r in t.region_results.select("scenario").distinct().collect())
    done = set(_finished(spark, ledger_path))
    for scenario in scenarios:
        if scenario in done:
            continue
        one = ops.hourly_prices(t.region_results.where(F.col("scenario") == scenario), t.low_cut, t.regions)
        write_partitioned(one, prices_path, ["scenario"])
        (spark.createDataFrame([(scenario,)], "scenario string")
         .write.mode("append").parquet(ledger_path))
        log.info("prices of scenario %s written", scenario)
    finished = _finished(spark, ledger_path)
    if not finished:
        return spark.createDataFrame([], _price_schema(spark, data_dir))
    stored = read_back(spark, prices_path, _price_schema(spark, data_dir)).where(
        F.col("scenario").isin(finished) & F.col("scenario").isin(scenarios))
    return stored.select(*ops.PRICE_COLUMNS)


def _finished(spark: SparkSession, ledger_path: str) -> list[str]:
    ledger = read_back(spark, ledger_path, T.StructType([T.StructField("scenario", T.StringType())]))
    return [r[0] for r in ledger.distinct().collect()]


def _price_schema(spark: SparkSession, data_dir: str):
    return _prices(spark, data_dir).schema


SCARCITY_THRESHOLD = 1000.0

SCARCITY_HOURS_SQL = _PRICES_CTE + f"""
, h AS (SELECT scenario, region_id, year, hour,
               max(CASE WHEN final_price >= {SCARCITY_THRESHOLD} THEN 1 ELSE 0 END) AS scarce
        FROM p GROUP BY ALL),
isl AS (SELECT scenario, region_id, year,
               hour - row_number() OVER (PARTITION BY scenario, region_id, year ORDER BY hour) AS island
        FROM h WHERE scarce = 1),
lr AS (SELECT scenario, region_id, year, max(run) AS longest_run
       FROM (SELECT scenario, region_id, year, island, count(*) AS run FROM isl GROUP BY ALL) GROUP BY ALL),
t AS (SELECT scenario, region_id, year, count(*) AS n_hours, sum(scarce) AS n_scarcity_hours FROM h GROUP BY ALL)
SELECT t.scenario, t.region_id, t.year, t.n_hours, CAST(t.n_scarcity_hours AS BIGINT) AS n_scarcity_hours,
       t.n_scarcity_hours / t.n_hours AS share, CAST(coalesce(lr.longest_run, 0) AS BIGINT) AS longest_run
FROM t LEFT JOIN lr ON lr.scenario = t.scenario AND lr.region_id = t.region_id AND lr.year = t.year
"""


def scarcity_hours(spark: SparkSession, data_dir: str, threshold: float = SCARCITY_THRESHOLD) -> DataFrame:
    """Per scenario, region and year: hours with a final price of at least ``threshold`` (1000 by
    default), their share of the hours and the longest run of consecutive such hours."""
    return ops.scarcity_hours(_price_rows(spark, data_dir), threshold)
