"""Profit jobs: plant dispatch and final prices to profit per installed kW."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventasol.operators import prices as price_ops
from ventasol.operators import profit as ops
from ventasol.operators.joins import small_side
from ventasol.operators.results import latest_rows, member_pattern
from ventasol.operators.versions import shape_pairs
from ventasol.plans.preparation import plant_series_frame
from ventasol.session import cut_lineage, run_path
from ventasol.sinks.writers import read_back, write_concurrently, write_partitioned, write_table
from ventasol.sources.archives import list_archives
from ventasol.sources.files import read_result_files
from ventasol.sources.tables import Tables

log = logging.getLogger(__name__)

_MARGINS_CTE = """
WITH p AS (
  SELECT r.scenario, r.region_id, r.year, r.hour,
         (r.price + r.markup + r.start_cost) * l.low_cut AS final_price
  FROM region_results r JOIN low_cut l ON l.year = r.year AND l.hour = r.hour
  WHERE r.hour BETWEEN 1 AND 8760),
m AS (
  SELECT k.scenario, k.plant_id, s.region_id, k.year, k.hour, k.capacity, k.dispatch, k.var_cost,
         p.final_price, (p.final_price + k.var_cost) * k.dispatch AS margin
  FROM plant_results k
  JOIN plants s ON s.plant_id = k.plant_id AND s.selected AND s.region_id IS NOT NULL
  LEFT JOIN p ON p.scenario = k.scenario AND p.region_id = s.region_id AND p.year = k.year AND p.hour = k.hour)
"""

# The latest delivery of every region-hour and plant-hour of a run.
_LATEST_CTE = """
lr AS (SELECT * FROM region_results QUALIFY row_number() OVER (
              PARTITION BY scenario, region_id, run_id, year, hour
              ORDER BY written_at DESC, price DESC NULLS LAST, markup DESC NULLS LAST, start_cost DESC NULLS LAST) = 1),
lk AS (SELECT * FROM plant_results QUALIFY row_number() OVER (
         PARTITION BY scenario, plant_id, run_id, year, hour
         ORDER BY written_at DESC, dispatch DESC NULLS LAST, capacity DESC NULLS LAST, var_cost DESC NULLS LAST) = 1)
"""

_PROFIT_CTE = _MARGINS_CTE + """,
a AS (
  SELECT scenario, year, plant_id, avg(capacity) AS cap, sum(margin) AS margin_sum
  FROM m GROUP BY 1, 2, 3),
prof AS (
  SELECT a.scenario, a.year, a.plant_id, s.region_id, g.region_name,
         lower(trim(s.plant_name)) AS plant_name,
         CASE WHEN s.plant_name IS NULL THEN NULL
              ELSE array_to_string(list_slice(string_split(lower(trim(s.plant_name)), '_'), 1, 2), '_') END
           AS technology,
         CASE WHEN s.plant_name IS NULL THEN NULL
              WHEN contains(lower(trim(s.plant_name)), 'shape_a') THEN 'shape_a'
              WHEN contains(lower(trim(s.plant_name)), 'shape_b') THEN 'shape_b' ELSE 'pv' END AS shape,
         CASE WHEN a.cap > 0 THEN round_even(coalesce(a.margin_sum, 0) / (a.cap * 1000) * 10, 0) / 10 END
           AS profit_per_kw
  FROM a JOIN plants s ON s.plant_id = a.plant_id
  LEFT JOIN regions g ON g.region_id = s.region_id)
"""

HOURLY_MARGINS_SQL = _MARGINS_CTE + "SELECT * FROM m"

MISSING_PRICES_SQL = _MARGINS_CTE + """
SELECT scenario, plant_id, year, hour, capacity, dispatch, var_cost, region_id, final_price
FROM m WHERE final_price IS NULL
"""

PLANT_PROFITABILITY_SQL = _PROFIT_CTE + "SELECT * FROM prof"

TECHNOLOGY_PROFITABILITY_SQL = _PROFIT_CTE + """,
t AS (
  SELECT *, CASE WHEN contains(lower(technology), 'pv') OR contains(lower(technology), 'csp') THEN 'pv'
                 WHEN contains(lower(technology), 'wind_on') THEN 'wind_on'
                 WHEN contains(lower(technology), 'wind_off') THEN 'wind_off'
                 ELSE lower(technology) END AS tech
  FROM prof)
SELECT scenario, year, region_name, tech,
       CASE WHEN tech IN ('wind_on', 'wind_off') THEN CASE WHEN year <= 2032 THEN 'a' ELSE 'b' END END AS shape,
       region_name || '_' || tech AS group_key,
       CAST(round_even(avg(CAST(profit_per_kw AS DECIMAL(24, 1))), 1) AS DOUBLE) AS profit_per_kw
FROM t WHERE region_name IS NOT NULL AND tech IS NOT NULL
GROUP BY scenario, year, region_name, tech
"""

PROFIT_SPREAD_ACROSS_SCENARIOS_SQL = _PROFIT_CTE + """
SELECT plant_id, year, count(profit_per_kw) AS n_scenarios, min(profit_per_kw) AS min_profit,
       max(profit_per_kw) AS max_profit, avg(profit_per_kw) AS mean_profit, stddev_samp(profit_per_kw) AS sd_profit
FROM prof GROUP BY 1, 2
"""

SCENARIO_INCOME_RANKING_SQL = _PROFIT_CTE + """,
i AS (SELECT plant_id, scenario, CAST(sum(CAST(coalesce(profit_per_kw, 0) AS DECIMAL(24, 1))) AS DOUBLE) AS income,
             count(*) AS n_years
      FROM prof GROUP BY 1, 2)
SELECT plant_id, scenario, income, n_years,
       CAST(row_number() OVER (PARTITION BY plant_id ORDER BY income DESC, scenario) AS INTEGER) AS rank
FROM i
"""

_PAIRS_CTE = """
pn AS (SELECT plant_id, plant_name, lower(trim(plant_name)) AS norm FROM plants WHERE plant_name IS NOT NULL),
tw AS (SELECT norm, max(plant_id) AS plant_id_b FROM pn GROUP BY norm),
pairs AS (SELECT a.plant_id AS plant_id_a, a.plant_name AS name_a, tw.plant_id_b,
                 (SELECT plant_name FROM pn WHERE pn.plant_id = tw.plant_id_b) AS name_b
          FROM pn a JOIN tw ON tw.norm = replace(a.norm, '_shape_a', '_shape_b')
          WHERE contains(a.norm, '_shape_a'))
"""

SHAPE_PROFIT_GAP_SQL = _PROFIT_CTE + "," + _PAIRS_CTE + """,
pa AS (SELECT plant_id_a, plant_id_b, scenario, year, profit_per_kw AS profit_a
       FROM pairs JOIN prof ON prof.plant_id = pairs.plant_id_a),
pb AS (SELECT plant_id_a, plant_id_b, scenario, year, profit_per_kw AS profit_b
       FROM pairs JOIN prof ON prof.plant_id = pairs.plant_id_b)
SELECT coalesce(pa.plant_id_a, pb.plant_id_a) AS plant_id_a, coalesce(pa.plant_id_b, pb.plant_id_b) AS plant_id_b,
       coalesce(pa.scenario, pb.scenario) AS scenario, coalesce(pa.year, pb.year) AS year,
       profit_a, profit_b, profit_b - profit_a AS gap
FROM pa FULL OUTER JOIN pb ON pa.plant_id_a = pb.plant_id_a AND pa.plant_id_b = pb.plant_id_b
     AND pa.scenario = pb.scenario AND pa.year = pb.year
"""

PLANT_NAME_PARTS_SQL = """
WITH n AS (SELECT plant_id, lower(trim(plant_name)) AS name FROM plants),
t AS (SELECT plant_id, name,
             CASE WHEN name IS NULL THEN NULL
                  ELSE array_to_string(list_slice(string_split(name, '_'), 1, 2), '_') END AS technology,
             CASE WHEN name IS NULL THEN NULL WHEN contains(name, 'shape_a') THEN 'shape_a'
                  WHEN contains(name, 'shape_b') THEN 'shape_b' ELSE 'pv' END AS shape
      FROM n)
SELECT plant_id, name, technology, shape,
       CASE WHEN contains(technology, 'pv') OR contains(technology, 'csp') THEN 'pv'
            WHEN contains(technology, 'wind_on') THEN 'wind_on'
            WHEN contains(technology, 'wind_off') THEN 'wind_off' ELSE technology END AS tech_group
FROM t
"""


def _margins(t: Tables, scenario: str | None = None) -> DataFrame:
    regions, plants = t.region_results, t.plant_results
    if scenario is not None:
        regions = regions.where(F.col("scenario") == scenario)
        plants = plants.where(F.col("scenario") == scenario)
    prices = price_ops.price_rows(regions, t.low_cut)
    return ops.hourly_margins(plants, t.plants, prices)


def _profits(t: Tables, scenario: str | None = None) -> DataFrame:
    return ops.label_profits(ops.annual_profit_per_kw(_margins(t, scenario)), t.plants, t.regions)


def profits_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual profit per kW of studied plants for all scenarios, computed lazily without writing."""
    return _profits(Tables(spark, data_dir))


def hourly_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every studied plant-hour with its region's final price and contribution margin."""
    return _margins(Tables(spark, data_dir))


def missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studied plant-hours that received no final price."""
    return ops.missing_prices(_margins(Tables(spark, data_dir)))


def plant_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit job: write annual profit per kW partitioned by scenario, plus the missing-price report.

    Returns the stored profit table. Every run writes a folder of its own, so it holds the current input's rows only.
    """
    t = Tables(spark, data_dir)
    prices = price_ops.price_rows(t.region_results, t.low_cut)
    found = cut_lineage(ops.reduced_profits(t.plant_results, t.plants, prices))
    profits = ops.label_profits(found, t.plants, t.regions)
    missing = ops.missing_prices_in_gaps(t.plant_results, t.plants, prices, found)
    run = run_path(spark, "plant_profitability", data_dir)
    path, report = run + "/profits", run + "/missing_prices"
    write_concurrently(lambda: write_partitioned(profits, path, ["scenario"]),
                       lambda: write_table(missing, report))
    return read_back(spark, path, profits.schema).select(*ops.PROFIT_COLUMNS)


def technology_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean profit per kW of each region and technology group, per scenario and year."""
    return ops.technology_profit(_profits(Tables(spark, data_dir)))


def profit_spread_across_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of a plant's annual profit per kW across weather scenarios."""
    return ops.profit_spread(_profits(Tables(spark, data_dir)))


def shape_profit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual profit of shape-A wind plants beside their shape-B twins."""
    t = Tables(spark, data_dir)
    return ops.shape_profit_gap(_profits(t), shape_pairs(t.plants), t.plants)


def scenario_income_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios ranked by each plant's total profit per kW over all market years."""
    return ops.scenario_income_ranking(_profits(Tables(spark, data_dir)))


def plant_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology, shape and technology group of every plant, from its name."""
    return ops.plant_name_parts(Tables(spark, data_dir).plants)


CAPTURE_PRICE_SQL = "WITH " + _LATEST_CTE + _MARGINS_CTE.replace("WITH p AS", ", p AS").replace(
    "region_results r", "lr r").replace("plant_results k", "lk k") + """,
base AS (SELECT scenario, region_id, year, avg(final_price) AS base_price FROM p GROUP BY 1, 2, 3),
cp AS (SELECT scenario, year, plant_id, region_id,
              sum(CASE WHEN final_price IS NOT NULL AND dispatch IS NOT NULL THEN dispatch END) AS energy,
              sum(CASE WHEN final_price IS NOT NULL AND dispatch IS NOT NULL THEN final_price * dispatch END) AS revenue
       FROM m GROUP BY 1, 2, 3, 4)
SELECT cp.scenario, cp.year, cp.plant_id, cp.region_id, coalesce(energy, 0) AS energy,
       CASE WHEN energy <> 0 THEN revenue / energy END AS capture_price, base.base_price,
       CASE WHEN base.base_price <> 0 THEN (CASE WHEN energy <> 0 THEN revenue / energy END) / base.base_price END
         AS value_factor
FROM cp LEFT JOIN base ON base.scenario = cp.scenario AND base.region_id = cp.region_id AND base.year = cp.year
"""


def capture_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price a studied plant earns per MWh in each scenario and year, and its ratio to the region's base price.

    Every hour of a run counts once, with its latest delivered values.
    """
    t = Tables(spark, data_dir)
    prices = price_ops.price_rows(latest_rows(t.region_results, "region"), t.low_cut)
    margins = ops.hourly_margins(latest_rows(t.plant_results, "plant"), t.plants, prices)
    return ops.capture_prices(margins, prices)


DEFAULT_SCENARIO = "WS2"


def evaluate_weather_year(spark: SparkSession, data_dir: str, scenario: str = DEFAULT_SCENARIO) -> DataFrame:
    """One weather scenario end to end: its price table, then its profit table, as a rerunnable run.

    Every run writes both tables to a folder of its own and returns that run's rows: a rerun takes the place of earlier
    ones, and a scenario without rows gives none. Only the scenario's rows are read (the filter reaches the scan).
    """
    t = Tables(spark, data_dir)
    prices = price_ops.hourly_prices(t.region_results.where(F.col("scenario") == scenario), t.low_cut, t.regions)
    run = run_path(spark, "evaluate_weather_year", data_dir)
    price_path, profit_path = run + "/prices", run + "/profits"
    write_partitioned(prices, price_path, ["scenario"])
    stored_prices = read_back(spark, price_path, prices.schema).where(F.col("scenario") == scenario)
    price_keys = stored_prices.select("scenario", "region_id", "year", "hour", "final_price")
    plants = t.plant_results.where(F.col("scenario") == scenario)
    margins = ops.hourly_margins(plants, t.plants, price_keys)
    profits = ops.label_profits(ops.annual_profit_per_kw(margins), t.plants, t.regions)
    write_partitioned(profits, profit_path, ["scenario"])
    return (read_back(spark, profit_path, profits.schema).where(F.col("scenario") == scenario)
            .select(*ops.PROFIT_COLUMNS))


# The same with the latest delivery of every key in place of all rows, side by side with the profits of all rows.
DELIVERY_EFFECT_SQL = "WITH " + _LATEST_CTE + """,
r AS (SELECT false AS latest, * FROM region_results UNION ALL SELECT true, * FROM lr),
k AS (SELECT false AS latest, * FROM plant_results UNION ALL SELECT true, * FROM lk),
p AS (SELECT r.*, (r.price + r.markup + r.start_cost) * l.low_cut AS final_price
      FROM r JOIN low_cut l ON l.year = r.year AND l.hour = r.hour WHERE r.hour BETWEEN 1 AND 8760),
n AS (SELECT latest, scenario, year, plant_id, count(*) AS n FROM k GROUP BY ALL),
a AS (SELECT k.latest, k.scenario, k.year, k.plant_id, avg(k.capacity) AS cap,
             coalesce(sum((p.final_price + k.var_cost) * k.dispatch), 0) AS margin
      FROM k JOIN plants s ON s.plant_id = k.plant_id AND s.selected AND s.region_id IS NOT NULL
      LEFT JOIN p ON p.latest = k.latest AND p.scenario = k.scenario AND p.region_id = s.region_id
                 AND p.year = k.year AND p.hour = k.hour
      GROUP BY ALL),
f AS (SELECT a.*, n.n, CASE WHEN cap > 0 THEN round_even(margin / (cap * 1000), 1) END AS profit
      FROM a JOIN n USING (latest, scenario, year, plant_id))
SELECT x.scenario, x.year, x.plant_id, x.profit AS profit_all, y.profit AS profit_latest,
       round_even(y.profit - x.profit, 1) AS change, x.n - y.n AS n_superseded
FROM f x JOIN f y ON y.scenario = x.scenario AND y.year = x.year AND y.plant_id = x.plant_id AND y.latest
WHERE NOT x.latest
"""


def delivery_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far repeated and rerun result files distort annual profits, against the latest delivery of every hour."""
    t = Tables(spark, data_dir)
    return ops.delivery_effect(t.plant_results, t.plants, t.region_results, t.low_cut)


def profits_from_archives(spark: SparkSession, archives: str, data_dir: str, scenarios: list[str] | None = None) -> DataFrame:
    """Whole evaluation from the market model's result archives under the folder ``archives``.

    Writes the hourly price table of all delivered rows, then computes each studied plant's annual profit per installed kW
    from it. ``data_dir`` holds the tables of plants, regions and low-cut factors. Every scenario has an archive ``a`` and
    one ``b``; absent archives, unreadable ones and those without matching files are reported, and the job goes on.
    ``scenarios`` limits the run and says which ones to expect; by default it takes all that have an archive.
    """
    t = Tables(spark, data_dir)
    run = run_path(spark, "profits_from_archives", data_dir)
    chosen = F.lit(True) if scenarios is None else F.col("scenario").isin(scenarios)
    _report_archives(spark, archives, scenarios).write.parquet(run + "/archive_problems")

    prices = price_ops.hourly_prices(read_result_files(spark, archives, "region").where(chosen), t.low_cut, t.regions)
    write_partitioned(prices, run + "/prices", ["scenario", "year"])
    stored = read_back(spark, run + "/prices", prices.schema)
    profits = ops.reduced_profits(read_result_files(spark, archives, "plant").where(chosen), t.plants, stored)
    result = (profits.join(small_side(ops.studied_plants(t.plants)), "plant_id")
              .select("scenario", "year", "plant_id", "region_id", "profit_per_kw"))
    write_partitioned(result, run + "/profits", ["scenario"])
    return read_back(spark, run + "/profits", result.schema).select(*result.columns)


def _report_archives(spark: SparkSession, path: str, scenarios: list[str] | None) -> DataFrame:
    """(scenario, part, kind, problem) of every expected archive that is absent, unreadable or has no file of a kind."""
    problems = []
    for kind in ("region", "plant"):
        found = {(a.scenario, a.part): a for a in list_archives(path, member_pattern(kind))[0]}
        for scenario in sorted(scenarios or {s for s, _ in found}):
            for part in ("a", "b"):
                archive = found.get((scenario, part))
                if archive is None or not archive.members:
                    problem = "absent" if archive is None else archive.problem or "no matching files"
                    log.warning("scenario %s, archive %s, %s results: %s", scenario, part, kind, problem)
                    problems.append((scenario, part, kind, problem))
    return spark.createDataFrame(problems, "scenario string, part string, kind string, problem string")


def weather_income_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the weather drives each plant's income, across all weather scenarios."""
    return ops.weather_income_link(plant_series_frame(spark, data_dir), profits_frame(spark, data_dir))


DEFAULT_CHOICE = [f"WS{i}" for i in range(1, 37)]


def chosen_scenario_profits(spark: SparkSession, data_dir: str, scenarios: list[str] | None = None) -> DataFrame:
    """Stored profits of the chosen weather scenarios (WS1 to WS36 by default), and a row for each that has none.

    Profits are stored with one partition per scenario; only the chosen ones are read.
    """
    wanted = sorted(set(DEFAULT_CHOICE if scenarios is None else scenarios))
    table = plant_profitability(spark, data_dir).where(F.col("scenario").isin(wanted))
    found = {r.scenario for r in table.select("scenario").distinct().collect()}
    absent = [(label,) for label in wanted if label not in found]
    for (label,) in absent:
        log.warning("scenario %s has no stored profits", label)
    rows = table.select("scenario", "year", "plant_id", "region_name", "technology", "profit_per_kw", F.lit(True).alias("found"))
    return rows.unionByName(spark.createDataFrame(absent, "scenario string").withColumn("found", F.lit(False)), allowMissingColumns=True)
