"""Risk jobs: annual plant profits to resampled lifetime income distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventasol.operators import profit as profit_ops
from ventasol.operators import risk as ops
from ventasol.plans.profit import _PROFIT_CTE, profits_frame
from ventasol.session import cut_lineage, run_path
from ventasol.sinks.writers import write_concurrently, write_table

START_YEAR = 2030
RATE = 0.08

LIFETIME_CASH_FLOWS_SQL = _PROFIT_CTE + f"""
SELECT scenario, year, plant_id, region_name, technology,
       CASE WHEN technology IN ('wind_on', 'wind_off') AND year BETWEEN 2023 AND 2032 THEN 'a'
            WHEN technology IN ('wind_on', 'wind_off') AND year BETWEEN 2033 AND 2050 THEN 'b'
            ELSE shape END AS shape,
       profit_per_kw,
       CASE WHEN year > {START_YEAR} THEN profit_per_kw / pow(1 + {RATE}, year - {START_YEAR}) ELSE profit_per_kw END
         AS discounted_profit,
       technology || '_' || region_name AS tech_region
FROM prof
"""


def lifetime_cash_flows(spark: SparkSession, data_dir: str, start_year: int = START_YEAR,
                        rate: float = RATE) -> DataFrame:
    """Annual profits discounted to the start year, with year-dependent wind shapes; also written."""
    flows = ops.lifetime_cash_flows(profits_frame(spark, data_dir), start_year, rate)
    flows = cut_lineage(flows)
    write_table(flows, run_path(spark, "lifetime_cash_flows", data_dir) + "/cash_flows", partition_by=["scenario"])
    return flows


def _plant_totals(spark: SparkSession, data_dir: str, seed: int = ops.DEFAULT_SEED) -> DataFrame:
    # The pool is materialised once: the pool-size check and the draws then read the same small table.
    pool = cut_lineage(profits_frame(spark, data_dir).select("plant_id", "scenario", "year", "profit_per_kw"))
    return ops.bootstrap_totals(pool, "plant_id", "profit_per_kw", seed=seed)


def bootstrap_lifetime_income(spark: SparkSession, data_dir: str, seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """10,000 resampled 21-year lifetimes per plant, each totalled."""
    return _plant_totals(spark, data_dir, seed)


def bootstrap_tech_income(spark: SparkSession, data_dir: str, seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """10,000 resampled 21-year lifetimes per region-technology group, each totalled."""
    tech = profit_ops.technology_profit(profits_frame(spark, data_dir))
    pool = cut_lineage(tech.select("group_key", "scenario", "year", "profit_per_kw").where("group_key IS NOT NULL"))
    return ops.bootstrap_totals(pool, "group_key", "profit_per_kw", seed=seed)


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of a plant's resampled lifetime totals in 10-unit bins."""
    return ops.histogram(_plant_totals(spark, data_dir), "plant_id")


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of a plant's resampled lifetime totals."""
    return ops.box_stats(_plant_totals(spark, data_dir), "plant_id")


def income_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution of a plant's resampled lifetime totals."""
    return ops.ecdf(_plant_totals(spark, data_dir), "plant_id")


def lifetime_risk(spark: SparkSession, data_dir: str, start_year: int = START_YEAR, rate: float = RATE,
                  seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """Risk job: resample lifetimes per plant and summarise the income distribution.

    Writes the discounted cash flows, the draw totals, and histogram, box statistics and ECDF per plant;
    returns one summary row per plant. Profits are materialised once in the shared checkpoint folder and
    the totals once more, so every report reads the same draws.
    """
    profits = cut_lineage(profits_frame(spark, data_dir))
    out = run_path(spark, "lifetime_risk", data_dir)
    pool = profits.select("plant_id", "scenario", "year", "profit_per_kw")
    totals = cut_lineage(ops.bootstrap_totals(pool, "plant_id", "profit_per_kw", seed=seed))
    write_concurrently(
        lambda: write_table(ops.lifetime_cash_flows(profits, start_year, rate), out + "/cash_flows",
                            partition_by=["scenario"]),
        lambda: write_table(totals, out + "/totals"),
        lambda: write_table(ops.histogram(totals, "plant_id"), out + "/histogram"),
        lambda: write_table(ops.box_stats(totals, "plant_id"), out + "/box_stats"),
        lambda: write_table(ops.ecdf(totals, "plant_id"), out + "/ecdf"))
    return ops.risk_summary(totals, "plant_id")




def bootstrap_discounted_income(spark: SparkSession, data_dir: str, start_year: int = START_YEAR,
                                rate: float = RATE, seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """Resampled lifetimes of each plant's discounted annual profits: the present value of lifetime income.

    Same resampling as ``bootstrap_lifetime_income`` (10,000 draws of 21 picks per plant, fixed by the
    seed), over ``discounted_profit`` (profit discounted to ``start_year`` at ``rate``) instead of the
    undiscounted profit.
    """
    flows = ops.lifetime_cash_flows(profits_frame(spark, data_dir), start_year, rate)
    pool = cut_lineage(flows.select("plant_id", "scenario", "year", "discounted_profit"))
    return ops.bootstrap_totals(pool, "plant_id", "discounted_profit", seed=seed)


def cumulative_income(spark: SparkSession, data_dir: str, plants: list[int] | None = None, scenarios: list[str] | None = None,
                      start_year: int = START_YEAR, life_time: int = ops.DEFAULT_LIFE_TIME, rate: float = RATE,
                      n_draws: int = ops.DEFAULT_DRAWS, seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """Risk study for chosen plants and scenarios (all by default): discounted income up to each operating year.

    A chosen plant without profits raises ``ValueError``. Chosen scenarios without profits are reported, and the job goes on.
    """
    pool = profits_frame(spark, data_dir).select("plant_id", "scenario", "year", "profit_per_kw")
    if scenarios is not None:
        pool = pool.where(F.col("scenario").isin(scenarios))
    if plants is not None:
        pool = pool.where(F.col("plant_id").isin(plants))
    pool = cut_lineage(pool)
    if plants is not None:
        unknown = set(plants) - {r.plant_id for r in pool.select("plant_id").distinct().collect()}
        if unknown:
            raise ValueError(f"no profits for plants {sorted(unknown)}")
    if scenarios is not None:
        absent = sorted(set(scenarios) - {r.scenario for r in pool.select("scenario").distinct().collect()})
        write_table(spark.createDataFrame([(x,) for x in absent], "scenario string"),
                    run_path(spark, "cumulative_income", data_dir) + "/absent_scenarios")
    return ops.cumulative_income(pool, start_year, life_time, rate, n_draws, seed)
