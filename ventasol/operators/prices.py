"""Prices: market-model region results to final hourly prices and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventasol.functions import hour_date, hour_timestamp
from ventasol.operators.joins import small_side

HOURS_PER_YEAR = 8760

PRICE_COLUMNS = ["scenario", "variant_id", "region_id", "run_id", "year", "hour", "ts", "price", "markup",
                 "start_cost", "low_cut", "final_price", "region_name"]


def valid_hours(df: DataFrame) -> DataFrame:
    """Keep hours 1 to 8760 (the leap day's extra hours and trailer rows drop out)."""
    return df.where(F.col("hour").between(1, HOURS_PER_YEAR))


def valid_years(df: DataFrame) -> DataFrame:
    """Keep plausible market years, 1900 < year < 2100."""
    return df.where((F.col("year") > 1900) & (F.col("year") < 2100))


def join_low_cut(results: DataFrame, low_cut: DataFrame) -> DataFrame:
    """Inner join on (year, hour) only; each matching factor row gives a row.

    The factor table's own region and variant columns are ignored. It grows with market years, not with
    scenarios, so it is broadcast when its estimated size allows.
    """
    factors = low_cut.select("year", "hour", "low_cut")
    return results.join(small_side(factors), ["year", "hour"], "inner")


def final_price(df: DataFrame) -> DataFrame:
    """``(price + markup + start_cost) * low_cut``; any NULL part gives NULL."""
    return df.withColumn(
        "final_price", (F.col("price") + F.col("markup") + F.col("start_cost")) * F.col("low_cut"))


def attach_region_names(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join of region names by id; unknown ids give NULL."""
    names = regions.select("region_id", "region_name")
    return df.join(small_side(names), "region_id", "left")


def hourly_prices(region_results: DataFrame, low_cut: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Final hourly price of every region-result row with hour 1..8760 (repeated rows stay repeated)."""
    df = final_price(join_low_cut(valid_hours(region_results), low_cut))
    df = df.withColumn("ts", hour_timestamp("year", "hour"))
    if regions is None:
        df = df.withColumn("region_name", F.lit(None).cast("string"))
    else:
        df = attach_region_names(df, regions)
    return df.select(*PRICE_COLUMNS)


def price_rows(region_results: DataFrame, low_cut: DataFrame) -> DataFrame:
    """The columns of ``hourly_prices`` that price aggregates need (keeps scans narrow)."""
    df = valid_hours(region_results.select("scenario", "region_id", "year", "hour", "price", "markup",
                                           "start_cost"))
    return final_price(join_low_cut(df, low_cut)).select("scenario", "region_id", "year", "hour",
                                                         "final_price")


def order_results(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Sink order: ascending by variant, year, region and hour, NULL last, within each task's output.

    Table partition columns come first, so the writer's own ordering by them is already met.
    """
    cols = list(partition_by) + [c for c in ("variant_id", "year", "region_id", "hour")
                                 if c in df.columns and c not in partition_by]
    return df.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in cols])


def yearly_price_matrix(prices: DataFrame) -> DataFrame:
    """Mean final price per scenario, region name and year; rows without a region name are dropped."""
    return (prices.where(F.col("region_name").isNotNull())
            .groupBy("scenario", "region_name", "year")
            .agg(F.avg("final_price").alias("mean_final_price")))


def pivot_years(matrix: DataFrame, years: list[int] | None = None) -> DataFrame:
    """The yearly matrix with one column per year (years are read from the data when not given)."""
    grouped = matrix.groupBy("scenario", "region_name")
    pivoted = grouped.pivot("year", years) if years is not None else grouped.pivot("year")
    return pivoted.agg(F.first("mean_final_price"))


def _raw_price_rows(region_results: DataFrame) -> DataFrame:
    df = region_results.select("scenario", "region_id", "year", "hour", "price")
    return valid_years(valid_hours(df)).withColumn("day", hour_date("year", "hour"))


def resample_prices(region_results: DataFrame, freq: str) -> DataFrame:
    """Mean raw price per scenario, region, year and period (``day``, ``week`` or ``month``).

    Periods come from the hour's calendar date; a week runs Monday to Sunday and is split at New Year,
    because the year stays part of the key.
    """
    df = _raw_price_rows(region_results)
    if freq == "day":
        period = "day"
    elif freq == "week":
        df = df.withColumn("week_start", F.trunc("day", "week"))
        period = "week_start"
    elif freq == "month":
        df = df.withColumn("month_start", F.trunc("day", "month"))
        period = "month_start"
    else:
        raise ValueError(f"unknown period {freq!r}; use day, week or month")
    out = (df.groupBy("scenario", "region_id", "year", period)
           .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("n_rows")))
    if freq == "week":
        w = Window.partitionBy("scenario", "region_id", "year").orderBy("week_start")
        out = out.withColumn("week_no", F.dense_rank().over(w))
        out = out.select("scenario", "region_id", "year", "week_start", "week_no", "mean_price", "n_rows")
    return out


def price_summary(region_results: DataFrame) -> DataFrame:
    """Mean, sample variance, exact median, maximum and minimum of the raw price per scenario and region."""
    df = valid_years(valid_hours(region_results.select("scenario", "region_id", "year", "hour", "price")))
    return (df.groupBy("scenario", "region_id")
            .agg(F.avg("price").alias("mean_price"),
                 F.var_samp("price").alias("var_price"),
                 F.median("price").alias("median_price"),
                 F.max("price").alias("max_price"),
                 F.min("price").alias("min_price"),
                 F.count("price").alias("n_values")))


def price_duration_curve(prices: DataFrame) -> DataFrame:
    """Rank each region-year's hours by final price, highest first, NULL last, ties by hour.

    Repeated (hour, price) rows are counted first (map-side), the window ranks the distinct rows with
    running counts, and each distinct row is expanded back into its run of consecutive ranks. A region-year
    holding many copies therefore sorts only its distinct rows.
    """
    keys = ["scenario", "region_id", "year"]
    distinct = prices.groupBy(*keys, "hour", "final_price").agg(F.count(F.lit(1)).alias("copies"))
    w = (Window.partitionBy(*keys)
         .orderBy(F.col("final_price").desc_nulls_last(), F.col("hour").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = distinct.withColumn("last_rank", F.sum("copies").over(w))
    first = (F.col("last_rank") - F.col("copies") + 1).cast("int")
    return ranked.select(*keys, F.explode(F.sequence(first, F.col("last_rank").cast("int"))).alias("rank"),
                         "hour", "final_price")


def approx_price_percentiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of the final price per scenario and region (exact count).

    Uses the mergeable quantile sketch of ``percentile_approx``: map-side partial sketches, so a huge
    region is never gathered in one place. Rank error is at most n / accuracy.
    """
    q = F.percentile_approx("final_price", [0.05, 0.5, 0.95], accuracy)
    return (prices.where(F.col("final_price").isNotNull())
            .groupBy("scenario", "region_id")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
            .select("scenario", "region_id", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95"), "n"))


def ensemble_hourly_price(prices: DataFrame) -> DataFrame:
    """Mean final price across scenarios per region, year and hour, with the number of scenarios priced.

    The distinct-scenario count uses a per-hour set of scenario labels, which holds at most one entry per
    scenario, so it stays small however many rows an hour has.
    """
    priced_scenario = F.when(F.col("final_price").isNotNull(), F.col("scenario"))
    return (prices.groupBy("region_id", "year", "hour")
            .agg(F.avg("final_price").alias("mean_final_price"),
                 F.size(F.collect_set(priced_scenario)).cast("long").alias("n_scenarios")))


def scenario_price_ranking(prices: DataFrame) -> DataFrame:
    """Rank scenarios by mean final price within region and year, most expensive first, NULL last."""
    means = (prices.groupBy("scenario", "region_id", "year")
             .agg(F.avg("final_price").alias("mean_final_price")))
    w = (Window.partitionBy("region_id", "year")
         .orderBy(F.col("mean_final_price").desc_nulls_last(), F.col("scenario").asc()))
    return means.select("region_id", "year", "scenario", "mean_final_price",
                        F.row_number().over(w).alias("rank"))


def scarcity_hours(prices: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Hours of a region-year whose final price reaches ``threshold``, their share and the longest run.

    Counts are over distinct hours (a repeated or re-delivered hour counts once; it is a scarcity hour
    when any of its prices reaches the threshold). Runs of consecutive scarcity hours are found as gaps
    and islands within each region-year, a window over at most one year of hours.
    """
    keys = ["scenario", "region_id", "year"]
    hours = (prices.groupBy(*keys, "hour")
             .agg(F.max((F.col("final_price") >= threshold).cast("int")).alias("scarce")))
    scarce = hours.where(F.col("scarce") == 1)
    w = Window.partitionBy(*keys).orderBy("hour")
    runs = (scarce.withColumn("island", F.col("hour") - F.row_number().over(w))
            .groupBy(*keys, "island").agg(F.count(F.lit(1)).alias("run")))
    longest = runs.groupBy(*keys).agg(F.max("run").alias("longest_run"))
    totals = hours.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_hours"),
                                      F.sum(F.coalesce("scarce", F.lit(0))).alias("n_scarcity_hours"))
    return (totals.join(longest, keys, "left")
            .select(*keys, "n_hours", F.col("n_scarcity_hours").cast("long").alias("n_scarcity_hours"),
                    (F.col("n_scarcity_hours") / F.col("n_hours")).alias("share"),
                    F.coalesce("longest_run", F.lit(0)).cast("long").alias("longest_run")))
