"""Profit: plant dispatch and final prices to contribution margins and annual profit per installed kW."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventasol.functions import (group_key, harmonize_tech, normalized_name, plant_shape, plant_technology,
                                round_half_even)
from ventasol.functions.columns import correlation, strip
from ventasol.operators.joins import few_rows, small_side
from ventasol.operators.prices import HOURS_PER_YEAR, join_low_cut, valid_hours

MARGIN_COLUMNS = ["scenario", "plant_id", "region_id", "year", "hour", "capacity", "dispatch", "var_cost",
                  "final_price", "margin"]

# Profits per kW carry one decimal; sums and means over them use this exact type, so equal totals stay
# equal (ties rank by label) and a mean ending in 5 rounds half-even as written.
ONE_DECIMAL = "decimal(24,1)"

PROFIT_COLUMNS = ["scenario", "year", "plant_id", "region_id", "region_name", "plant_name", "technology",
                  "shape", "profit_per_kw"]


def studied_plants(plants: DataFrame) -> DataFrame:
    """Selected plants that have a region: (plant_id, region_id)."""
    return (plants.where(F.col("selected") & F.col("region_id").isNotNull())
            .select("plant_id", "region_id"))


def attach_region(plant_results: DataFrame, plants: DataFrame) -> DataFrame:
    """Inner join of plant rows to the studied plants; other and unmapped plants drop out."""
    return plant_results.join(small_side(studied_plants(plants)), "plant_id", "inner")


def hourly_margins(plant_results: DataFrame, plants: DataFrame, prices: DataFrame) -> DataFrame:
    """Plant-hours of studied plants with their region's final price and contribution margin.

    ``prices`` holds (scenario, region_id, year, hour, final_price) rows; each matching row gives an output
    row and a plant-hour without a match keeps one row with a NULL price. This is the one join of two
    fact tables: both sides are shuffled on the full hourly key, which spreads a plant or region with many
    rows over all tasks; adaptive execution splits any skewed partition that remains.
    ``margin = (final_price + var_cost) * dispatch``; the variable cost is stored as a negative number.
    """
    rows = attach_region(
        plant_results.select("scenario", "plant_id", "year", "hour", "capacity", "dispatch", "var_cost"),
        plants)
    keyed = prices.select("scenario", "region_id", "year", "hour", "final_price")
    joined = rows.join(keyed, ["scenario", "region_id", "year", "hour"], "left")
    margin = (F.col("final_price") + F.col("var_cost")) * F.col("dispatch")
    return joined.withColumn("margin", margin).select(*MARGIN_COLUMNS)


def missing_prices(margins: DataFrame) -> DataFrame:
    """Plant-hours without a final price (no price row, or a NULL part of the price)."""
    return (margins.where(F.col("final_price").isNull())
            .select("scenario", "plant_id", "year", "hour", "capacity", "dispatch", "var_cost", "region_id",
                    "final_price"))


def missing_prices_in_gaps(plant_results: DataFrame, plants: DataFrame, prices: DataFrame, profits: DataFrame) -> DataFrame:
    """``missing_prices`` of all rows, where ``reduced_profits`` has told which plant-years have gaps.

    Hours outside 1 to 8760 never have a price. Of the others only the rows of plant-years with gaps meet the prices again.
    """
    inside = F.col("hour").between(1, HOURS_PER_YEAR)
    outside = attach_region(plant_results.where(~inside), plants).withColumn("final_price", F.lit(None).cast("double"))
    gaps = few_rows(profits.where("has_gaps").select("scenario", "year", "plant_id"))
    rows = plant_results.where(inside).join(gaps, ["scenario", "year", "plant_id"], "left_semi")
    return missing_prices(outside).unionByName(missing_prices(hourly_margins(rows, plants, prices)))


def annual_profit_per_kw(margins: DataFrame) -> DataFrame:
    """Per (scenario, year, plant): margin sum over mean installed kW, one decimal, half-even.

    NULL margins are skipped and an all-NULL sum counts as 0; the result is NULL unless the mean capacity
    is positive. Plain sums and means aggregate map-side, so a plant holding many rows costs no more than
    any other.
    """
    agg = (margins.groupBy("scenario", "year", "plant_id")
           .agg(F.avg("capacity").alias("cap"), F.sum("margin").alias("margin_sum")))
    profit = F.coalesce(F.col("margin_sum"), F.lit(0.0)) / (F.col("cap") * 1000.0)
    return agg.select("scenario", "year", "plant_id",
                      F.when(F.col("cap") > 0, round_half_even(profit, 1)).alias("profit_per_kw"))


def reduced_profits(plant_results: DataFrame, plants: DataFrame, prices: DataFrame) -> DataFrame:
    """``annual_profit_per_kw`` of ``hourly_margins`` without building the joined rows.

    Also returns ``n_rows``, the number of plant rows, and ``has_gaps``, whether an hour of the year lacks a price.

    Every price row of an hour meets every plant row of that hour, so files delivered twice multiply in a join. Sums over
    these pairs follow from sums of either side alone::

        sum((price + cost) * dispatch) = sum(price) * sum(dispatch) + n_prices * sum(cost * dispatch)

    Both sides are therefore reduced to one row per key before they meet, and copies never reach the join.
    """
    hour = ["scenario", "region_id", "year", "hour"]
    price_hours = prices.groupBy(*hour).agg(F.count(F.lit(1)).alias("n_matches"), F.count("final_price").alias("n_prices"),
                                            F.sum("final_price").alias("price_sum"))
    rows = attach_region(plant_results.select("scenario", "plant_id", "year", "hour", "capacity", "dispatch", "var_cost"), plants)
    known = F.col("dispatch").isNotNull() & F.col("var_cost").isNotNull()
    plant_hours = rows.groupBy(*hour, "plant_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("capacity").alias("n_capacity"), F.sum("capacity").alias("capacity"),
        F.sum(F.when(known, F.col("dispatch"))).alias("energy"),
        F.sum(F.when(known, F.col("var_cost") * F.col("dispatch"))).alias("cost"))
    # A plant row without a price keeps one row in the join.
    matches = F.coalesce("n_matches", F.lit(1))
    margin = F.when(F.col("n_prices") > 0, F.col("price_sum") * F.col("energy") + F.col("n_prices") * F.col("cost"))
    gap = F.col("hour").between(1, HOURS_PER_YEAR) & (F.coalesce("n_prices", F.lit(0)) < matches)
    agg = (plant_hours.join(price_hours, hour, "left").groupBy("scenario", "year", "plant_id")
           .agg((F.sum(F.col("capacity") * matches) / F.sum(F.col("n_capacity") * matches)).alias("cap"),
                F.sum(margin).alias("margin_sum"), F.sum("n_rows").alias("n_rows"), F.max(gap).alias("has_gaps")))
    profit = F.coalesce("margin_sum", F.lit(0.0)) / (F.col("cap") * 1000.0)
    return agg.select("scenario", "year", "plant_id",
                      F.when(F.col("cap") > 0, round_half_even(profit, 1)).alias("profit_per_kw"), "n_rows", "has_gaps")


def delivery_effect(plant_results: DataFrame, plants: DataFrame, region_results: DataFrame, low_cut: DataFrame) -> DataFrame:
    """Profits from all files beside those from the latest delivery of every hour of a run.

    Rows are dealt out once, by region and hour. There every run's rows are summed up and its latest delivery is picked, and
    the hour's prices meet the plants, so neither table moves again and none is read twice. The sums stand in for the joined
    rows as in ``reduced_profits``.
    """
    hour = ["scenario", "region_id", "year", "hour"]
    raw = F.col("price") + F.col("markup") + F.col("start_cost")
    runs = (valid_hours(region_results).select(*hour, "run_id", "written_at", "price", "markup", "start_cost")
            .repartition(*hour).groupBy(*hour, "run_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count(raw).alias("n_raw"), F.sum(raw).alias("raw"),
                 F.max(F.struct("written_at", "price", "markup", "start_cost")).alias("last")))
    last = F.col("last.price") + F.col("last.markup") + F.col("last.start_cost")
    # Every factor row of an hour gives each of its prices once.
    cut = F.col("low_cut")
    prices = join_low_cut(runs, low_cut).groupBy(*hour).agg(
        F.sum("n").alias("matches_all"), F.sum(F.when(cut.isNotNull(), F.col("n_raw"))).alias("prices_all"),
        F.sum(F.col("raw") * cut).alias("price_all"),
        F.count(F.lit(1)).alias("matches_latest"), F.count(last * cut).alias("prices_latest"), F.sum(last * cut).alias("price_latest"))

    known = F.col("dispatch").isNotNull() & F.col("var_cost").isNotNull()
    rows = attach_region(plant_results.select("scenario", "plant_id", "run_id", "year", "hour", "written_at", "capacity", "dispatch",
                                              "var_cost"), plants)
    deliveries = rows.repartition(*hour).groupBy(*hour, "plant_id", "run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("capacity").alias("n_capacity"), F.sum("capacity").alias("capacity"),
        F.sum(F.when(known, F.col("dispatch"))).alias("energy"),
        F.sum(F.when(known, F.col("var_cost") * F.col("dispatch"))).alias("cost"),
        F.max(F.struct("written_at", "dispatch", "capacity", "var_cost")).alias("last"))

    def profit(kind: str, capacity: F.Column, n_capacity: F.Column, energy: F.Column, cost: F.Column) -> list[F.Column]:
        matches, n = F.coalesce(f"matches_{kind}", F.lit(1)), F.col(f"prices_{kind}")
        return [(F.sum(capacity * matches) / F.sum(n_capacity * matches)).alias(f"cap_{kind}"),
                F.sum(F.when(n > 0, F.col(f"price_{kind}") * energy + n * cost)).alias(f"margin_{kind}")]

    col = F.col
    one = col("last.capacity").isNotNull().cast("int")
    both_known = col("last.dispatch").isNotNull() & col("last.var_cost").isNotNull()
    found = deliveries.join(prices, hour, "left").groupBy("scenario", "year", "plant_id").agg(
        *profit("all", col("capacity"), col("n_capacity"), col("energy"), col("cost")),
        *profit("latest", col("last.capacity"), one, F.when(both_known, col("last.dispatch")), col("last.var_cost") * col("last.dispatch")),
        F.sum(col("n_rows") - 1).alias("n_superseded"))
    per_kw = lambda kind: F.when(col(f"cap_{kind}") > 0, round_half_even(
        F.coalesce(f"margin_{kind}", F.lit(0.0)) / (col(f"cap_{kind}") * 1000.0), 1)).alias(f"profit_{kind}")
    both = found.select("scenario", "year", "plant_id", per_kw("all"), per_kw("latest"), "n_superseded")
    return both.select("scenario", "year", "plant_id", "profit_all", "profit_latest",
                       round_half_even(col("profit_latest") - col("profit_all"), 1).alias("change"), "n_superseded")


def plant_name_parts(plants: DataFrame) -> DataFrame:
    """Normalised name, technology, shape and technology group of every plant."""
    name = normalized_name("plant_name")
    return (plants.select("plant_id", name.alias("name"))
            .select("plant_id", "name",
                    plant_technology("name").alias("technology"),
                    plant_shape("name").alias("shape"))
            .withColumn("tech_group", harmonize_tech("technology")))


def label_profits(profits: DataFrame, plants: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach region, region name and name parts from the plant and region dimensions (both broadcast)."""
    parts = plant_name_parts(plants).select("plant_id", F.col("name").alias("plant_name"), "technology", "shape")
    parts = parts.join(plants.select("plant_id", "region_id"), "plant_id")
    names = regions.select("region_id", "region_name")
    labelled = (profits.join(small_side(parts, bounded_by=plants), "plant_id", "left")
                .join(small_side(names), "region_id", "left"))
    return labelled.select(*PROFIT_COLUMNS)


def technology_profit(profits: DataFrame) -> DataFrame:
    """Mean profit per kW per scenario, year, region name and technology group (one decimal, half-even).

    Wind groups are labelled shape ``a`` through 2032 and ``b`` afterwards, but both shapes enter the mean.
    """
    df = (profits.withColumn("tech", harmonize_tech("technology"))
          .where(F.col("region_name").isNotNull() & F.col("tech").isNotNull()))
    agg = (df.groupBy("scenario", "year", "region_name", "tech")
           .agg(F.avg(F.col("profit_per_kw").cast(ONE_DECIMAL)).alias("mean_profit")))
    wind = F.col("tech").isin("wind_on", "wind_off")
    shape = F.when(wind, F.when(F.col("year") <= 2032, "a").otherwise("b"))
    return agg.select("scenario", "year", "region_name", "tech", shape.alias("shape"),
                      group_key("region_name", "tech").alias("group_key"),
                      F.bround("mean_profit", 1).cast("double").alias("profit_per_kw"))


def profit_spread(profits: DataFrame) -> DataFrame:
    """Spread of profit per kW across scenarios for each plant and year."""
    return (profits.groupBy("plant_id", "year")
            .agg(F.count("profit_per_kw").alias("n_scenarios"),
                 F.min("profit_per_kw").alias("min_profit"),
                 F.max("profit_per_kw").alias("max_profit"),
                 F.avg("profit_per_kw").alias("mean_profit"),
                 F.stddev_samp("profit_per_kw").alias("sd_profit")))


def shape_profit_gap(profits: DataFrame, pairs: DataFrame, plants: DataFrame | None = None) -> DataFrame:
    """Annual profit of each shape-A plant beside its shape-B twin; ``gap = profit_b - profit_a``.

    Each pair lists its two plants with their side; profit rows meet that small list (bounded by
    ``plants``, broadcast) once and are folded per pair, scenario and year, so the profits are computed in
    one pass. A pair-year appears when either plant has a profit row.
    """
    roles = pairs.select("plant_id_a", "plant_id_b", F.explode(F.array(
        F.struct(F.col("plant_id_a").alias("plant_id"), F.lit("a").alias("side")),
        F.struct(F.col("plant_id_b").alias("plant_id"), F.lit("b").alias("side")))).alias("r"))
    roles = roles.select("plant_id_a", "plant_id_b", "r.plant_id", "r.side")
    rows = profits.select("plant_id", "scenario", "year", "profit_per_kw").join(
        small_side(roles, bounded_by=plants), "plant_id")
    folded = (rows.groupBy("plant_id_a", "plant_id_b", "scenario", "year")
              .agg(F.max(F.when(F.col("side") == "a", F.col("profit_per_kw"))).alias("profit_a"),
                   F.max(F.when(F.col("side") == "b", F.col("profit_per_kw"))).alias("profit_b")))
    return folded.select("plant_id_a", "plant_id_b", "scenario", "year", "profit_a", "profit_b",
                         (F.col("profit_b") - F.col("profit_a")).alias("gap"))


def scenario_income_ranking(profits: DataFrame) -> DataFrame:
    """Rank scenarios by a plant's total profit per kW over all years, highest first, ties by label."""
    exact = F.coalesce(F.col("profit_per_kw"), F.lit(0.0)).cast(ONE_DECIMAL)
    agg = (profits.groupBy("plant_id", "scenario")
           .agg(F.sum(exact).cast("double").alias("income"),
                F.count(F.lit(1)).alias("n_years")))
    w = Window.partitionBy("plant_id").orderBy(F.col("income").desc(), F.col("scenario").asc())
    return agg.select("plant_id", "scenario", "income", "n_years", F.row_number().over(w).alias("rank"))


def weather_income_link(plant_series: DataFrame, profits: DataFrame) -> DataFrame:
    """How a plant's annual profit follows its weather-dependent yield, over the scenarios that have both.

    The yield is the mean of ``1 - unavailability`` of the plant's series in a scenario. The slope (profit per unit of
    yield) needs two different yields, the correlation two different profits as well.
    """
    yields = (plant_series.where("unavailability is not null")
              .groupBy(F.col("kwid").alias("plant_id"), strip("scenario").alias("label"))
              .agg(F.avg(1 - F.col("unavailability")).alias("yield")))
    both = (profits.where("profit_per_kw is not null").withColumn("label", strip("scenario")).join(yields, ["plant_id", "label"]))
    yields_vary, profits_vary = F.min("yield") < F.max("yield"), F.min("profit_per_kw") < F.max("profit_per_kw")
    return both.groupBy("plant_id", "year").agg(
        F.count(F.lit(1)).alias("n_scenarios"), F.avg("yield").alias("mean_yield"), F.avg("profit_per_kw").alias("mean_profit"),
        F.when(yields_vary, F.try_divide(F.covar_pop("profit_per_kw", "yield"), F.var_pop("yield"))).alias("slope"),
        F.when(yields_vary & profits_vary, correlation("profit_per_kw", "yield")).alias("correlation"))


def capture_prices(margins: DataFrame, prices: DataFrame) -> DataFrame:
    """Dispatch-weighted final price a plant earns per scenario and year, against its region's base price.

    ``capture_price = sum(final_price * dispatch) / sum(dispatch)`` over plant-hours with both values;
    ``base_price`` is the region-year mean final price; ``value_factor`` is their ratio. Both sides are
    aggregated before they meet, so the join is between two small tables.
    """
    priced = F.col("final_price").isNotNull() & F.col("dispatch").isNotNull()
    plant = (margins.groupBy("scenario", "year", "plant_id", "region_id")
             .agg(F.sum(F.when(priced, F.col("dispatch"))).alias("energy"),
                  F.sum(F.when(priced, F.col("final_price") * F.col("dispatch"))).alias("revenue")))
    base = (prices.groupBy("scenario", "region_id", "year")
            .agg(F.avg("final_price").alias("base_price")))
    out = plant.join(base, ["scenario", "region_id", "year"], "left")
    capture = F.when(F.col("energy") != 0, F.col("revenue") / F.col("energy"))
    return out.select("scenario", "year", "plant_id", "region_id", F.coalesce("energy", F.lit(0.0)).alias("energy"),
                      capture.alias("capture_price"), "base_price").withColumn(
        "value_factor", F.when(F.col("base_price") != 0, F.col("capture_price") / F.col("base_price")))
