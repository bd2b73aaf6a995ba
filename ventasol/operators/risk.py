"""Risk: annual profits to resampled lifetime income and its distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventasol.functions import group_key
from ventasol.operators.joins import small_side

DEFAULT_DRAWS = 10_000
DEFAULT_LIFE_TIME = 20
DEFAULT_SEED = 42


def discount_profit(df: DataFrame, start_year: int, rate: float, value_col: str = "profit_per_kw") -> DataFrame:
    """``discounted_profit = value / (1 + rate)^(year - start_year)`` after the start year, else unchanged."""
    factor = F.pow(F.lit(1.0 + rate), F.col("year") - F.lit(start_year))
    return df.withColumn("discounted_profit",
                         F.when(F.col("year") > start_year, F.col(value_col) / factor).otherwise(F.col(value_col)))


def shape_by_year(df: DataFrame) -> DataFrame:
    """Wind plants are shape ``a`` for 2023-2032 and ``b`` for 2033-2050; other rows keep their shape."""
    wind = F.col("technology").isin("wind_on", "wind_off")
    year = F.col("year")
    shape = (F.when(wind & year.between(2023, 2032), "a")
             .when(wind & year.between(2033, 2050), "b")
             .otherwise(F.col("shape")))
    return df.withColumn("shape", shape)


def lifetime_cash_flows(profits: DataFrame, start_year: int = 2030, rate: float = 0.08) -> DataFrame:
    """Discounted profits, year-dependent wind shapes and a technology-region key."""
    df = shape_by_year(discount_profit(profits, start_year, rate))
    return df.select("scenario", "year", "plant_id", "region_name", "technology", "shape", "profit_per_kw",
                     "discounted_profit", group_key("technology", "region_name").alias("tech_region"))


def _pick(seed: int, target: F.Column, draw: F.Column, step: F.Column, size: F.Column) -> F.Column:
    """Uniform pool position 0..size-1 from a hash of (seed, target, draw, step); repeatable by seed."""
    return F.pmod(F.xxhash64(F.lit(seed), target.cast("string"), draw, step), size.cast("long"))


def bootstrap_totals(pool: DataFrame, target_col: str, value_col: str, n_draws: int = DEFAULT_DRAWS,
                     life_time: int = DEFAULT_LIFE_TIME, seed: int = DEFAULT_SEED,
                     method: str = "array") -> DataFrame:
    """Resample each target's pool into ``n_draws`` lifetimes of ``life_time + 1`` picks and total them.

    Each pick is an independent uniform draw with replacement from the target's pool rows (NULL counts as
    0), fixed by a hash of (seed, target, draw, step), so equal seeds give equal totals however the data is
    partitioned. Picking a scenario in proportion to its rows and then one of its rows is the same as one
    uniform pick from the whole pool.

    The pool of a target has one row per scenario and market year. Pools
    travel as a sorted array with blocks of draws, which are spread over the cluster; each draw's total is
    one generated expression of ``life_time + 1`` array lookups, with no join and no shuffle of draws.
    ``method="join"`` makes the same picks by joining them to the numbered pool, for pools too large for an array.
    """
    extra = [c for c in pool.columns if c not in (target_col, value_col)]
    values = pool.select(F.col(target_col).alias("target"),
                         F.coalesce(F.col(value_col).cast("double"), F.lit(0.0)).alias("v"), *extra)
    order_cols = extra + ["v"]
    steps = life_time + 1
    if method == "array":
        return _array_totals(values, order_cols, target_col, n_draws, steps, seed)
    if method != "join":
        raise ValueError(f"unknown method {method!r}")
    return _join_totals(values, order_cols, target_col, n_draws, steps, seed)


def cumulative_income(pool: DataFrame, start_year: int, life_time: int = DEFAULT_LIFE_TIME, rate: float = 0.08,
                      n_draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """How each plant's discounted income accumulates over its years, as mean and percentiles of resampled lifetimes.

    ``pool`` (plant_id, scenario, year, profit_per_kw) has one row per scenario and market year of a plant. Every draw
    picks one of them per operating year, and its running total is folded within the draw. Draws are spread over the
    cluster and reduced to mergeable quantile sketches per plant and year; none is shuffled.
    """
    entry = F.struct("scenario", "year", F.coalesce("profit_per_kw", F.lit(0.0)).alias("v"))
    pools = (pool.groupBy("plant_id").agg(F.array_sort(F.collect_list(entry)).alias("pool"))
             .select("plant_id", F.transform("pool", lambda e: e["v"]).alias("pool")))
    blocks = F.sequence(F.lit(0), F.lit(-(-n_draws // DRAW_BLOCK) - 1))
    draws = (pools.withColumn("block", F.explode(blocks))
             .repartition(pool.sparkSession.sparkContext.defaultParallelism, "plant_id", "block")
             .withColumn("draw", F.explode(F.sequence(F.col("block") * DRAW_BLOCK + 1,
                                                      F.least((F.col("block") + 1) * DRAW_BLOCK, F.lit(n_draws))))))
    income = lambda t: F.get("pool", _pick(seed, F.col("plant_id"), F.col("draw"), t, F.size("pool")).cast("int")) / F.pow(F.lit(1 + rate), t)
    running = F.aggregate(F.sequence(F.lit(1), F.lit(life_time)), F.array(income(F.lit(0))),
                          lambda done, t: F.concat(done, F.array(F.element_at(done, -1) + income(t)))) if life_time else F.array(income(F.lit(0)))
    return (draws.select("plant_id", F.posexplode(running).alias("t", "income")).groupBy("plant_id", "t")
            .agg(F.avg("income").alias("mean_income"), F.percentile_approx("income", [0.05, 0.5, 0.95], 10_000).alias("p"))
            .select("plant_id", (F.col("t") + start_year).alias("year"), "mean_income", F.col("p")[0].alias("p05"),
                    F.col("p")[1].alias("p50"), F.col("p")[2].alias("p95")))


DRAW_BLOCK = 1000


def _array_totals(values: DataFrame, order_cols: list[str], target_col: str, n_draws: int, steps: int,
                  seed: int) -> DataFrame:
    arrays = (values.groupBy("target")
              .agg(F.array_sort(F.collect_list(F.struct(*order_cols))).alias("pool"))
              .select("target", F.transform("pool", lambda e: e["v"]).alias("pool")))
    n_blocks = -(-n_draws // DRAW_BLOCK)
    parts = values.sparkSession.sparkContext.defaultParallelism
    blocks = (arrays.select("target", "pool", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
              .repartition(parts, "target", "block"))
    first = F.col("block") * DRAW_BLOCK + 1
    last = F.least(first + DRAW_BLOCK - 1, F.lit(n_draws))
    draws = blocks.select("target", "pool", F.explode(F.sequence(first, last)).alias("draw"))
    size = F.size("pool")
    total = F.lit(0.0)
    for step in range(steps):
        total = total + F.get("pool", _pick(seed, F.col("target"), F.col("draw"), F.lit(step), size).cast("int"))
    return draws.select(F.col("target").alias(target_col), F.col("draw").cast("int").alias("draw"),
                        total.alias("total"))


def _join_totals(values: DataFrame, order_cols: list[str], target_col: str, n_draws: int, steps: int,
                 seed: int) -> DataFrame:
    w = Window.partitionBy("target").orderBy(*order_cols)
    indexed = values.select("target", "v", (F.row_number().over(w) - 1).alias("pos"))
    sizes = indexed.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    picks = (sizes.select("target", "n", F.explode(F.sequence(F.lit(1), F.lit(n_draws))).alias("draw"))
             .select("target", "n", "draw", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
             .select("target", "draw", _pick(seed, F.col("target"), F.col("draw"), F.col("step"),
                                             F.col("n")).alias("pos")))
    joined = picks.join(small_side(indexed), ["target", "pos"])
    return (joined.groupBy("target", "draw").agg(F.sum("v").alias("total"))
            .select(F.col("target").alias(target_col), F.col("draw").cast("int").alias("draw"), "total"))


def histogram(totals: DataFrame, by: str, width: float = 10.0, anchor: float = 100.0) -> DataFrame:
    """Counts per bin [start + width*k, start + width*(k+1)), start = floor(min / anchor) * anchor.

    There are ``ceil((max - start) / width) + 1`` bins per group, empty ones included.
    """
    bounds = (totals.groupBy(by).agg(F.min("total").alias("lo"), F.max("total").alias("hi"))
              .withColumn("start", F.floor(F.col("lo") / anchor) * anchor)
              .withColumn("k", (F.ceil((F.col("hi") - F.col("start")) / width) + 1).cast("int")))
    binned = (totals.join(small_side(bounds.select(by, "start")), by)
              .select(by, F.floor((F.col("total") - F.col("start")) / width).cast("int").alias("bin"))
              .groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count")))
    bins = bounds.select(by, "start", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    return (bins.join(binned, [by, "bin"], "left")
            .select(by, (F.col("start") + F.col("bin") * width).cast("double").alias("bin_start"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def box_stats(totals: DataFrame, by: str) -> DataFrame:
    """Interpolated quartiles, whiskers at the furthest totals within 1.5 IQR, and the outlier count."""
    q = (totals.groupBy(by)
         .agg(F.percentile("total", [0.25, 0.5, 0.75]).alias("q"))
         .select(by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))
    q = q.withColumn("lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    t = totals.join(small_side(q.select(by, "lo_fence", "hi_fence")), by)
    inside = (F.col("total") >= F.col("lo_fence")) & (F.col("total") <= F.col("hi_fence"))
    whiskers = (t.groupBy(by)
                .agg(F.min(F.when(F.col("total") >= F.col("lo_fence"), F.col("total"))).alias("whisker_low"),
                     F.max(F.when(F.col("total") <= F.col("hi_fence"), F.col("total"))).alias("whisker_high"),
                     F.count(F.lit(1)).alias("_n"), F.count(F.when(inside, 1)).alias("_in")))
    joined = q.join(whiskers, by)
    # Totals below the low whisker are exactly those below the low fence (and likewise above).
    return joined.select(by, "q1", "median", "q3", "whisker_low", "whisker_high",
                         (F.col("_n") - F.col("_in")).alias("n_outliers"))


def ecdf(totals: DataFrame, by: str) -> DataFrame:
    """The i-th smallest of n totals gets position i and ``ecdf = i / n`` (ties get distinct positions)."""
    w = Window.partitionBy(by).orderBy("total")
    n = F.count(F.lit(1)).over(Window.partitionBy(by))
    return (totals.select(by, "total", F.row_number().over(w).alias("position"), n.alias("_n"))
            .select(by, "position", "total", (F.col("position") / F.col("_n")).alias("ecdf")))


def risk_summary(totals: DataFrame, by: str, accuracy: int = 1_000_000) -> DataFrame:
    """Draw count, mean total and the 5th, 50th and 95th percentile (each an actual total) per group."""
    q = F.percentile_approx("total", [0.05, 0.5, 0.95], accuracy)
    return (totals.groupBy(by)
            .agg(F.count(F.lit(1)).alias("n_draws"), F.avg("total").alias("mean_total"), q.alias("q"))
            .select(by, "n_draws", "mean_total", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))
