"""Market-model result files: key checks, file inventory, member-name validation and latest-wins merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Result kinds: key columns and the measures that break ties between deliveries of one key.
KINDS = {
    "region": {
        "file_stem": "RegResults",
        "id": "region_id",
        "measures": ["price", "markup", "start_cost"],
        "tie_order": ["price", "markup", "start_cost"],
    },
    "plant": {
        "file_stem": "KWResults",
        "id": "plant_id",
        "measures": ["var_cost", "capacity", "dispatch"],
        "tie_order": ["dispatch", "capacity", "var_cost"],
    },
}

MEMBER_PATTERN = r"^SQLLoader_.+_([0-9]{4})_0_([0-9]+)\.dat$"


def member_file(member: F.Column) -> F.Column:
    """File name part of an archive member path (text after the last ``/``)."""
    return F.substring_index(member, "/", -1)


def member_pattern(kind: str) -> str:
    return r"^SQLLoader_" + KINDS[kind]["file_stem"] + r"_([0-9]{4})_0_([0-9]+)\.dat$"


def split_accepted(results: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose member file name fits the kind's pattern and year, and the others with a reason."""
    pattern = member_pattern(kind)
    name = member_file(F.col("member"))
    name_ok = F.coalesce(name.rlike(pattern), F.lit(False))
    year_ok = F.regexp_extract(name, pattern, 1) == F.col("year").cast("string")
    ok = name_ok & F.coalesce(year_ok, F.lit(False))
    reason = F.when(~name_ok, "member_name").otherwise("year_mismatch")
    accepted = results.where(ok)
    quarantined = results.where(~ok).withColumn("reason", reason)
    return accepted, quarantined


def duplicate_keys(results: DataFrame, kind: str) -> DataFrame:
    """Rows, distinct keys, repeated keys and exact repeats per scenario and year.

    Exact copies collapse in the first grouping's map-side partial counts, so even a row repeated very
    many times never gathers in one task; only distinct rows, then per-key counts, are shuffled.
    """
    id_col = KINDS[kind]["id"]
    key = ["scenario", "year", id_col, "run_id", "hour"]
    per_row = results.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("c"))
    per_key = per_row.groupBy(*key).agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_key.groupBy("scenario", "year")
            .agg(F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
                 F.count(F.when(F.col("rows") > 1, 1)).alias("n_repeated_keys"),
                 (F.sum("rows") - F.sum("distinct_rows")).alias("n_exact_repeats"))
            .select(F.lit(kind).alias("kind"), "scenario", "year", "n_rows", "n_keys", "n_repeated_keys",
                    "n_exact_repeats"))


def file_inventory(results: DataFrame, kind: str) -> DataFrame:
    """One row per delivered file (scenario, archive, member) with its year, rows, hours and write time.

    A file number too large for an integer gives NULL.
    """
    files = (results.groupBy("scenario", "source", "member")
             .agg(F.max("written_at").alias("written_at"), F.count(F.lit(1)).alias("n_rows"),
                  F.min("hour").alias("min_hour"), F.max("hour").alias("max_hour")))
    name = member_file(F.col("member"))
    source = F.col("source")
    archive = (F.when(source.contains(F.concat(F.lit("_a_"), F.col("scenario"))), "a")
               .when(source.contains(F.concat(F.lit("_b_"), F.col("scenario"))), "b"))
    files = files.select(
        F.lit(kind).alias("kind"), "scenario", "source", "member",
        archive.alias("archive"),
        F.when(name.rlike(MEMBER_PATTERN), F.regexp_extract(name, MEMBER_PATTERN, 1).try_cast("int")).alias("year"),
        F.when(name.rlike(MEMBER_PATTERN), F.regexp_extract(name, MEMBER_PATTERN, 2).try_cast("int")).alias("file_no"),
        "written_at", "n_rows", "min_hour", "max_hour")
    w = Window.partitionBy("kind", "scenario", "year")
    has_a = F.max((F.col("archive") == "a").cast("int")).over(w)
    has_b = F.max((F.col("archive") == "b").cast("int")).over(w)
    both = F.coalesce((has_a == 1) & (has_b == 1) & F.col("year").isNotNull(), F.lit(False))
    return files.withColumn("year_in_both_archives", both)


def latest_rows(results: DataFrame, kind: str) -> DataFrame:
    """One row per (scenario, id, run, year, hour): the latest delivery, ties by the greatest measures.

    The winner is the maximum of a struct (written_at, tie-break measures, member, ...), with NULL ranking
    lowest. Taking a maximum is order-free and idempotent, so merging a table with new deliveries, or
    merging the same rows twice, gives the same result; it also aggregates map-side, so a key delivered
    many times is reduced before the shuffle.
    """
    spec = KINDS[kind]
    id_col = spec["id"]
    key = ["scenario", id_col, "run_id", "year", "hour"]
    rank = F.struct("written_at", *spec["tie_order"], "member", "variant_id", *[
        m for m in spec["measures"] if m not in spec["tie_order"]])
    best = results.groupBy(*key).agg(F.max(rank).alias("w"))
    return best.select(*key, F.col("w.variant_id").alias("variant_id"),
                       *[F.col(f"w.{m}").alias(m) for m in spec["measures"]],
                       F.col("w.member").alias("member"), F.col("w.written_at").alias("written_at"))
