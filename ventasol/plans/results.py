"""Result-file jobs: key checks, inventory, typed ingest and latest-delivery merges."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventasol.operators import results as ops
from ventasol.session import cut_lineage, input_state, run_path, table_path
from ventasol.sinks.writers import read_back, write_concurrently, write_partitioned, write_table
from ventasol.sources.tables import SCHEMAS, Tables, table_location

log = logging.getLogger(__name__)

_KIND_TABLE = {"region": "region_results", "plant": "plant_results"}


def _dup_sql(kind: str, table: str, id_col: str) -> str:
    return f"""
SELECT '{kind}' AS kind, scenario, year, sum(c) AS n_rows, count(*) AS n_keys,
       count(CASE WHEN c > 1 THEN 1 END) AS n_repeated_keys, sum(c) - sum(d) AS n_exact_repeats
FROM (SELECT scenario, year, {id_col}, run_id, hour, sum(c) AS c, count(*) AS d
      FROM (SELECT *, count(*) AS c FROM (SELECT * FROM {table}) GROUP BY ALL)
      GROUP BY scenario, year, {id_col}, run_id, hour)
GROUP BY scenario, year"""


DUPLICATE_KEY_REPORT_SQL = (_dup_sql("region", "region_results", "region_id") + "\nUNION ALL"
                            + _dup_sql("plant", "plant_results", "plant_id"))

PLANT_MAPPING_DUPLICATES_SQL = """
SELECT kwid, sum(c) AS n_rows, count(*) AS n_distinct_rows, count(DISTINCT region) AS n_regions,
       count(*) > 1 AS conflicting
FROM (SELECT region, technology, kwid, shapetype, regid, tech_abb, count(*) AS c FROM plant_map GROUP BY ALL)
GROUP BY kwid
"""


def _inventory_sql(kind: str, table: str) -> str:
    pattern = "^SQLLoader_.+_([0-9]{4})_0_([0-9]+)\\.dat$"
    return f"""
SELECT '{kind}' AS kind, scenario, source, member,
       CASE WHEN contains(source, '_a_' || scenario) THEN 'a' WHEN contains(source, '_b_' || scenario) THEN 'b' END
         AS archive,
       CASE WHEN regexp_matches(split_part(member, '/', -1), '{pattern}')
            THEN CAST(regexp_extract(split_part(member, '/', -1), '{pattern}', 1) AS INTEGER) END AS year,
       CASE WHEN regexp_matches(split_part(member, '/', -1), '{pattern}')
            THEN TRY_CAST(regexp_extract(split_part(member, '/', -1), '{pattern}', 2) AS INTEGER) END AS file_no,
       max(written_at) AS written_at, count(*) AS n_rows, min(hour) AS min_hour, max(hour) AS max_hour
FROM {table} GROUP BY scenario, source, member"""


RESULT_FILE_INVENTORY_SQL = f"""
WITH f AS ({_inventory_sql("region", "region_results")} UNION ALL {_inventory_sql("plant", "plant_results")})
SELECT f.*, coalesce(year IS NOT NULL
                     AND max(CASE WHEN archive = 'a' THEN 1 ELSE 0 END) OVER (PARTITION BY kind, scenario, year) = 1
                     AND max(CASE WHEN archive = 'b' THEN 1 ELSE 0 END) OVER (PARTITION BY kind, scenario, year) = 1,
                     false) AS year_in_both_archives
FROM f
"""

INGEST_REGION_RESULTS_SQL = """
SELECT * FROM region_results
WHERE regexp_matches(split_part(member, '/', -1), '^SQLLoader_RegResults_([0-9]{4})_0_([0-9]+)\\.dat$')
  AND regexp_extract(split_part(member, '/', -1), '^SQLLoader_RegResults_([0-9]{4})_0_([0-9]+)\\.dat$', 1)
      = CAST(year AS VARCHAR)
"""

INGEST_PLANT_RESULTS_SQL = """
SELECT * FROM plant_results
WHERE regexp_matches(split_part(member, '/', -1), '^SQLLoader_KWResults_([0-9]{4})_0_([0-9]+)\\.dat$')
  AND regexp_extract(split_part(member, '/', -1), '^SQLLoader_KWResults_([0-9]{4})_0_([0-9]+)\\.dat$', 1)
      = CAST(year AS VARCHAR)
"""

UPSERT_REGION_RESULTS_SQL = """
SELECT scenario, region_id, run_id, year, hour, variant_id, price, markup, start_cost, member, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY scenario, region_id, run_id, year, hour
                                   ORDER BY written_at DESC, price DESC NULLS LAST, markup DESC NULLS LAST,
                                            start_cost DESC NULLS LAST, member DESC NULLS LAST,
                                            variant_id DESC NULLS LAST) AS rn
      FROM region_results)
WHERE rn = 1
"""

UPSERT_PLANT_RESULTS_SQL = """
SELECT scenario, plant_id, run_id, year, hour, variant_id, var_cost, capacity, dispatch, member, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY scenario, plant_id, run_id, year, hour
                                   ORDER BY written_at DESC, dispatch DESC NULLS LAST, capacity DESC NULLS LAST,
                                            var_cost DESC NULLS LAST, member DESC NULLS LAST,
                                            variant_id DESC NULLS LAST) AS rn
      FROM plant_results)
WHERE rn = 1
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, keys, repeated keys and exact repeats per kind, scenario and year of the result tables."""
    t = Tables(spark, data_dir)
    return ops.duplicate_keys(t.region_results, "region").unionByName(ops.duplicate_keys(t.plant_results, "plant"))


def plant_mapping_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct regions per plant id of the plant mapping."""
    pm = Tables(spark, data_dir).plant_map
    per_row = pm.groupBy(*pm.columns).agg(F.count(F.lit(1)).alias("c"))
    return (per_row.groupBy("kwid")
            .agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.size(F.collect_set("region")).cast("long").alias("n_regions"))
            .withColumn("conflicting", F.col("n_distinct_rows") > 1))


def result_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered result file with archive, year, rows, hour range and double deliveries."""
    t = Tables(spark, data_dir)
    return ops.file_inventory(t.region_results, "region").unionByName(ops.file_inventory(t.plant_results, "plant"))


def _kept_table(spark: SparkSession, data_dir: str, job: str, table: str, given: DataFrame | None) -> str:
    """Location of a table kept across runs: one for all given batches, else one for the input table as it is now."""
    state = "batches" if given is not None else input_state(spark, table_location(data_dir, table))
    return table_path(spark, f"{job}_{table}", data_dir, f"{state}/table")


def ingest_results(spark: SparkSession, data_dir: str, kind: str, results: DataFrame | None = None) -> DataFrame:
    """Load result rows into a typed table partitioned by scenario and year.

    Rows whose member file name or year disagree go to a quarantine table. Reloading a scenario
    replaces its partitions, so repeated loads store the same rows once. A row count per member is
    written as the load log. Returns the stored rows of the scenario-years loaded.
    """
    table = _KIND_TABLE[kind]
    rows = results if results is not None else getattr(Tables(spark, data_dir), table)
    accepted, quarantined = ops.split_accepted(rows, kind)
    path = _kept_table(spark, data_dir, "ingest", table, results)
    run = run_path(spark, f"ingest_{table}", data_dir)
    loaded = (accepted.groupBy("scenario", "member").agg(F.count(F.lit(1)).alias("n_rows"))
              .withColumn("loaded_at", F.current_timestamp()))
    write_concurrently(lambda: write_partitioned(accepted, path, ["scenario", "year"]),
                       lambda: write_table(quarantined, run + "/quarantine"),
                       lambda: write_table(loaded, run + "/load_log"))
    for r in spark.read.parquet(run + "/load_log").orderBy("scenario", "member").toLocalIterator():
        log.info("%s: %d rows loaded from %s", r["scenario"], r["n_rows"], r["member"])
    loaded_years = accepted.select("scenario", "year").distinct()
    stored = read_back(spark, path, SCHEMAS[table])
    return stored.join(loaded_years, ["scenario", "year"], "left_semi").select(*SCHEMAS[table].fieldNames())


def ingest_region_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, rerunnable load of the regional results (partitioned by scenario and year)."""
    return ingest_results(spark, data_dir, "region")


def ingest_plant_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, rerunnable load of the plant results (partitioned by scenario and year)."""
    return ingest_results(spark, data_dir, "plant")


def upsert_results(spark: SparkSession, data_dir: str, kind: str, batch: DataFrame | None = None) -> DataFrame:
    """Merge result rows into the stored latest-delivery table by key.

    The table is partitioned by scenario and year (both part of the key). Stored rows of the
    scenario-years in the batch are merged with the batch by the same latest-wins rule (an order-free
    maximum), materialised in the shared checkpoint folder to cut the read of the table out of the plan,
    and written back over those partitions only, so a rerun file rewrites one scenario-year. Merging the
    same rows again, or files in another order, leaves the table as it is.
    """
    table = _KIND_TABLE[kind]
    rows = batch if batch is not None else getattr(Tables(spark, data_dir), table)
    path = _kept_table(spark, data_dir, "upsert", table, batch)
    incoming = ops.latest_rows(rows, kind)
    schema = incoming.schema
    touched = incoming.select("scenario", "year").distinct()
    stored = read_back(spark, path, schema).join(touched, ["scenario", "year"], "left_semi")
    merged = ops.latest_rows(stored.unionByName(incoming), kind)
    merged = cut_lineage(merged)
    write_partitioned(merged, path, ["scenario", "year"])
    return read_back(spark, path, schema).select(*schema.fieldNames())


def upsert_region_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional results with each hour holding its latest delivered values."""
    return upsert_results(spark, data_dir, "region")


def upsert_plant_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant results with each plant-hour holding its latest delivered values."""
    return upsert_results(spark, data_dir, "plant")
