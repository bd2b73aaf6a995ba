"""Version comparison jobs over exported model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventasol.operators import versions as ops
from ventasol.session import cut_lineage, run_path
from ventasol.sinks.writers import write_concurrently, write_table
from ventasol.sources.tables import Tables

MERGE_VERSIONS_SQL = """
SELECT DISTINCT scenario, variant_id, plant_id, hour, unavailability, rid
FROM model_inputs WHERE version IN ('old', 'old_beta')
"""

_PAIRS_CTE = """
pn AS (SELECT plant_id, plant_name, lower(trim(plant_name)) AS norm FROM plants WHERE plant_name IS NOT NULL),
tw AS (SELECT norm, max(plant_id) AS plant_id_b FROM pn GROUP BY norm),
pairs AS (SELECT a.plant_id AS plant_id_a, a.plant_name AS name_a, tw.plant_id_b, b.plant_name AS name_b
          FROM pn a JOIN tw ON tw.norm = replace(a.norm, '_shape_a', '_shape_b')
          JOIN pn b ON b.plant_id = tw.plant_id_b
          WHERE contains(a.norm, '_shape_a'))
"""

SHAPE_PAIRS_SQL = "WITH " + _PAIRS_CTE + "SELECT plant_id_a, name_a, plant_id_b, name_b FROM pairs"

VERSION_KEY_OVERLAP_SQL = """
WITH o AS (SELECT DISTINCT plant_id FROM model_inputs WHERE version IN ('old', 'old_beta')),
n AS (SELECT DISTINCT plant_id FROM model_inputs WHERE version = 'new'),
b AS (SELECT coalesce(o.plant_id, n.plant_id) AS plant_id,
             CASE WHEN o.plant_id IS NOT NULL AND n.plant_id IS NOT NULL THEN 'both'
                  WHEN o.plant_id IS NOT NULL THEN 'only_old' ELSE 'only_new' END AS side
      FROM o FULL OUTER JOIN n ON o.plant_id = n.plant_id)
SELECT b.plant_id, b.side, coalesce(p.plant_name, 'KWID_' || CAST(b.plant_id AS VARCHAR) || '_unbekannt') AS name
FROM b LEFT JOIN plants p ON p.plant_id = b.plant_id
"""

_STATUS_CTE = """
o AS (SELECT DISTINCT scenario, variant_id, plant_id, hour, unavailability, rid
      FROM model_inputs WHERE version IN ('old', 'old_beta')),
n AS (SELECT DISTINCT scenario, variant_id, plant_id, hour, unavailability, rid
      FROM model_inputs WHERE version = 'new'),
tagged AS (SELECT *, 1 AS side FROM o UNION ALL SELECT *, 2 AS side FROM n),
r AS (SELECT plant_id, bit_or(side) AS sides FROM tagged
      GROUP BY scenario, variant_id, plant_id, hour, unavailability, rid),
st AS (SELECT plant_id, CASE WHEN bit_or(sides) = 1 THEN 'Only in OLD' WHEN bit_or(sides) = 2 THEN 'Only in NEW'
                             WHEN min(sides) = 3 THEN 'Match' ELSE 'Different' END AS status
       FROM r GROUP BY plant_id)
"""

VERSION_DIFF_STATUS_SQL = "WITH " + _STATUS_CTE + "SELECT plant_id, status FROM st"

MODEL_INPUT_FULL_LOAD_HOURS_SQL = """
SELECT version, scenario, plant_id, count(*) AS n_hours,
       coalesce(sum(unavailability), 0) AS sum_unavailability,
       8760 - coalesce(sum(unavailability), 0) AS full_load_hours
FROM model_inputs GROUP BY 1, 2, 3
"""

_SWAPPED_CTE = _PAIRS_CTE + """,
pm AS (SELECT plant_id, max(partner_id) AS partner_id FROM (
         SELECT plant_id_a AS plant_id, plant_id_b AS partner_id FROM pairs
         UNION ALL SELECT plant_id_b, max(plant_id_a) FROM pairs GROUP BY plant_id_b) GROUP BY plant_id),
o AS (SELECT DISTINCT scenario, variant_id, plant_id, hour, unavailability, rid
      FROM model_inputs WHERE version IN ('old', 'old_beta')),
n AS (SELECT DISTINCT scenario, variant_id, plant_id, hour, unavailability, rid
      FROM model_inputs WHERE version = 'new'),
os AS (SELECT o.scenario, o.variant_id, coalesce(pm.partner_id, o.plant_id) AS plant_id, o.hour,
              o.unavailability, o.rid FROM o LEFT JOIN pm ON pm.plant_id = o.plant_id),
t1 AS (SELECT *, 1 AS side FROM o UNION ALL SELECT *, 2 AS side FROM n),
t2 AS (SELECT *, 1 AS side FROM os UNION ALL SELECT *, 2 AS side FROM n),
r1 AS (SELECT plant_id, bit_or(side) AS sides FROM t1
       GROUP BY scenario, variant_id, plant_id, hour, unavailability, rid),
r2 AS (SELECT plant_id, bit_or(side) AS sides FROM t2
       GROUP BY scenario, variant_id, plant_id, hour, unavailability, rid),
s1 AS (SELECT plant_id, CASE WHEN bit_or(sides) = 1 THEN 'Only in OLD' WHEN bit_or(sides) = 2 THEN 'Only in NEW'
                             WHEN min(sides) = 3 THEN 'Match' ELSE 'Different' END AS status FROM r1 GROUP BY plant_id),
s2 AS (SELECT plant_id, CASE WHEN bit_or(sides) = 1 THEN 'Only in OLD' WHEN bit_or(sides) = 2 THEN 'Only in NEW'
                             WHEN min(sides) = 3 THEN 'Match' ELSE 'Different' END AS status FROM r2 GROUP BY plant_id)
"""

DIFF_STATUS_COUNTS_SQL = "WITH " + _SWAPPED_CTE + """
SELECT 'before' AS phase, status, count(*) AS n_plants FROM s1 GROUP BY status
UNION ALL SELECT 'after', status, count(*) FROM s2 GROUP BY status
"""

COMPARE_VERSIONS_SQL = "WITH " + _SWAPPED_CTE + """
SELECT s1.plant_id,
       coalesce(p.plant_name, 'KWID_' || CAST(s1.plant_id AS VARCHAR) || '_unbekannt') AS name,
       s1.status AS status_before, pm.partner_id,
       CASE WHEN pm.partner_id IS NULL THEN '-'
            ELSE coalesce(q.plant_name, 'KWID_' || CAST(pm.partner_id AS VARCHAR) || '_unbekannt') END AS partner_name,
       coalesce(s2.status, '-') AS partner_status_after
FROM s1 LEFT JOIN pm ON pm.plant_id = s1.plant_id
LEFT JOIN s2 ON s2.plant_id = pm.partner_id
LEFT JOIN plants p ON p.plant_id = s1.plant_id
LEFT JOIN plants q ON q.plant_id = pm.partner_id
"""


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    mi = t.model_inputs
    return ops.version_rows(mi, ops.OLD_VERSIONS), ops.version_rows(mi, ops.NEW_VERSIONS), t.plants


def merge_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partial old exports merged into one old version without fully repeated rows."""
    return ops.merge_versions(Tables(spark, data_dir).model_inputs)


def shape_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shape-A plant with its shape-B twin, matched by name."""
    return ops.shape_pairs(Tables(spark, data_dir).plants)


def version_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant ids only in the old export, only in the new one, or in both."""
    old, new, plants = _sides(spark, data_dir)
    return ops.key_overlap(old, new, plants)


def version_diff_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: Match, Different, Only in OLD or Only in NEW between the old and new exports.

    The statuses are materialised once; the number of plants per status is written as a report.
    """
    old, new, _ = _sides(spark, data_dir)
    statuses = cut_lineage(ops.diff_status(old, new))
    write_table(statuses.groupBy("status").agg(F.count(F.lit(1)).alias("n_plants")),
                run_path(spark, "version_diff_status", data_dir) + "/status_counts")
    return statuses


def diff_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants per status before and after exchanging shape-A and shape-B ids in the old export."""
    old, new, plants = _sides(spark, data_dir)
    return ops.status_counts(old, new, plants)


def model_input_full_load_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load hours of each plant's series in each exported version."""
    return ops.full_load_hours_by_version(Tables(spark, data_dir).model_inputs)


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version comparison job: status of every plant before and after the shape-id exchange.

    The statuses of both phases come from one pass over the exports and are materialised once; the
    ordered report, the pair list and the status counts are written to a fresh run folder and the report
    is returned in report order.
    """
    old, new, plants = _sides(spark, data_dir)
    statuses = cut_lineage(ops.phase_status(old, new, ops.partner_map(ops.shape_pairs(plants)), plants))
    report = ops.swap_report(old, new, plants, statuses)
    out = run_path(spark, "compare_versions", data_dir)
    ordered = ops.order_report(report)
    write_concurrently(
        lambda: write_table(ordered.coalesce(1), out + "/report"),
        lambda: write_table(ops.shape_pairs(plants).orderBy("plant_id_a").coalesce(1), out + "/pairs"),
        lambda: write_table(ops.status_counts(old, new, plants, statuses), out + "/status_counts"))
    return ordered
