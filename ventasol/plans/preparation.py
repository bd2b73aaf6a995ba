"""Preparation jobs: capacity-factor files to per-plant hourly model input for every weather scenario."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventasol.operators import profiles as ops
from ventasol.session import cut_lineage, run_path
from ventasol.sinks.writers import (natural_key, write_concurrently, write_csv, write_model_input, write_table,
                                    write_wide_matrix)
from ventasol.sources.files import read_capacity_factor_files, source_file_name
from ventasol.sources.tables import Tables

log = logging.getLogger(__name__)

TARGET_YEAR = ops.DEFAULT_TARGET_YEAR

# ---------------------------------------------------------------- SQL statements of the queries (DuckDB)

_FILE_PATTERN = ("([A-Z0-9]+)_CapacityFactors_(CSP_noStorage_0h_dispatched|CSP_noStorage|LFSolarPV|"
                 "Solar PV farm|Wind_Onshore|Wind_Offshore)_([0-9]{4})")

_TECH_CODE = """CASE {c} WHEN 'LFSolarPV' THEN 'pv' WHEN 'Solar PV farm' THEN 'pv' WHEN 'CSP_noStorage' THEN 'csp'
  WHEN 'CSP_noStorage_0h_dispatched' THEN 'csp' WHEN 'Wind_Onshore' THEN 'wind_on'
  WHEN 'Wind_Offshore' THEN 'wind_off' ELSE {c} END"""

_MANIFEST_CTE = f"""
stems AS (SELECT file_name, substr(file_name, 1, length(file_name) - 4) AS stem
          FROM (SELECT DISTINCT file_name FROM cf_cells) WHERE lower(right(file_name, 4)) = '.csv'),
manifest AS (
  SELECT file_name, regexp_extract(stem, '^{_FILE_PATTERN}$', 1) AS zone,
         regexp_extract(stem, '^{_FILE_PATTERN}$', 2) AS tech_raw,
         {_TECH_CODE.format(c="regexp_extract(stem, '^" + _FILE_PATTERN + "$', 2)")} AS tech,
         CAST(regexp_extract(stem, '^{_FILE_PATTERN}$', 3) AS INTEGER) AS target_year
  FROM stems WHERE regexp_full_match(stem, '{_FILE_PATTERN}'))
"""

_PAIRS_CTE = """
pairs AS (
  SELECT DISTINCT zone, technology FROM (
    SELECT unnest(source_zones) AS zone, technology, kwid, kwid_shape_a FROM zone_links)
  WHERE zone IS NOT NULL AND CASE
    WHEN technology IN ('Wind_Onshore', 'Wind_Offshore') THEN kwid_shape_a IS NOT NULL
    WHEN technology IN ('LFSolarPV', 'Solar PV farm', 'CSP_noStorage', 'CSP_noStorage_0h_dispatched')
      THEN kwid IS NOT NULL
    ELSE TRUE END)
"""

_SELECTED_CTE = _MANIFEST_CTE + "," + _PAIRS_CTE + f""",
selected AS (
  SELECT m.file_name, m.zone, m.tech_raw AS technology, m.target_year FROM manifest m
  WHERE m.target_year = {TARGET_YEAR}
    AND EXISTS (SELECT 1 FROM pairs p WHERE p.zone = m.zone AND p.technology = m.tech_raw))
"""

_NUMBER = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
           "THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_LABEL = "regexp_replace(trim({c}), '^([0-9]+)\\.0$', '\\1')"

_ZONE_SERIES_CTE = _SELECTED_CTE + f""",
zs AS (
  SELECT s.technology, s.zone, {_LABEL.format(c='c.scenario')} AS scenario, c.row_no AS hour,
         min(round_even((1 - {_NUMBER.format(c='c.value')}) * 10000, 0) / 10000) AS unavailability,
         max(s.target_year) AS target_year
  FROM cf_cells c JOIN selected s ON s.file_name = c.file_name
  GROUP BY s.zone, s.technology, 3, c.row_no)
"""

FILE_MANIFEST_SQL = "WITH " + _MANIFEST_CTE + "SELECT * FROM manifest"

NEEDED_ZONE_TECH_PAIRS_SQL = "WITH " + _PAIRS_CTE + "SELECT zone, technology FROM pairs"

SELECT_RELEVANT_FILES_SQL = "WITH " + _SELECTED_CTE + "SELECT * FROM selected"

MISSING_SOURCE_ZONES_SQL = "WITH " + _MANIFEST_CTE + "," + _PAIRS_CTE + f"""
SELECT technology, list_sort(list(DISTINCT zone)) AS zones FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM manifest m WHERE m.target_year = {TARGET_YEAR}
                  AND m.zone = p.zone AND m.tech_raw = p.technology)
GROUP BY technology
"""

CAPACITY_FACTOR_LONG_SQL = "WITH " + _MANIFEST_CTE + f"""
SELECT c.file_name, m.zone, m.tech, m.target_year, {_LABEL.format(c='c.scenario')} AS scenario,
       c.row_no AS hour, {_NUMBER.format(c='c.value')} AS capacity_factor
FROM (SELECT DISTINCT * FROM cf_cells) c JOIN manifest m ON m.file_name = c.file_name
"""

CF_CELL_QUARANTINE_SQL = "WITH " + _MANIFEST_CTE + f"""
, c AS (SELECT DISTINCT * FROM cf_cells),
k AS (SELECT c.file_name, trim(c.scenario) AS scenario, c.row_no AS hour, c.value,
             {_NUMBER.format(c='c.value')} AS v,
             coalesce(regexp_full_match(trim(c.value), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) AS ok
      FROM c JOIN manifest m ON m.file_name = c.file_name)
SELECT file_name, scenario, hour, value,
       CASE WHEN NOT ok THEN 'not_a_number' ELSE 'out_of_range' END AS reason
FROM k WHERE NOT ok OR v < 0 OR v > 1
"""

ZONE_UNAVAILABILITY_SQL = "WITH " + _ZONE_SERIES_CTE + f"""
SELECT {_TECH_CODE.format(c='technology')} || '_' || CAST(target_year AS VARCHAR) || '_' || zone AS profile,
       zone, technology, scenario, hour, unavailability
FROM zs
"""

_REGION_CTE = _ZONE_SERIES_CTE + """,
pz AS (SELECT DISTINCT zone, technology FROM zs),
e0 AS (SELECT region, technology, unnest(zones) AS z, unnest(range(0, len(zones))) AS pos
       FROM zone_links WHERE coalesce(len(zones), 0) >= 2),
e AS (SELECT region, e0.technology, pos, z.zone AS zone, z.weight AS weight FROM e0
      WHERE EXISTS (SELECT 1 FROM pz WHERE pz.zone = z.zone AND pz.technology = e0.technology)),
er AS (SELECT region, technology, count(*) AS n_present, min(pos) AS first_pos FROM e GROUP BY 1, 2),
terms AS (SELECT e.region, e.technology, zs.scenario, zs.hour, e.pos, er.first_pos, er.n_present,
                 e.weight * zs.unavailability AS term
          FROM e JOIN er ON er.region = e.region AND er.technology = e.technology
          JOIN zs ON zs.zone = e.zone AND zs.technology = e.technology),
weighted AS (
  SELECT region, technology, scenario, hour,
         CASE WHEN count(*) = max(n_present) AND count(term) = max(n_present)
              THEN round_even(list_reduce(list(term ORDER BY pos), lambda a, b: a + b) * 10000, 0) / 10000
         END AS unavailability
  FROM terms GROUP BY 1, 2, 3, 4 HAVING bool_or(pos = first_pos)),
single AS (
  SELECT l.region, l.technology, zs.scenario, zs.hour, zs.unavailability
  FROM zone_links l JOIN zs ON zs.zone = l.source_zones[1] AND zs.technology = l.technology
  WHERE len(l.source_zones) = 1 AND coalesce(len(l.zones), 0) <= 1),
rp AS (SELECT * FROM weighted UNION ALL SELECT * FROM single)
"""

REGION_PROFILES_SQL = "WITH " + _REGION_CTE + "SELECT * FROM rp"

_NUMBER_COMMA = ("CASE WHEN regexp_full_match(replace(trim({c}), ',', '.'), "
                 "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
                 "THEN TRY_CAST(replace(trim({c}), ',', '.') AS DOUBLE) END")

_KNOTS_CTE = f"""
cp AS (SELECT tech, row_no, {_NUMBER_COMMA.format(c='a_text')} AS a, {_NUMBER_COMMA.format(c='b_text')} AS b
       FROM curve_points),
cq AS (SELECT *, min(a) OVER (PARTITION BY tech ORDER BY row_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
       FROM cp WHERE a IS NOT NULL AND b IS NOT NULL),
knots AS (SELECT tech, a, b FROM cq WHERE pm IS NULL OR a < pm)
"""

MONOTONE_CURVES_SQL = "WITH " + _KNOTS_CTE + "SELECT * FROM knots"

_SHAPE_B_CTE = _REGION_CTE + "," + _KNOTS_CTE + """,
w AS (SELECT *, CASE technology WHEN 'Wind_Onshore' THEN 'wind_on' ELSE 'wind_off' END AS tech
      FROM rp WHERE technology IN ('Wind_Onshore', 'Wind_Offshore')),
lo AS (SELECT w.*, k.a AS lo_a, k.b AS lo_b FROM w ASOF LEFT JOIN knots k
       ON k.tech = w.tech AND w.unavailability >= k.a),
hi AS (SELECT lo.*, k.a AS hi_a, k.b AS hi_b FROM lo ASOF LEFT JOIN
       (SELECT tech, -a AS na, a, b FROM knots) k ON k.tech = lo.tech AND -lo.unavailability >= k.na),
sb AS (SELECT region, technology, scenario, hour, unavailability AS unavailability_a,
              CASE WHEN unavailability IS NULL THEN NULL
                   WHEN lo_a IS NULL THEN hi_b WHEN hi_a IS NULL THEN lo_b
                   WHEN hi_a - unavailability < unavailability - lo_a THEN hi_b ELSE lo_b END AS unavailability_b
       FROM hi)
"""

SHAPE_B_PROFILES_SQL = "WITH " + _SHAPE_B_CTE + "SELECT * FROM sb"

ZONE_WEIGHTS_FLAT_SQL = """
SELECT region, technology, CAST(pos AS INTEGER) AS position, z.zone AS zone, z.capacity AS capacity, z.weight AS weight
FROM (SELECT region, technology, unnest(zones) AS z, unnest(range(1, len(zones) + 1)) AS pos
      FROM zone_links WHERE zones IS NOT NULL)
UNION ALL
SELECT region, technology, CAST(pos AS INTEGER), zone, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM (SELECT region, technology, unnest(source_zones) AS zone, unnest(range(1, len(source_zones) + 1)) AS pos
      FROM zone_links WHERE zones IS NULL)
"""

REGION_SHAPE_PLANTS_SQL = f"""
SELECT region, technology, {_TECH_CODE.format(c='technology')} AS tech, CAST(NULL AS VARCHAR) AS shape,
       kwid AS plant_id FROM zone_links WHERE kwid IS NOT NULL
UNION ALL SELECT region, technology, {_TECH_CODE.format(c='technology')}, 'a', kwid_shape_a
FROM zone_links WHERE kwid_shape_a IS NOT NULL
UNION ALL SELECT region, technology, {_TECH_CODE.format(c='technology')}, 'b', kwid_shape_b
FROM zone_links WHERE kwid_shape_b IS NOT NULL
"""

_SHAPE = ("regexp_replace(CASE WHEN lower(trim({c})) IN ('', 'nan') THEN NULL ELSE lower(trim({c})) END, "
          "'^shape_', '')")

PLANT_MAPPING_CLEAN_SQL = f"""
SELECT region, technology, kwid, {_SHAPE.format(c='shapetype')} AS shape, CAST(regid AS INTEGER) AS regid, tech_abb
FROM plant_map
"""

PLANT_PROFILES_SQL = "WITH " + _SHAPE_B_CTE + f""",
series AS (
  SELECT region, {_TECH_CODE.format(c='technology')} AS code, 'a' AS kind, scenario, hour, unavailability FROM rp
  UNION ALL
  SELECT region, {_TECH_CODE.format(c='technology')}, 'b', scenario, hour, unavailability_b FROM sb),
hb AS (SELECT DISTINCT region, code FROM series WHERE kind = 'b'),
mp AS (SELECT kwid, region, tech_abb, {_SHAPE.format(c='shapetype')} AS shape FROM plant_map),
rk AS (SELECT mp.*, CASE WHEN shape = 'a' THEN 'a' WHEN shape = 'b' THEN 'b'
                         WHEN shape IS NULL THEN CASE WHEN hb.region IS NOT NULL THEN 'b' ELSE 'a' END END AS kind
       FROM mp LEFT JOIN hb ON hb.region = mp.region AND hb.code = mp.tech_abb)
SELECT rk.kwid, rk.region, rk.tech_abb, rk.shape, s.scenario, s.hour, s.unavailability
FROM rk JOIN series s ON s.region = rk.region AND s.code = rk.tech_abb AND s.kind = rk.kind
"""

COVERAGE_REPORT_SQL = "WITH " + _SELECTED_CTE + """
SELECT DISTINCT 'missing_zone' AS kind, region, technology, z.zone AS zone,
       CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS VARCHAR) AS scenario
FROM (SELECT region, technology, unnest(zones) AS z FROM zone_links WHERE coalesce(len(zones), 0) >= 2) e
WHERE NOT EXISTS (SELECT 1 FROM selected s WHERE s.zone = e.z.zone AND s.technology = e.technology)
UNION ALL
SELECT DISTINCT 'no_weights', region, technology, NULL, NULL, NULL FROM zone_links
WHERE len(source_zones) >= 2 AND coalesce(len(zones), 0) <= 1
UNION ALL
SELECT 'no_numeric', NULL, NULL, NULL, c.file_name, trim(c.scenario)
FROM cf_cells c JOIN selected s ON s.file_name = c.file_name
GROUP BY c.file_name, trim(c.scenario)
HAVING NOT bool_or(coalesce(regexp_full_match(trim(c.value), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'), false))
"""

SELECT_SCENARIOS_SQL = f"""
SELECT {_LABEL.format(c='scenario')} AS label, count(*) AS n_cells FROM cf_cells
WHERE {_LABEL.format(c='scenario')} IN ({', '.join(f"'WS{i}'" for i in range(1, 37))})
GROUP BY 1
"""

EXPORT_MODEL_INPUT_SQL = """
SELECT scenario, CAST(1003 AS INTEGER) AS VARID, plant_id AS KWID, hour AS PKTNR,
       round_even(unavailability * 10000, 0) / 10000 AS REVNV, CAST(NULL AS VARCHAR) AS RID
FROM model_inputs WHERE version = 'new'
"""

# ---------------------------------------------------------------- stages


class Stages:
    """The stages of the preparation over one input folder, defined lazily and built once each.

    The zone series feeds the region series, which feeds the shape-B remap and the plant series, so a
    plan that inlined them would recompute the cell aggregation several times. Stages that later stages
    read more than once are materialised in the shared checkpoint folder the first time they are used.
    """

    def __init__(self, tables: Tables, target_year: int = TARGET_YEAR, reuse_regions: bool = False):
        self.t = tables
        self.target_year = target_year
        self.reuse_regions = reuse_regions
        self._built: dict[str, DataFrame] = {}

    def _once(self, name: str, build, materialise: bool = False) -> DataFrame:
        if name not in self._built:
            df = build()
            self._built[name] = cut_lineage(df) if materialise else df
        return self._built[name]

    @property
    def cells(self) -> DataFrame:
        return self.t.cf_cells

    @property
    def manifest(self) -> DataFrame:
        return self._once("manifest", lambda: ops.file_manifest(self.cells))

    @property
    def pairs(self) -> DataFrame:
        return self._once("pairs", lambda: ops.needed_pairs(self.t.zone_links))

    @property
    def selected(self) -> DataFrame:
        return self._once("selected", lambda: ops.select_relevant_files(self.manifest, self.pairs, self.target_year))

    @property
    def chosen(self) -> DataFrame:
        return self._once("chosen", lambda: ops.selected_cells(self.cells, self.pairs, self.target_year))

    @property
    def zones(self) -> DataFrame:
        return self._once("zones", lambda: ops.zone_unavailability(self.chosen), materialise=True)

    @property
    def regions(self) -> DataFrame:
        return self._once("regions", lambda: ops.region_profiles(self.zones, self.t.zone_links),
                          materialise=self.reuse_regions)

    @property
    def knots(self) -> DataFrame:
        return self._once("knots", lambda: ops.monotone_curves(self.t.curve_points))

    @property
    def shape_b(self) -> DataFrame:
        return self._once("shape_b", lambda: ops.shape_b_profiles(self.regions, self.knots), materialise=True)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def _stages(t: Tables, target_year: int = TARGET_YEAR, reuse_regions: bool = False) -> Stages:
    return Stages(t, target_year, reuse_regions)


def zone_series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone unavailability of the selected files, computed lazily without writing."""
    return _stages(Tables(spark, data_dir))["zones"]


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recognised capacity-factor files with zone, technology and target year."""
    return ops.file_manifest(Tables(spark, data_dir).cf_cells)


def needed_zone_tech_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(zone, technology) source pairs the region mapping needs."""
    return ops.needed_pairs(Tables(spark, data_dir).zone_links)


def select_relevant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection stage: needed files of the target year; the missing pairs are written as a report."""
    s = _stages(Tables(spark, data_dir))
    write_table(ops.missing_sources(s["manifest"], s["pairs"]),
                run_path(spark, "select_relevant_files", data_dir) + "/missing_source_zones")
    return s["selected"]


def missing_source_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per technology, needed source zones without a file of the target year."""
    s = _stages(Tables(spark, data_dir))
    return ops.missing_sources(s["manifest"], s["pairs"])


def capacity_factor_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recognised capacity-factor file as one typed long table of cells."""
    return ops.capacity_factor_long(Tables(spark, data_dir).cf_cells)


def cf_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that are not numbers or lie outside 0 to 1."""
    return ops.quarantine_cells(Tables(spark, data_dir).cf_cells)


def zone_unavailability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complement stage: unavailability series per zone, technology and scenario, written per series."""
    zones = _stages(Tables(spark, data_dir)).zones
    # one series set per zone and raw technology; each is bounded by hours x scenarios
    write_table(zones.repartition("zone", "technology"),
                run_path(spark, "zone_unavailability", data_dir) + "/series", partition_by=["zone", "technology"])
    return zones


def region_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine stage: region series from weighted or single source zones.

    Weighted zones without a series (skipped in the sums) are written as a report.
    """
    t = Tables(spark, data_dir)
    s = _stages(t)
    write_table(ops.absent_weighted_zones(t.zone_links, s.selected),
                run_path(spark, "region_profiles", data_dir) + "/absent_weighted_zones")
    return s.regions


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent weighted zones, mappings without weights and series without any number."""
    t = Tables(spark, data_dir)
    s = _stages(t)
    return ops.coverage_report(t.zone_links, s["selected"], s["chosen"])


def monotone_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly monotone knots of each wind lookup curve."""
    return ops.monotone_curves(Tables(spark, data_dir).curve_points)


def shape_b_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap stage: wind region series converted to shape B, written per region and technology."""
    shape_b = _stages(Tables(spark, data_dir), reuse_regions=True).shape_b
    write_table(shape_b.repartition("region", "technology"),
                run_path(spark, "shape_b_profiles", data_dir) + "/series", partition_by=["region", "technology"])
    return shape_b


def zone_weights_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region mapping as one row per region, technology and listed zone."""
    return ops.zone_weights_flat(Tables(spark, data_dir).zone_links)


def region_shape_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plant id receiving each region, technology and shape series."""
    return ops.region_shape_plants(Tables(spark, data_dir).zone_links)


def plant_mapping_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked plant mapping with normalised shape labels."""
    return ops.plant_mapping_clean(Tables(spark, data_dir).as_stored("plant_map"))


def plant_series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series of every plant-mapping row, without writing a report."""
    t = Tables(spark, data_dir)
    s = _stages(t, reuse_regions=True)
    return ops.plant_profiles(ops.plant_mapping_clean(t.as_stored("plant_map")), s["regions"], s["shape_b"])


def plant_labels(spark: SparkSession, data_dir: str, year: int = TARGET_YEAR) -> DataFrame:
    """One name per plant id of the mapping, after its zone and shape, and how often the id is listed.

    Where an id is listed several times the last row of the mapping file counts, however the file is read.
    """
    stored = Tables(spark, data_dir).as_stored("plant_map")
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    names = {c.strip().lower(): c for c in stored.columns}
    return ops.plant_labels(stored.select(*[F.col(f"`{names[c]}`").alias(c) for c in ("kwid", "region", "shapetype")],
                                          place.alias("place")), year)


def plant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plant-mapping row with its region series; rows without one are written as a report."""
    t = Tables(spark, data_dir)
    s = _stages(t, reuse_regions=True)
    mapping = ops.plant_mapping_clean(t.as_stored("plant_map"))
    series = ops.plant_profiles(mapping, s["regions"], s["shape_b"])
    write_table(ops.mapping_without_series(mapping, s["regions"], s["shape_b"]),
                run_path(spark, "plant_profiles", data_dir) + "/unmatched_mapping_rows")
    return series


def select_scenarios(spark: SparkSession, data_dir: str, spec=36) -> DataFrame:
    """Chosen scenario labels found among the cell headers, with their cell counts."""
    return ops.select_scenarios(Tables(spark, data_dir).cf_cells, spec)


def export_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stage: the ``new`` model input written as one headed CSV per scenario."""
    mi = Tables(spark, data_dir).model_inputs.where(F.col("version") == "new")
    rows = ops.model_input_rows(mi, plant_col="plant_id")
    write_model_input(rows, run_path(spark, "export_model_input", data_dir) + "/model_input")
    return rows


def profile_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone series as wide matrices (hour x scenario) per profile; returns the per-hour scenario maps."""
    zones = _stages(Tables(spark, data_dir)).zones
    # Two raw technologies can share a profile name; the lower unavailability of each hour then stands for both.
    zones = zones.groupBy("profile", "scenario", "hour").agg(F.min("unavailability").alias("unavailability"))
    labels = sorted((r[0] for r in zones.select("scenario").distinct().collect()), key=natural_key)
    write_wide_matrix(zones, run_path(spark, "profile_matrix_export", data_dir) + "/matrices", by="profile",
                      row="hour", column="scenario", value="unavailability", labels=labels)
    return (zones.groupBy("profile", "hour")
            .agg(F.map_from_entries(F.collect_list(F.struct("scenario", "unavailability"))).alias("values")))


def prepare_model_input(spark: SparkSession, data_dir: str, scenarios=None,
                        target_year: int = TARGET_YEAR) -> DataFrame:
    """Whole preparation job: capacity-factor cells to per-plant model input for every weather scenario.

    ``scenarios`` restricts the run to a choice of them (see ``scenario_choice``).

    Stages: file manifest and needed pairs, selection, zone unavailability, weighted and single-zone
    region series, monotone curves and the shape-B remap, plant series by mapping row, scenario choice
    and the five-column model layout, written as one CSV per scenario. Reports of the run: missing
    source zones, coverage gaps, mapping rows without a series and a count of outputs per stage.
    """
    t = Tables(spark, data_dir)
    s = _stages(t, target_year, reuse_regions=True)
    mapping = ops.plant_mapping_clean(t.as_stored("plant_map"))
    series = ops.plant_profiles(mapping, s["regions"], s["shape_b"])
    if scenarios is not None:
        series = series.where(F.col("scenario").isin(ops.scenario_choice(scenarios)))
    rows = cut_lineage(ops.model_input_rows(series))
    out = run_path(spark, "prepare_model_input", data_dir)
    summary = (s["selected"].select(F.lit("selected_files").alias("stage"), F.lit(1).alias("n"))
               .unionByName(rows.select(F.lit("model_input_rows").alias("stage"), F.lit(1).alias("n")))
               .unionByName(rows.select("scenario").distinct().select(F.lit("scenarios_written").alias("stage"),
                                                                       F.lit(1).alias("n")))
               .groupBy("stage").agg(F.sum("n").alias("count")))
    write_concurrently(
        lambda: write_model_input(rows, out + "/model_input"),
        lambda: write_table(ops.missing_sources(s["manifest"], s["pairs"], target_year),
                            out + "/missing_source_zones"),
        lambda: write_table(ops.coverage_report(t.zone_links, s["selected"], s["chosen"]), out + "/coverage_report"),
        lambda: write_table(ops.mapping_without_series(mapping, s["regions"], s["shape_b"], target_year),
                            out + "/unmatched_mapping_rows"),
        lambda: write_csv(summary, out + "/stage_summary", single_file=True))
    log.info("model input written to %s", out)
    return rows


def profiles_from_files(spark: SparkSession, files: str, data_dir: str, target_year: int = TARGET_YEAR) -> DataFrame:
    """Unavailability series from the capacity-factor CSV files under ``files``, of both dataset editions.

    Keeps the files of the target year whose zone and technology the region mapping needs; returns one row per edition,
    zone, technology, scenario and hour. Reports of the run: needed zones without a file, per edition, and files that
    gave no series because their name isn't known or they hold no data lines.
    """
    pairs = ops.needed_pairs(Tables(spark, data_dir).zone_links)
    cells = read_capacity_factor_files(spark, files)
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(files)
              .select(source_file_name()).distinct())
    named = cut_lineage(listed.select("file_name", ops.parse_source_name(F.col("file_name")).alias("p"))
                        .select("file_name", "p.*"))
    wanted = named.where(F.col("target_year") == target_year).join(F.broadcast(pairs), ["zone", "technology"], "left_semi")
    series = cut_lineage(ops.edition_unavailability(cells, wanted.drop("target_year")))

    absent = (pairs.withColumn("edition", F.explode(F.array(F.lit(2023), F.lit(2024))))
              .join(wanted.select("edition", "zone", "technology"), ["edition", "zone", "technology"], "left_anti"))
    without_lines = named.join(cells.select("file_name").distinct(), "file_name", "left_anti").where("edition is not null")
    unread = (named.where("edition is null").select("file_name", F.lit("unknown name").alias("problem"))
              .union(without_lines.select("file_name", F.lit("no data lines"))))
    run = run_path(spark, "profiles_from_files", data_dir)
    write_concurrently(lambda: write_table(absent, run + "/missing_source_zones"),
                       lambda: write_table(unread, run + "/unread_files"))
    return series
