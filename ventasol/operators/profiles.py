"""Preparation: capacity-factor cells to zone, region and plant unavailability series.

The source files are held as one long table of cells (file, row, scenario header, text). Files become
rows of a manifest; zones, technologies and scenarios are columns, so every stage handles all files and
scenarios in one pass instead of one file at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventasol.functions import (decimal_number, is_decimal, profile_name, round_half_even, scenario_label,
                                shape_label, tech_code, zone_plant_label)
from ventasol.functions.columns import SOLAR_TECHS, WIND_TECHS, strip
from ventasol.operators.joins import few_rows, small_side

DEFAULT_TARGET_YEAR = 2033

# Technologies a capacity-factor file name may carry, longest alternatives first.
FILE_TECHS = ["CSP_noStorage_0h_dispatched", "CSP_noStorage", "LFSolarPV", "Solar PV farm", "Wind_Onshore",
              "Wind_Offshore"]
FILE_STEM_PATTERN = r"^([A-Z0-9]+)_CapacityFactors_(" + "|".join(FILE_TECHS) + r")_([0-9]{4})$"
EDITION_2023_PATTERN = r"^PECD_(LFSolarPV|Wind_Onshore|Wind_Offshore|CSP_noStorage)_([0-9]{4})_([A-Z0-9]+)_edition [\w.\- ]+$"
CSV_SUFFIX_PATTERN = r"(?i)\.csv$"

# Lookup-curve names of the wind technologies.
CURVE_OF_TECH = {"Wind_Onshore": "wind_on", "Wind_Offshore": "wind_off"}


# ---------------------------------------------------------------- files

def parse_file_name(name: F.Column) -> F.Column:
    """Zone, raw technology, code and target year of a capacity-factor file name; NULL if unrecognised.

    A name counts when it ends in ``.csv`` (any case) and its stem matches
    ``<zone>_CapacityFactors_<tech>_<year>`` exactly.
    """
    stem = F.when(name.rlike(CSV_SUFFIX_PATTERN), F.substring(name, F.lit(1), F.length(name) - 4))
    tech_raw = F.regexp_extract(stem, FILE_STEM_PATTERN, 2)
    parts = F.struct(F.regexp_extract(stem, FILE_STEM_PATTERN, 1).alias("zone"), tech_raw.alias("tech_raw"),
                     tech_code(tech_raw).alias("tech"),
                     F.regexp_extract(stem, FILE_STEM_PATTERN, 3).cast("int").alias("target_year"))
    return F.when(stem.rlike(FILE_STEM_PATTERN), parts)


def parse_source_name(name: F.Column) -> F.Column:
    """Edition, zone, raw technology and target year of a capacity-factor file of either dataset edition.

    Files of 2024 are named as ``parse_file_name`` reads them, those of 2023 ``PECD_<tech>_<year>_<zone>_edition <text>``.
    """
    stem = F.when(name.rlike(CSV_SUFFIX_PATTERN), F.substring(name, F.lit(1), F.length(name) - 4))
    part = lambda n: F.regexp_extract(stem, EDITION_2023_PATTERN, n)
    older = F.struct(F.lit(2023).alias("edition"), part(3).alias("zone"), part(1).alias("technology"),
                     part(2).cast("int").alias("target_year"))
    p = parse_file_name(name)
    newer = F.struct(F.lit(2024).alias("edition"), p["zone"].alias("zone"), p["tech_raw"].alias("technology"),
                     p["target_year"].alias("target_year"))
    return F.when(p.isNotNull(), newer).when(stem.rlike(EDITION_2023_PATTERN), older)


def edition_unavailability(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Hourly unavailability ``round4(1 - capacity factor)`` of the cells of ``files``, per edition.

    ``files`` (file_name, edition, zone, technology) is a counted list. Text that is not a decimal number gives NULL.
    """
    u = round_half_even(F.lit(1.0) - decimal_number("value"), 4)
    return (cells.join(few_rows(files), "file_name")
            .select("edition", "zone", "technology", scenario_label("scenario").alias("scenario"),
                    F.col("row_no").alias("hour"), u.alias("unavailability")))


def file_manifest(file_names: DataFrame) -> DataFrame:
    """One row per distinct recognised file name with its zone, technology and target year."""
    names = file_names.select("file_name").distinct()
    return (names.select("file_name", parse_file_name(F.col("file_name")).alias("p"))
            .where(F.col("p").isNotNull())
            .select("file_name", "p.zone", "p.tech_raw", "p.tech", "p.target_year"))


def recognised_cells(cf_cells: DataFrame) -> DataFrame:
    """Cells of recognised files with their file-name parts.

    File names are parsed once per distinct name; the resulting file list is materialised and broadcast
    when its measured row count is small (one row per file), so cells are matched by a hash lookup and a
    file holding a large share of all cells never lands in one task.
    """
    manifest = few_rows(file_manifest(cf_cells))
    return cf_cells.join(manifest, "file_name", "inner")


def needed_pairs(zone_links: DataFrame) -> DataFrame:
    """Distinct (zone, raw technology) pairs the region mapping needs.

    Wind rows need a shape-A plant id, solar and CSP rows a plant id; other technologies always take part.
    """
    tech = F.col("technology")
    takes_part = (F.when(tech.isin(*WIND_TECHS), F.col("kwid_shape_a").isNotNull())
                  .when(tech.isin(*SOLAR_TECHS), F.col("kwid").isNotNull())
                  .otherwise(F.lit(True)))
    return (zone_links.where(takes_part)
            .select(F.explode("source_zones").alias("zone"), "technology")
            .where(F.col("zone").isNotNull())
            .distinct())


def select_relevant_files(manifest: DataFrame, pairs: DataFrame,
                          target_year: int = DEFAULT_TARGET_YEAR) -> DataFrame:
    """Files of the target year whose (zone, raw technology) is needed."""
    files = manifest.where(F.col("target_year") == target_year)
    need = pairs.select("zone", F.col("technology").alias("tech_raw"))
    return (files.join(small_side(need), ["zone", "tech_raw"], "left_semi")
            .select("file_name", "zone", F.col("tech_raw").alias("technology"), "target_year"))


def missing_sources(manifest: DataFrame, pairs: DataFrame,
                    target_year: int = DEFAULT_TARGET_YEAR) -> DataFrame:
    """Per technology, the sorted needed zones without a file of the target year."""
    present = (manifest.where(F.col("target_year") == target_year)
               .select("zone", F.col("tech_raw").alias("technology")).distinct())
    missing = pairs.join(present, ["zone", "technology"], "left_anti")
    return missing.groupBy("technology").agg(F.array_sort(F.collect_set("zone")).alias("zones"))


# ---------------------------------------------------------------- cells

def capacity_factor_long(cf_cells: DataFrame) -> DataFrame:
    """Distinct cells of recognised files as typed rows; text that is not a decimal number gives NULL."""
    cells = recognised_cells(cf_cells.distinct())
    return cells.select("file_name", "zone", "tech", "target_year",
                        scenario_label("scenario").alias("scenario"),
                        F.col("row_no").alias("hour"),
                        decimal_number("value").alias("capacity_factor"))


def quarantine_cells(cf_cells: DataFrame) -> DataFrame:
    """Distinct cells of recognised files that are not numbers or lie outside [0, 1], with the reason."""
    cells = recognised_cells(cf_cells.distinct())
    number = decimal_number("value")
    reason = (F.when(~is_decimal("value"), "not_a_number")
              .when((number < 0) | (number > 1), "out_of_range"))
    return (cells.select("file_name", strip("scenario").alias("scenario"), F.col("row_no").alias("hour"),
                         "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def selected_cells(cf_cells: DataFrame, pairs: DataFrame, target_year: int = DEFAULT_TARGET_YEAR) -> DataFrame:
    """Cells of the files that ``select_relevant_files`` keeps: recognised, of the target year, needed.

    The selected file list is materialised and broadcast when its measured row count is small.
    """
    files = few_rows(select_relevant_files(file_manifest(cf_cells), pairs, target_year))
    cells = cf_cells.select("file_name", "row_no", "scenario", "value")
    return cells.join(files, "file_name", "inner")


def zone_unavailability(cells: DataFrame) -> DataFrame:
    """Hourly unavailability ``round4(1 - capacity factor)`` per zone, raw technology and scenario.

    ``cells`` are ``selected_cells``. Where one key still has several cells, the smallest value wins, NULL
    only when all are NULL. ``min`` ignores repeated cells, so no separate de-duplication pass is needed,
    and it combines map-side before the one shuffle on the hourly key.
    """
    u = round_half_even(F.lit(1.0) - decimal_number("value"), 4)
    keyed = cells.select("zone", "technology", "target_year", scenario_label("scenario").alias("scenario"),
                         F.col("row_no").alias("hour"), u.alias("u"))
    series = (keyed.groupBy("zone", "technology", "scenario", "hour")
              .agg(F.min("u").alias("unavailability"), F.max("target_year").alias("target_year")))
    return series.select(profile_name(tech_code("technology"), "target_year", "zone").alias("profile"),
                         "zone", "technology", "scenario", "hour", "unavailability")


def file_scenarios_without_numbers(cells: DataFrame) -> DataFrame:
    """(file, trimmed scenario header) of ``selected_cells`` in which no cell is a decimal number."""
    per = (cells.groupBy("file_name", strip("scenario").alias("scenario"))
           .agg(F.max(is_decimal("value").cast("int")).alias("any_number")))
    return per.where(F.col("any_number") == 0).select("file_name", "scenario")


# ---------------------------------------------------------------- mapping

def zone_weights_flat(zone_links: DataFrame) -> DataFrame:
    """One row per (region, technology, listed zone) with capacity, weight and 1-based position.

    ``zones`` is used when present, otherwise ``source_zones`` with NULL capacity and weight.
    """
    with_weights = (zone_links.where(F.col("zones").isNotNull())
                    .select("region", "technology", F.posexplode("zones").alias("pos", "entry"))
                    .select("region", "technology", (F.col("pos") + 1).alias("position"),
                            F.col("entry.zone").alias("zone"), F.col("entry.capacity").alias("capacity"),
                            F.col("entry.weight").alias("weight")))
    plain = (zone_links.where(F.col("zones").isNull())
             .select("region", "technology", F.posexplode("source_zones").alias("pos", "zone"))
             .select("region", "technology", (F.col("pos") + 1).alias("position"), "zone",
                     F.lit(None).cast("double").alias("capacity"), F.lit(None).cast("double").alias("weight")))
    return with_weights.unionByName(plain)


def region_shape_plants(zone_links: DataFrame) -> DataFrame:
    """Plant id receiving each (region, technology, shape) series; solar has no shape."""
    stacked = zone_links.select(
        "region", "technology",
        F.explode(F.array(
            F.struct(F.lit(None).cast("string").alias("shape"), F.col("kwid").alias("plant_id")),
            F.struct(F.lit("a").alias("shape"), F.col("kwid_shape_a").alias("plant_id")),
            F.struct(F.lit("b").alias("shape"), F.col("kwid_shape_b").alias("plant_id")))).alias("e"))
    return (stacked.where(F.col("e.plant_id").isNotNull())
            .select("region", "technology", tech_code("technology").alias("tech"), F.col("e.shape").alias("shape"),
                    F.col("e.plant_id").alias("plant_id")))


REQUIRED_MAPPING_COLUMNS = ("region", "technology", "kwid", "shapetype", "regid")


def plant_mapping_clean(plant_map: DataFrame) -> DataFrame:
    """Check the plant mapping's columns and normalise its shape labels.

    Column names are matched trimmed and lower-cased; a missing required column raises ``ValueError``
    before any data is read. Repeated rows stay (a repeated mapping row repeats a plant's series).
    """
    renamed = plant_map.toDF(*[c.strip().lower() for c in plant_map.columns])
    missing = [c for c in REQUIRED_MAPPING_COLUMNS if c not in renamed.columns]
    if missing:
        raise ValueError(f"plant mapping lacks required columns: {', '.join(missing)}")
    tech_abb = F.col("tech_abb") if "tech_abb" in renamed.columns else F.lit(None).cast("string")
    return renamed.select("region", "technology", F.col("kwid").cast("long").alias("kwid"),
                          shape_label("shapetype").alias("shape"), F.col("regid").cast("int").alias("regid"),
                          tech_abb.alias("tech_abb"))


def plant_labels(mapping: DataFrame, year: int = DEFAULT_TARGET_YEAR) -> DataFrame:
    """(plant_id, label, n_rows, repeated) from mapping rows; of an id's rows the one with the greatest ``place`` counts."""
    last = mapping.groupBy(F.col("kwid").alias("plant_id")).agg(
        F.max_by(F.struct("region", "shapetype"), "place").alias("last"), F.count(F.lit(1)).alias("n_rows"))
    label = zone_plant_label(strip("last.region"), year, F.coalesce(shape_label("last.shapetype"), F.lit("")))
    return last.select("plant_id", label.alias("label"), "n_rows", (F.col("n_rows") > 1).alias("repeated"))


# ---------------------------------------------------------------- region series

def region_profiles(zone_series: DataFrame, zone_links: DataFrame) -> DataFrame:
    """Each region's hourly unavailability per raw technology.

    A mapping row with two or more weighted zones gives ``round4(sum weight * value)``, added in list
    order with the weights as given. Zones without a series are skipped; the first zone present sets the
    (scenario, hour) rows; a present zone lacking the cell, a NULL cell or a NULL weight makes the value
    NULL. A row with exactly one source zone (and at most one weight) takes that zone's series unchanged.
    Other rows give nothing.

    The per-hour terms of a region are at most its number of zones, so the list folded per key is tiny;
    the mapping is broadcast.
    """
    series = zone_series.select("zone", "technology", "scenario", "hour", "unavailability")
    present_zones = series.select("zone", "technology").distinct()

    n_weights = F.coalesce(F.size("zones"), F.lit(0))
    weighted_rows = zone_links.where(n_weights >= 2).select("region", "technology", "zones")
    entries = (weighted_rows.select("region", "technology", F.posexplode("zones").alias("pos", "e"))
               .select("region", "technology", "pos", F.col("e.zone").alias("zone"),
                       F.col("e.weight").alias("weight"))
               .join(present_zones, ["zone", "technology"], "left_semi"))
    per_row = (entries.groupBy("region", "technology")
               .agg(F.count(F.lit(1)).alias("n_present"), F.min("pos").alias("first_pos")))
    entries = entries.join(per_row, ["region", "technology"])
    terms = (series.join(small_side(entries, bounded_by=zone_links), ["zone", "technology"])
             .select("region", "technology", "scenario", "hour", "pos", "first_pos", "n_present",
                     (F.col("weight") * F.col("unavailability")).alias("term")))
    folded = (terms.groupBy("region", "technology", "scenario", "hour")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("terms"),
                   F.max((F.col("pos") == F.col("first_pos")).cast("int")).alias("has_first"),
                   F.first("n_present").alias("n_present"),
                   F.count("term").alias("n_terms")))
    total = F.aggregate("terms", F.lit(0.0), lambda acc, x: acc + x["term"])
    complete = (F.size("terms") == F.col("n_present")) & (F.col("n_terms") == F.col("n_present"))
    weighted = (folded.where(F.col("has_first") == 1)
                .select("region", "technology", "scenario", "hour",
                        F.when(complete, round_half_even(total, 4)).alias("unavailability")))

    single_rows = (zone_links.where((F.size("source_zones") == 1) & (n_weights <= 1))
                   .select("region", "technology", F.col("source_zones")[0].alias("zone")))
    single = (series.join(small_side(single_rows), ["zone", "technology"])
              .select("region", "technology", "scenario", "hour", "unavailability"))
    return weighted.unionByName(single)


def absent_weighted_zones(zone_links: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Zones of weighted mapping rows (two or more entries) that have no selected file of the technology."""
    present = selected_files.select("zone", "technology").distinct()
    entries = (zone_links.where(F.coalesce(F.size("zones"), F.lit(0)) >= 2)
               .select("region", "technology", F.explode("zones").alias("e"))
               .select("region", "technology", F.col("e.zone").alias("zone")))
    return entries.join(present, ["zone", "technology"], "left_anti").distinct()


def rows_without_weights(zone_links: DataFrame) -> DataFrame:
    """Mapping rows with several source zones but no usable weights (they produce no series)."""
    n_weights = F.coalesce(F.size("zones"), F.lit(0))
    return (zone_links.where((F.size("source_zones") >= 2) & (n_weights <= 1))
            .select("region", "technology").distinct())


def coverage_report(zone_links: DataFrame, selected_files: DataFrame, cells: DataFrame) -> DataFrame:
    """Gaps found while preparing model input, one row per finding (``cells`` are ``selected_cells``)."""
    null = F.lit(None).cast("string")
    missing = absent_weighted_zones(zone_links, selected_files).select(
        F.lit("missing_zone").alias("kind"), "region", "technology", "zone", null.alias("file_name"),
        null.alias("scenario"))
    no_weights = rows_without_weights(zone_links).select(
        F.lit("no_weights").alias("kind"), "region", "technology", null.alias("zone"), null.alias("file_name"),
        null.alias("scenario"))
    no_numeric = file_scenarios_without_numbers(cells).select(
        F.lit("no_numeric").alias("kind"), null.alias("region"), null.alias("technology"), null.alias("zone"),
        "file_name", "scenario")
    return missing.unionByName(no_weights).unionByName(no_numeric)


# ---------------------------------------------------------------- lookup curves

def monotone_curves(curve_points: DataFrame) -> DataFrame:
    """Strictly monotone knots (tech, a, b) of each lookup curve.

    Rows are read in file order; a row whose ``a`` or ``b`` is not a number (a comma may be the decimal
    point) is dropped first. The first remaining row is kept, and each later row whose ``a`` is below
    every earlier remaining ``a``. The window is per curve, which is a small dimension table.
    """
    parsed = (curve_points.select("tech", "row_no", decimal_number("a_text", True).alias("a"),
                                  decimal_number("b_text", True).alias("b"))
              .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    w = Window.partitionBy("tech").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    running = parsed.withColumn("prev_min", F.min("a").over(w))
    return (running.where(F.col("prev_min").isNull() | (F.col("a") < F.col("prev_min")))
            .select("tech", "a", "b"))


def nearest_knot(values: DataFrame, knots: DataFrame) -> DataFrame:
    """Map each distinct (tech, value) to ``b`` of its nearest knot ``a``.

    Below the smallest knot the smallest is taken, above the largest the largest; between neighbours
    lo <= v <= hi the upper knot wins only when ``hi - v < v - lo`` (a tie takes the lower knot).
    Values and knots are sorted together per curve; the knot before and after each value come from
    running ``last`` windows in both directions, so there is no range join. The sorted set holds distinct values,
    which are four-decimal numbers, so its size does not grow with the number of scenarios or hours.
    """
    v = values.select("tech", F.col("value").alias("x"), F.lit(1).alias("kind"),
                      F.lit(None).cast("struct<a:double,b:double>").alias("knot"))
    k = knots.select("tech", F.col("a").alias("x"), F.lit(0).alias("kind"),
                     F.struct(F.col("a").alias("a"), F.col("b").alias("b")).alias("knot"))
    both = v.unionByName(k)
    up = (Window.partitionBy("tech").orderBy(F.col("x").asc(), F.col("kind").asc())
          .rowsBetween(Window.unboundedPreceding, 0))
    down = (Window.partitionBy("tech").orderBy(F.col("x").desc(), F.col("kind").asc())
            .rowsBetween(Window.unboundedPreceding, 0))
    # Both frames grow from the start of the partition, which Spark evaluates in one pass.
    with_lo = both.withColumn("lo", F.last("knot", ignorenulls=True).over(up))
    found = (with_lo.withColumn("hi", F.last("knot", ignorenulls=True).over(down))
             .where(F.col("kind") == 1))
    x = F.col("x")
    pick = (F.when(F.col("lo").isNull(), F.col("hi.b"))
            .when(F.col("hi").isNull(), F.col("lo.b"))
            .when((F.col("hi.a") - x) < (x - F.col("lo.a")), F.col("hi.b"))
            .otherwise(F.col("lo.b")))
    return found.select("tech", F.col("x").alias("value"), pick.alias("b"))


def shape_b_profiles(region_series: DataFrame, knots: DataFrame) -> DataFrame:
    """Wind region series converted from shape A to shape B through the nearest curve knot.

    The lookup is computed once per distinct value. These are four-decimal numbers, so the counted lookup is broadcast and
    the series keep their places; NULL stays NULL.
    """
    curve = None
    for raw, name in CURVE_OF_TECH.items():
        test = F.col("technology") == raw
        curve = F.when(test, name) if curve is None else curve.when(test, name)
    wind = (region_series.where(F.col("technology").isin(*WIND_TECHS))
            .withColumn("tech", curve))
    distinct_values = (wind.where(F.col("unavailability").isNotNull())
                       .select("tech", F.col("unavailability").alias("value")).distinct())
    lookup = few_rows(nearest_knot(distinct_values, knots))
    joined = wind.withColumn("value", F.col("unavailability")).join(lookup, ["tech", "value"], "left")
    return joined.select("region", "technology", "scenario", "hour",
                         F.col("unavailability").alias("unavailability_a"),
                         F.col("b").alias("unavailability_b"))


# ---------------------------------------------------------------- plants

def _series_sets(region_series: DataFrame, shape_b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All series rows keyed by (region, code, kind), and the distinct keys that have a shape-B series."""
    a_series = region_series.select("region", tech_code("technology").alias("code"), F.lit("a").alias("kind"),
                                    "scenario", "hour", "unavailability")
    b_series = shape_b.select("region", tech_code("technology").alias("code"), F.lit("b").alias("kind"),
                              "scenario", "hour", F.col("unavailability_b").alias("unavailability"))
    has_b = (b_series.select(F.col("region").alias("b_region"), "code").distinct()
             .withColumn("has_b", F.lit(True)))
    return a_series.unionByName(b_series), has_b


def resolve_mapping(mapping: DataFrame, has_b: DataFrame) -> DataFrame:
    """Mapping rows with the series kind they take: ``a`` (region series) or ``b`` (shape-B series).

    Shape ``a`` and ``b`` take their own kind; NULL takes ``b`` where the region and technology have a
    shape-B series, else ``a``; other shapes take none (NULL kind).
    """
    rows = mapping.select("kwid", "region", "tech_abb", "shape")
    rows = rows.join(small_side(has_b), (rows.region == has_b.b_region) & (rows.tech_abb == has_b.code), "left")
    kind = (F.when(F.col("shape") == "a", "a").when(F.col("shape") == "b", "b")
            .when(F.col("shape").isNull(), F.when(F.col("has_b"), "b").otherwise("a")))
    return rows.select("kwid", F.col("region").alias("map_region"), "tech_abb", "shape", kind.alias("map_kind"))


def plant_profiles(mapping: DataFrame, region_series: DataFrame, shape_b: DataFrame) -> DataFrame:
    """Each plant-mapping row with its region series for the plant's technology and shape.

    ``mapping`` is ``plant_mapping_clean`` output. Regions match exactly as stored and ``tech_abb``
    matches the code of the series' technology. Shape ``a`` takes the region series, ``b`` the shape-B
    series, NULL the shape-B series when the region and technology have one and the region series
    otherwise; other shapes find nothing. Repeated mapping rows repeat the series.
    """
    series, has_b = _series_sets(region_series, shape_b)
    resolved = resolve_mapping(mapping, has_b).where(F.col("map_kind").isNotNull())
    # one row per mapping row at most (the shape-B flags are distinct), so the mapping bounds it
    joined = series.join(small_side(resolved, bounded_by=mapping), (series.region == resolved.map_region) &
                         (series.code == resolved.tech_abb) & (series.kind == resolved.map_kind))
    return joined.select("kwid", "region", "tech_abb", "shape", "scenario", "hour", "unavailability")


def mapping_without_series(mapping: DataFrame, region_series: DataFrame, shape_b: DataFrame,
                           target_year: int = DEFAULT_TARGET_YEAR) -> DataFrame:
    """Mapping rows that ``plant_profiles`` gives no series, with the series name they expected.

    Checked against the distinct (region, technology code, kind) keys of the available series, so the
    plant series themselves are not built for this report.
    """
    series, has_b = _series_sets(region_series, shape_b)
    keys = series.select("region", "code", "kind").distinct()
    resolved = resolve_mapping(mapping, has_b)
    missing = resolved.join(keys, (resolved.map_region == keys.region) & (resolved.tech_abb == keys.code) &
                            (resolved.map_kind == keys.kind), "left_anti")
    return missing.select("kwid", F.col("map_region").alias("region"), "tech_abb", "shape",
                          profile_name("tech_abb", target_year, "map_region", "shape").alias("expected_series"))


# ---------------------------------------------------------------- scenarios and export rows

def scenario_choice(spec) -> list[str]:
    """Scenario labels chosen by a spec.

    ``range(start, end)`` or a ``(start, end)`` tuple chooses year labels start..end-1; a list chooses its
    labels; an ``int`` n chooses ``WS1``..``WSn``. An empty choice raises ``ValueError``.
    """
    if isinstance(spec, range):
        labels = [str(y) for y in spec]
    elif isinstance(spec, tuple) and len(spec) == 2 and all(isinstance(v, int) for v in spec):
        labels = [str(y) for y in range(spec[0], spec[1])]
    elif isinstance(spec, int):
        labels = [f"WS{i}" for i in range(1, spec + 1)]
    else:
        labels = [str(s) for s in spec]
    if not labels:
        raise ValueError("the scenario choice is empty")
    return labels


def select_scenarios(cf_cells: DataFrame, spec=36) -> DataFrame:
    """Chosen scenario labels present among the cell headers, with their number of cells."""
    labels = scenario_choice(spec)
    counted = (cf_cells.select(scenario_label("scenario").alias("label"))
               .where(F.col("label").isin(labels))
               .groupBy("label").agg(F.count(F.lit(1)).alias("n_cells")))
    return counted


def unpivot_scenarios(wide: DataFrame, keys: list[str], value_name: str = "value") -> DataFrame:
    """Scenario columns of a wide table as rows (scenario, value); missing cells are kept as NULL."""
    scenarios = [c for c in wide.columns if c not in keys]
    return wide.unpivot(keys, scenarios, "scenario", value_name)


MODEL_VARIANT_ID = 1003


def model_input_rows(series: DataFrame, variant_id: int = MODEL_VARIANT_ID, plant_col: str = "kwid",
                     value_col: str = "unavailability") -> DataFrame:
    """Market-model input layout: scenario, VARID, KWID, PKTNR, REVNV (four decimals), RID (NULL)."""
    return series.select("scenario", F.lit(variant_id).cast("int").alias("VARID"),
                         F.col(plant_col).cast("long").alias("KWID"), F.col("hour").cast("int").alias("PKTNR"),
                         round_half_even(value_col, 4).alias("REVNV"), F.lit(None).cast("string").alias("RID"))
