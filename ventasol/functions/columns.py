"""Scalar rules of the domain, written as built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# The same with digits on one side of the point only (``.5``, ``5.``), as market-model result files write numbers.
LOOSE_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Raw technology names of the capacity-factor files and their short codes.
TECH_CODES = {
    "LFSolarPV": "pv",
    "Solar PV farm": "pv",
    "CSP_noStorage": "csp",
    "CSP_noStorage_0h_dispatched": "csp",
    "Wind_Onshore": "wind_on",
    "Wind_Offshore": "wind_off",
}
WIND_TECHS = ("Wind_Onshore", "Wind_Offshore")
SOLAR_TECHS = ("LFSolarPV", "Solar PV farm", "CSP_noStorage", "CSP_noStorage_0h_dispatched")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\v\f\r"


def strip(text: Column | str) -> Column:
    """Text without surrounding white space of any kind (tabs and line ends too)."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, as ``numpy.round`` does (scale, ``rint``, unscale)."""
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def is_decimal(text: Column | str, decimal_comma: bool = False) -> Column:
    """True when the trimmed text is a decimal literal (a comma may stand for the point)."""
    t = strip(_col(text))
    if decimal_comma:
        t = F.regexp_replace(t, ",", ".")
    return F.coalesce(t.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_number(text: Column | str, decimal_comma: bool = False, pattern: str = DECIMAL_PATTERN) -> Column:
    """Parse trimmed text as a double; anything that does not match ``pattern`` gives NULL."""
    t = strip(_col(text))
    if decimal_comma:
        t = F.regexp_replace(t, ",", ".")
    return F.when(t.rlike(pattern), t.try_cast("double"))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate; NULL, not an error, when either side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def tech_code(raw: Column | str) -> Column:
    """Raw technology name to its code (pv, csp, wind_on, wind_off); other names stay unchanged."""
    raw = _col(raw)
    expr = None
    for name, code in TECH_CODES.items():
        expr = F.when(raw == name, code) if expr is None else expr.when(raw == name, code)
    return expr.otherwise(raw)


def scenario_label(header: Column | str) -> Column:
    """Scenario column header to its label: surrounding blanks removed and ``1982.0`` read as ``1982``."""
    return F.regexp_replace(strip(_col(header)), r"^([0-9]+)\.0$", "$1")


def shape_label(raw: Column | str) -> Column:
    """Plant-mapping shape to ``a``, ``b`` or another label; empty, ``nan`` and NULL give NULL."""
    t = F.lower(strip(_col(raw)))
    t = F.when(~t.isin("", "nan"), t)
    return F.regexp_replace(t, "^shape_", "")


def profile_name(tech: Column | str, year: Column | str | int, area: Column | str,
                 shape: Column | str | None = None) -> Column:
    """``<tech>_<year>_<area>`` plus ``_shape_<shape>`` when a shape is given."""
    year_col = F.lit(str(year)) if isinstance(year, int) else _col(year).cast("string")
    base = F.concat_ws("_", _col(tech), year_col, _col(area))
    if shape is None:
        return base
    s = _col(shape)
    return F.when(s.isNull(), base).otherwise(F.concat(base, F.lit("_shape_"), s))


def hour_timestamp(year: Column | str, hour: Column | str) -> Column:
    """1 January of ``year`` at 00:00 plus ``hour - 1`` hours, without time zone."""
    start = F.make_timestamp_ntz(_col(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_add("HOUR", _col(hour) - 1, start)


def hour_date(year: Column | str, hour: Column | str) -> Column:
    """Calendar date of ``hour_timestamp`` computed on dates only (cheaper than building the timestamp)."""
    start = F.make_date(_col(year), F.lit(1), F.lit(1))
    return F.date_add(start, F.floor((_col(hour) - 1) / 24).cast("int"))


def normalized_name(name: Column | str) -> Column:
    """Plant name without surrounding blanks, lower-cased."""
    return F.lower(strip(_col(name)))


def plant_technology(name: Column | str) -> Column:
    """Text before the second ``_`` of a normalised plant name (solar names keep their year)."""
    return F.substring_index(_col(name), "_", 2)


def plant_shape(name: Column | str) -> Column:
    """``shape_a`` or ``shape_b`` when the normalised name holds it, else ``pv``; NULL stays NULL."""
    n = _col(name)
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(n.contains("shape_a"), "shape_a")
            .when(n.contains("shape_b"), "shape_b")
            .otherwise("pv"))


def harmonize_tech(tech: Column | str) -> Column:
    """Technology group: ``pv`` or ``csp`` give ``pv``, then ``wind_on``, then ``wind_off``; else unchanged."""
    t = F.lower(_col(tech))
    return (F.when(t.contains("pv") | t.contains("csp"), "pv")
            .when(t.contains("wind_on"), "wind_on")
            .when(t.contains("wind_off"), "wind_off")
            .otherwise(t))


def group_key(first: Column | str, second: Column | str) -> Column:
    """``<first>_<second>``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit("_"), _col(second))


# Zone-code rules for observed-profile labels, tried in order.
ZONE_KEEP_PATTERN = r"^[0-9_]*ES"
ZONE_ITALY_PATTERN = r"IT_?([A-Za-z]+)"
ZONE_SWEDEN_PATTERN = r"\b(SE|SO|S)[0-9]{1,2}\b"
ZONE_LETTERS_PATTERN = r"([A-Za-z]+)"


def zone_code(label: Column | str) -> Column:
    """Zone code of an observed-profile label.

    Rules, first hit wins: a label that starts with digits or underscores and then ``ES`` stays as it is;
    ``IT``, an optional ``_`` and letters give ``IT`` plus the letters; a whole-word ``S``, ``SE`` or ``SO``
    with one or two digits gives its letters; else the first run of letters; else the label itself.
    """
    lab = _col(label)
    return (F.when(lab.rlike(ZONE_KEEP_PATTERN), lab)
            .when(lab.rlike(ZONE_ITALY_PATTERN),
                  F.concat(F.lit("IT"), F.regexp_extract(lab, ZONE_ITALY_PATTERN, 1)))
            .when(lab.rlike(ZONE_SWEDEN_PATTERN), F.regexp_extract(lab, ZONE_SWEDEN_PATTERN, 1))
            .when(lab.rlike(ZONE_LETTERS_PATTERN), F.regexp_extract(lab, ZONE_LETTERS_PATTERN, 1))
            .otherwise(lab))


def zone_plant_label(zone: Column | str, year: int | Column | str, shape: Column | str) -> Column:
    """``<zone>_<year>_<zone>`` in lower case, plus ``_shape_a`` for shape A: the id-list naming of plants."""
    year_col = F.lit(str(year)) if isinstance(year, int) else _col(year).cast("string")
    z = F.lower(_col(zone))
    base = F.concat(z, F.lit("_"), year_col, F.lit("_"), z)
    s = F.lower(_col(shape))
    return F.when(s.isin("a", "shape_a"), F.concat(base, F.lit("_shape_a"))).otherwise(base)
