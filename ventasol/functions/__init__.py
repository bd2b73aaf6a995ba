"""Column expressions shared by the jobs; each takes and returns a ``Column``."""

from ventasol.functions.columns import (
    DECIMAL_PATTERN,
    decimal_number,
    group_key,
    harmonize_tech,
    hour_date,
    hour_timestamp,
    is_decimal,
    plant_shape,
    plant_technology,
    normalized_name,
    profile_name,
    round_half_even,
    scenario_label,
    shape_label,
    tech_code,
    zone_code,
    zone_plant_label,
)
