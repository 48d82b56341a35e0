"""Column expressions: parsing, binning, hashing and text normalisation."""

from farelens.functions.columns import (
    CLEAR,
    OFF_PEAK,
    RAINY,
    RUSH_HOUR,
    day_of_week,
    finite_decimal,
    hash_bucket,
    not_nan,
    parse_wall_clock,
    rain_condition,
    rain_text_to_precip,
    rounded_half_away,
    search_key,
    strip_edges,
    temp_bin,
    time_bin,
)

__all__ = [
    "CLEAR", "OFF_PEAK", "RAINY", "RUSH_HOUR", "day_of_week", "finite_decimal",
    "hash_bucket", "not_nan", "parse_wall_clock", "rain_condition",
    "rain_text_to_precip", "rounded_half_away", "search_key", "strip_edges",
    "temp_bin", "time_bin",
]
