"""Column -> Column helpers made only of built-in Spark expressions."""

from vigia.functions.calendar import (
    cyclic_week,
    epi_week_key,
    high_season,
    key_of,
    legacy_week_key,
    period_label,
    week_key,
)
from vigia.functions.labels import case_risk, format_br, incidence_risk, sewage_band
from vigia.functions.numbers import decimal_comma, int_from_text, safe_div, safe_double, strip_dot_zero
from vigia.functions.places import (
    REGIONS,
    STATE_CODES,
    UFS,
    fold_name,
    geocode_from_text,
    place_bucket,
    region_code,
    region_of,
    state_of,
)

__all__ = [
    "REGIONS", "STATE_CODES", "UFS",
    "case_risk", "cyclic_week", "decimal_comma", "epi_week_key", "fold_name", "format_br",
    "geocode_from_text", "high_season", "incidence_risk", "int_from_text", "key_of",
    "legacy_week_key", "period_label", "place_bucket", "region_code", "region_of",
    "safe_div", "safe_double", "sewage_band", "state_of", "strip_dot_zero", "week_key",
]
