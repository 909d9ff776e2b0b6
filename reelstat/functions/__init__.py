"""Column expressions built from Spark's own functions (no Python UDFs)."""

from reelstat.functions.columns import (
    AGE_REFERENCE_YEAR,
    half_star_scale,
    nearest_week,
    nearest_week_seconds,
    release_year,
    rmse,
    split_fixed,
    strip_ws,
)

__all__ = [
    "AGE_REFERENCE_YEAR", "half_star_scale", "nearest_week", "nearest_week_seconds",
    "release_year", "rmse", "split_fixed", "strip_ws",
]
