"""Column expression builders."""

from ratingkit.functions.columns import (
    HALF_STAR_SCALE,
    drop_byte_order_mark,
    histogram_bin,
    is_half_star,
    is_valid_rating_row,
    mean_or_null,
    release_year,
    rmse_agg,
    signed_bigint,
    signed_decimal,
    squared_error,
    stepped_range,
    strip_outer_whitespace,
    unsigned_bigint,
    unsigned_decimal,
)

__all__ = [
    "HALF_STAR_SCALE", "drop_byte_order_mark", "histogram_bin", "is_half_star",
    "is_valid_rating_row", "mean_or_null", "release_year", "rmse_agg", "signed_bigint",
    "signed_decimal", "squared_error", "stepped_range", "strip_outer_whitespace", "unsigned_bigint",
    "unsigned_decimal",
]
