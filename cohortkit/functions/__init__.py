"""Column expressions used by the operators; none of them starts a job."""

from cohortkit.functions.bands import band_bounds, range_lower_flag, range_midpoint_int, range_midpoint_scaled
from cohortkit.functions.draws import Draws, finish, keyed_uniform
from cohortkit.functions.scalar import (
    binary_label,
    bucket_labels,
    bucket_right_closed,
    clip,
    family_rank,
    format_decimal,
    nan_to_null,
    ordered_position,
    recode,
    round_half_even,
    strip,
    threshold_band,
    token_flag,
)

__all__ = [
    "Draws", "band_bounds", "binary_label",
    "bucket_labels", "bucket_right_closed", "clip", "family_rank", "finish", "format_decimal",
    "keyed_uniform", "nan_to_null", "ordered_position",
    "range_lower_flag", "range_midpoint_int", "range_midpoint_scaled", "recode",
     "round_half_even", "strip",
    "threshold_band", "token_flag",
]
