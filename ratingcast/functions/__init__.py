"""Column-expression helpers (clamping, validity tests, error buckets)."""

from ratingcast.functions.columns import (
    BUCKET_LABELS,
    SCALE_MAX,
    SCALE_MIN,
    clamp,
    error_bucket,
    is_undefined,
    is_valid_rating,
    safe_divide,
)

__all__ = [
    "BUCKET_LABELS",
    "SCALE_MAX",
    "SCALE_MIN",
    "clamp",
    "error_bucket",
    "is_undefined",
    "is_valid_rating",
    "safe_divide",
]
