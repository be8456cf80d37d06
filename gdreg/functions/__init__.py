"""Column expressions shared by the jobs."""

from gdreg.functions.hashing import hash_key, uniform
from gdreg.functions.validation import (
    is_finite,
    observation_status,
    valid_label,
    valid_vector,
    vector_element,
)
from gdreg.functions.dates import utc_day, utc_month

__all__ = [
    "hash_key",
    "uniform",
    "is_finite",
    "observation_status",
    "valid_label",
    "valid_vector",
    "vector_element",
    "utc_day",
    "utc_month",
]
