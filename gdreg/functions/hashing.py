"""Reproducible pseudo-randomness from row keys.

``h(tag, key)`` is the integer value of the first 8 hex digits of
``md5("{seed}:{tag}:{key}")``; ``u(tag, key) = h / 2**32`` lies in [0, 1).
The value depends only on the key, never on partitioning, row order or
copies, and is reproducible in any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_32 = 4294967296.0


def _as_column(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def hash_key(tag: str, key, seed: int = DEFAULT_SEED) -> Column:
    """``h(tag, key)`` as a bigint in [0, 2**32).

    Integral keys are rendered as decimal text; string keys are used exactly
    as stored.
    """
    text = _as_column(key).cast("string")
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(tag: str, key, seed: int = DEFAULT_SEED) -> Column:
    """``u(tag, key) = h(tag, key) / 2**32``, a double in [0, 1)."""
    return hash_key(tag, key, seed).cast("double") / F.lit(TWO_POW_32)


def bucket(tag: str, key, buckets: int, seed: int = DEFAULT_SEED) -> Column:
    """``h(tag, key) mod buckets`` as an int: batch, fold or split number."""
    return F.pmod(hash_key(tag, key, seed), F.lit(buckets)).cast("int")
