"""Seeded random draws that do not depend on partitioning.

``rand(seed)`` gives different values when the data is split differently. These
draws hash the seed, a purpose tag and a row key instead, so the same seed picks
the same rows on any cluster size and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """A draw in [0, 1) from the 64-bit xxHash of (seed, tag, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def uniform_int(seed: int, tag: str, low: int, high: int, *keys: str | Column) -> Column:
    """An integer drawn evenly from ``[low, high]``."""
    return (F.floor(uniform(seed, tag, *keys) * (high - low + 1)) + low).cast("long")


def normal(seed: int, tag: str, *keys: str | Column) -> Column:
    """A standard normal draw (Box-Muller over two independent uniforms)."""
    u1 = F.greatest(uniform(seed, tag + ":a", *keys), F.lit(1e-300))
    u2 = uniform(seed, tag + ":b", *keys)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)
