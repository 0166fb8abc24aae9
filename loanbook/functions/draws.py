"""Keyed random draws that do not depend on partitioning.

`rand(seed)` changes with the partition layout, so every synthetic value and
every allocation draws from a hash of (seed, purpose, natural key) instead: the
same seed and input give the same rows on any cluster shape, and each draw is
independent of the others because the purpose string differs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 52) - 1
_SCALE = float(1 << 52)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A double in [0, 1) from 52 bits of xxhash64(seed, purpose, keys...)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_c(k) for k in keys])
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(_SCALE)


def uniform_int(seed: int, purpose: str, lo: int | Column, hi: int | Column, *keys: str | Column) -> Column:
    """An integer uniform over lo..hi inclusive."""
    lo_c = lo if isinstance(lo, Column) else F.lit(int(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(int(hi))
    span = (hi_c - lo_c + 1).cast("double")
    return (lo_c + F.floor(uniform(seed, purpose, *keys) * span)).cast("int")


def weighted_choice(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """Value whose cumulative-weight interval holds the uniform draw u."""
    total = float(sum(weights))
    bounds = []
    acc = 0.0
    for w in weights:
        acc += float(w) / total
        bounds.append(acc)
    expr = F.lit(values[-1])
    for value, bound in reversed(list(zip(values[:-1], bounds[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(value)).otherwise(expr)
    return expr
