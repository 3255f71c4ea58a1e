"""Repeatable pseudo-random draws keyed by a row key.

A draw depends only on the seed, a salt naming its purpose and the row key, so
results do not change with partitioning, retries or row order. The first 13 hex
digits of md5('<seed>:<salt>:<key>') are a 52-bit integer, which divided by 2^52
is an exact double in [0, 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2**52)


def keyed_uniform(key: Column | str, salt: str, seed: int = 42) -> Column:
    """Uniform draw in [0, 1) for each key."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("long") / F.lit(_TWO_POW_52)


def gaussian(key: Column | str, salts: tuple, seed: int = 42) -> Column:
    """Standard normal draw from two keyed uniforms (Box-Muller)."""
    u1 = keyed_uniform(key, salts[0], seed)
    u2 = keyed_uniform(key, salts[1], seed)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
