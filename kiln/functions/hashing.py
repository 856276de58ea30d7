"""Key-derived randomness.

Every random decision (split membership, batch order, flips) is a function of a
row's key and a seed, never of partitioning or row order, so results survive
repartitioning, retries of lost tasks and reordering of the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def uniform(seed: str | int | Column, key: Column | str) -> Column:
    """A value in [0, 1) from the first 32 bits of md5(``seed:key``).

    The same formula is easy to state in other SQL engines, which makes
    memberships reproducible outside Spark.
    """
    key = F.col(key) if isinstance(key, str) else key
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_32)
