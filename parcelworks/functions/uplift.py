"""The valuation uplift factor u in [0, 1).

Unseeded, u is Spark's ``rand()``. Seeded, u is derived from the seed and the
borough alone, so it is the same on every run and under any partitioning,
which ``rand(seed)`` is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_UPLIFT = 0.05


def seeded_unit(seed: int | str | Column, key: Column) -> Column:
    """u = first 8 hex digits of md5(seed || '|' || key) / 2^32 (null key as '').

    ``seed`` is used as its decimal text; it may be a column (one seed per row).
    """
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_text, F.lit("|"), F.coalesce(key, F.lit(""))))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").cast("double") / F.lit(float(2**32))


def random_unit() -> Column:
    """u drawn uniformly from [0, 1), independently per row and run."""
    return F.rand()


def uplifted(price: Column, u: Column, max_uplift: float = MAX_UPLIFT) -> Column:
    """price * (1 + max_uplift * u), rounded half away from zero to 2 places."""
    return F.round(price * (F.lit(1.0) + F.lit(max_uplift) * u), 2)
