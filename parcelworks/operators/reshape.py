"""Schema-driven reshaping of nested documents: lift struct leaves, explode arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.model import leaf_paths


def leaf_columns(schema: T.StructType, skip: Sequence[str] = (), base: Column | None = None) -> list[Column]:
    """One column per scalar leaf of ``schema``, named by its leaf name alone.

    ``base`` is the struct column the paths start from (the row itself when
    omitted). A null struct yields null leaves. Raises if two leaves share a
    name, since unprefixed names would then clash.
    """
    paths = leaf_paths(schema, skip=tuple(skip))
    names = [p[-1] for p in paths]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"leaf names are not unique: {clashes}")
    cols = []
    for path in paths:
        c = F.col(path[0]) if base is None else base.getField(path[0])
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(path[-1]))
    return cols


def flatten_structs(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Lift every struct leaf of ``schema`` to a top-level column; keep ``keep`` fields as they are."""
    return df.select(*leaf_columns(schema, skip=keep), *[F.col(k) for k in keep])


def explode_array(
    df: DataFrame,
    array_field: str,
    carry: Sequence[str],
    element_columns: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """One row per element of ``array_field``; a null or empty array gives no row.

    ``carry`` names the parent columns repeated on every element row and
    ``element_columns`` maps the element to the columns taken from it. The two
    selects stay adjacent so that filters on parent columns are pushed below the
    explode and into the scan.
    """
    element = "_element"
    exploded = df.select(*carry, F.explode(array_field).alias(element))
    return exploded.select(*carry, *element_columns(F.col(element)))
