"""From delivered documents to silver rows: flatten, validate, shape, deduplicate.

Every function here maps a DataFrame to a DataFrame and works alike on batch
and streaming input, so the streams that feed the silver tables and the batch
queries over whole tables share one definition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.functions.dates import parse_sale_date
from parcelworks.model import (
    DOCUMENT_SCHEMA,
    FACT_RENAMES,
    FLAT_COLUMNS,
    PROPERTY_COLUMNS,
    QUARANTINE_COLUMNS,
    QUARANTINE_FLAG,
    QUARANTINE_REASON,
    SALE_COLUMNS,
    SALE_SCHEMA,
    SALES_FIELD,
)
from parcelworks.operators import quality
from parcelworks.operators.reshape import explode_array, leaf_columns

AsOf = str | _dt.datetime | Column | None


def sale_columns(sale: Column, parse_date: bool = True) -> list[Column]:
    """The 6 sale leaves of one history element; the date parsed unless told not to."""
    cols = leaf_columns(SALE_SCHEMA, base=sale)
    if not parse_date:
        return cols
    return [
        parse_sale_date(sale.getField(name)).alias(name) if name == "transaction_date" else c
        for name, c in zip(SALE_COLUMNS, cols)
    ]


def explode_sales(docs: DataFrame, carry: tuple[str, ...] = ("property_id",), parse_date: bool = False) -> DataFrame:
    """One row per sale: the ``carry`` columns of its document, then the 6 sale leaves."""
    return explode_array(docs, SALES_FIELD, list(carry), lambda s: sale_columns(s, parse_date))


def flatten_properties(docs: DataFrame, extra: tuple[str, ...] = (), date_text: str | None = None) -> DataFrame:
    """Flat rows: 31 property columns, then 6 sale columns with a parsed date.

    Documents with a null or empty history give no row. ``extra`` names
    further document columns (for example lineage) carried after the 37;
    ``date_text`` names an extra column keeping the raw sale date text.
    """
    props = docs.select(*leaf_columns(DOCUMENT_SCHEMA, skip=(SALES_FIELD,)), SALES_FIELD, *extra)
    carry = PROPERTY_COLUMNS + list(extra)

    def from_sale(sale: Column) -> list[Column]:
        cols = sale_columns(sale, parse_date=True)
        if date_text is not None:
            cols.append(sale.getField("transaction_date").alias(date_text))
        return cols

    flat = explode_array(props, SALES_FIELD, carry, from_sale)
    return flat.select(*FLAT_COLUMNS, *extra, *([date_text] if date_text else []))


def transaction_facts(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sale facts: property_id and the 6 sale columns, stated price per m^2 renamed.

    ``extra`` columns are carried after the 7.
    """
    cols = ["property_id"] + SALE_COLUMNS
    return valid.select(*[F.col(c).alias(FACT_RENAMES.get(c, c)) for c in cols], *extra)


def property_dimension(valid: DataFrame) -> DataFrame:
    """The 31 property columns of each valid row (one row per valid sale)."""
    return valid.select(*PROPERTY_COLUMNS)


def sold_properties(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The 31 property columns of each document with a valid sale, once however many it has."""
    valid = F.exists(SALES_FIELD, lambda sale: ~quality.invalid_flag(quality.property_rules(as_of, sale)))
    # The rules on the property alone are also stated by themselves, so that the scan can skip rows by them.
    own = quality.invalid_flag([rule for rule in quality.property_rules(as_of) if not rule.of_sale])
    return docs.filter(~own & valid).select(*leaf_columns(DOCUMENT_SCHEMA, skip=(SALES_FIELD,)))


def without_signed_zeros(df: DataFrame) -> DataFrame:
    """The same rows with 0.0 for -0.0, which equal each other but differ in the bytes a stream compares."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in doubles})


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column, at every depth, kept once (nulls and NaNs equal).

    In batch they lie grouped by the columns in their order: a comparison with
    other rows so grouped needs no further shuffle.
    """
    if df.isStreaming:
        return df.dropDuplicates()
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).select(*df.columns)


def split(flat: DataFrame, as_of: AsOf = None) -> tuple[DataFrame, DataFrame]:
    """Valid rows and quarantine records (flag and reason) of flat rows."""
    rules = quality.property_rules(as_of)
    return quality.valid_rows(flat, rules), quality.quarantine_records(flat, rules)


def flatten_and_validate(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Valid rows (flag false, no reason) together with quarantine records.

    Undecided rows (null size, no rule broken) are in neither part.
    """
    rules = quality.property_rules(as_of)
    flat = flatten_properties(docs)
    flag = quality.invalid_flag(rules)
    return flat.filter(flag.isNotNull()).select(
        *FLAT_COLUMNS,
        flag.alias(QUARANTINE_FLAG),
        F.when(flag, quality.first_reason(rules)).alias(QUARANTINE_REASON),
    )


def silver_facts(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct valid sale facts of the documents."""
    valid, _ = split(flatten_properties(docs), as_of)
    return distinct_rows(transaction_facts(valid))


def silver_dimension(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct 31-column versions of properties that have a valid sale."""
    return distinct_rows(sold_properties(docs, as_of))


def silver_quarantine(docs: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct 39-column quarantine records of the documents."""
    return distinct_rows(flatten_and_validate(docs, as_of).filter(QUARANTINE_FLAG).select(*QUARANTINE_COLUMNS))
