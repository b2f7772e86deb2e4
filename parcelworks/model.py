"""Data model of the property-market lakehouse.

One raw document describes one property with its sales history embedded.
Everything downstream (flat rows, facts, dimension, summaries) is derived from
the raw schema below, so the column lists here are computed from it rather than
written out by hand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The fixed schema of a delivered property document (17 top-level fields,
# 37 leaves, every one nullable).
def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dt, True) for name, dt in fields])


_S, _D, _I, _B = T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType()

DOCUMENT_SCHEMA = _struct(
    ("property_id", _S),
    ("address", _struct(("street", _S), ("postal_code", _S), ("borough", _S))),
    ("coordinates", _struct(("latitude", _D), ("longitude", _D))),
    ("property_type", _S),
    ("size_sqm", _D),
    ("lot_size_sqm", _D),
    ("rooms", _struct(("bedrooms", _I), ("bathrooms", _I), ("total_rooms", _I))),
    ("construction_year", _I),
    ("renovation_year", _I),
    ("condition", _S),
    ("features", _struct(("balcony", _B), ("elevator", _B), ("heating_type", _S), ("parking", _B))),
    ("energy_rating", _S),
    ("energy_consumption_kwh_m2", _D),
    (
        "transaction_history",
        T.ArrayType(
            _struct(
                ("transaction_id", _S),
                ("sale_price_eur", _D),
                ("transaction_date", _S),
                ("price_per_sqm_eur", _D),
                ("market_conditions", _struct(("interest_rate_percent", _D), ("demand_index", _I))),
            ),
            True,
        ),
    ),
    ("proximity", _struct(("public_transport_m", _I), ("schools_m", _I), ("parks_m", _I))),
    (
        "neighborhood_metrics",
        _struct(("median_income_eur", _I), ("population_density_per_sqm", _I), ("crime_rate_per_1000", _D)),
    ),
    (
        "market_trends",
        _struct(
            ("avg_price_per_sqm_2003_eur", _D),
            ("avg_price_per_sqm_2025_eur", _D),
            ("cap_rate_percent", _D),
            ("rental_yield_percent", _D),
        ),
    ),
)

SALES_FIELD = "transaction_history"

# Lineage columns a bronze row carries besides the document: the landed file
# and the time it landed.
SOURCE_FILE = "source_file"
LANDED_AT = "landed_at"
LINEAGE_COLUMNS = [SOURCE_FILE, LANDED_AT]

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]
BRONZE_COLUMNS = DOCUMENT_COLUMNS + LINEAGE_COLUMNS


def leaf_paths(schema: T.StructType, skip: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths to the scalar leaves of ``schema`` in declaration order.

    Structs are descended into; arrays and scalars are leaves. Top-level fields
    named in ``skip`` are left out.
    """
    out: list[tuple[str, ...]] = []

    def walk(dt: T.DataType, prefix: tuple[str, ...]) -> None:
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f.dataType, prefix + (f.name,))
        else:
            out.append(prefix)

    for f in schema.fields:
        if f.name not in skip:
            walk(f.dataType, (f.name,))
    return out


SALE_SCHEMA: T.StructType = DOCUMENT_SCHEMA[SALES_FIELD].dataType.elementType

# The 31 property columns: every leaf outside the sales history.
PROPERTY_PATHS = leaf_paths(DOCUMENT_SCHEMA, skip=(SALES_FIELD,))
PROPERTY_COLUMNS = [p[-1] for p in PROPERTY_PATHS]

# The 6 sale columns: every leaf of one history element.
SALE_PATHS = leaf_paths(SALE_SCHEMA)
SALE_COLUMNS = [p[-1] for p in SALE_PATHS]

# Flat rows: property columns, then sale columns (37).
FLAT_COLUMNS = PROPERTY_COLUMNS + SALE_COLUMNS

# The sale fact table renames the stated price per m^2.
FACT_RENAMES = {"price_per_sqm_eur": "transaction_price_per_sqm_eur"}
FACT_COLUMNS = ["property_id"] + [FACT_RENAMES.get(c, c) for c in SALE_COLUMNS]

QUARANTINE_FLAG = "is_quarantined"
QUARANTINE_REASON = "quarantine_reason"
QUARANTINE_COLUMNS = FLAT_COLUMNS + [QUARANTINE_FLAG, QUARANTINE_REASON]

GROUP_KEY = "borough"

VALUATION_COLUMNS = ["borough", "avg_sale_price_eur", "avg_price_per_sqm_eur"]
TREND_COLUMNS = [
    "borough",
    "avg_median_income_eur",
    "avg_population_density_per_sqm",
    "avg_crime_rate_per_1000",
    "max_avg_price_per_sqm_2025_eur",
]
INSIGHT_COLUMNS = ["borough", "report_month", "max_median_income_eur", "avg_population_density_per_sqm"]
UPDATED_VALUATION_COLUMNS = VALUATION_COLUMNS + ["adjusted_sale_price_eur", "update_timestamp"]


@dataclass(frozen=True)
class TableSpec:
    """A catalog table: its name, comment, medallion layer and partitioning."""

    name: str
    comment: str | None = None
    quality: str | None = None
    partition_by: tuple[str, ...] = ()


# Table names, comments and quality layers of the lakehouse; these strings are
# stored in the catalog, where readers of the tables rely on them.
BRONZE = TableSpec("br_properties", "Raw property data in bronze layer (streaming via Auto Loader)", "bronze")
QUARANTINE = TableSpec(
    "si_quarantine_records", "Quarantine records for silver layer", "silver", partition_by=(QUARANTINE_FLAG,)
)
FACTS = TableSpec("si_fact_transaction", "Transaction fact table", "silver")
DIMENSION = TableSpec("si_dim_properties", "Property dimension table", "silver")
VALUATIONS = TableSpec("go_property_valuations", "Aggregated property valuations in gold layer", "gold")
TRENDS = TableSpec("go_neighborhood_trends", "Neighborhood trends in gold layer", "gold")
INSIGHT_HISTORY = TableSpec("neighborhood_insight_reports")
VALUATION_HISTORY = TableSpec("updated_valuations")
LATEST_DIMENSION = TableSpec("si_dim_properties_latest", "Current version of each property", "silver")

LAYER_TABLES = [BRONZE, QUARANTINE, FACTS, DIMENSION, VALUATIONS, TRENDS]
