"""Small made-up property documents for tests.

``document()`` gives one valid document (a single sale); keyword arguments
replace top-level fields, and ``sale()`` builds one history element.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parcelworks.model import DOCUMENT_SCHEMA
from parcelworks.streaming.bronze import BRONZE_SCHEMA


def sale(
    transaction_id="T-1", price=589389.0, date="2020-03-28", per_sqm=5286.0, rate=3.5, demand=80
) -> dict:
    return {
        "transaction_id": transaction_id,
        "sale_price_eur": price,
        "transaction_date": date,
        "price_per_sqm_eur": per_sqm,
        "market_conditions": {"interest_rate_percent": rate, "demand_index": demand},
    }


def document(**changes) -> dict:
    doc = {
        "property_id": "BER-TEM-1",
        "address": {"street": "Made-up Street 1", "postal_code": "12101", "borough": "Tempelhof"},
        "coordinates": {"latitude": 52.47, "longitude": 13.39},
        "property_type": "apartment",
        "size_sqm": 111.5,
        "lot_size_sqm": None,
        "rooms": {"bedrooms": 2, "bathrooms": 1, "total_rooms": 4},
        "construction_year": 1969,
        "renovation_year": 2010,
        "condition": "good",
        "features": {"balcony": True, "elevator": False, "heating_type": "gas", "parking": False},
        "energy_rating": "C",
        "energy_consumption_kwh_m2": 120.0,
        "transaction_history": [sale()],
        "proximity": {"public_transport_m": 300, "schools_m": 500, "parks_m": 200},
        "neighborhood_metrics": {"median_income_eur": 48184, "population_density_per_sqm": 3860, "crime_rate_per_1000": 5.0},
        "market_trends": {
            "avg_price_per_sqm_2003_eur": 2100.0,
            "avg_price_per_sqm_2025_eur": 6100.0,
            "cap_rate_percent": 3.2,
            "rental_yield_percent": 2.9,
        },
    }
    doc.update(changes)
    return doc


def docs_frame(spark: SparkSession, docs: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(d[f.name] for f in DOCUMENT_SCHEMA.fields) for d in docs], DOCUMENT_SCHEMA)


def bronze_frame(spark: SparkSession, docs: list[tuple[dict, str, str]]) -> DataFrame:
    """Bronze rows from (document, source file, landing time text)."""
    rows = []
    for d, source, landed in docs:
        rows.append(
            tuple(d[f.name] for f in DOCUMENT_SCHEMA.fields) + (source, dt.datetime.fromisoformat(landed))
        )
    return spark.createDataFrame(rows, BRONZE_SCHEMA)

