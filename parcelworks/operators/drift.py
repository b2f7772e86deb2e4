"""Where landed JSON departs from the declared document schema.

Documents are read as variants, which keep every field with its own type, and
compared with the declared schema level by level. The comparison is one
expression built from that schema, so it runs where the documents lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.model import DOCUMENT_SCHEMA, LANDED_AT

UNKNOWN, WRONG = "unknown_field", "wrong_type"
_PROBLEMS = "array<struct<field_path: string, problem: string>>"


def document_variants(text: Column) -> Column:
    """The documents of one file text as an array of variants: those of an array, or else the first value.

    Text that is not valid JSON, or in which an object repeats a key, has none.
    """
    one = F.try_parse_json(F.when(text.rlike(r"^\s*\{"), text))
    return F.coalesce(F.from_json(text, "array<variant>"), F.when(one.isNotNull(), F.array(one)))


def _is(kind: str, value: Column) -> Column:
    return F.schema_of_variant(value).startswith(kind)


def _fits(value: Column, declared: T.DataType) -> Column:
    """Whether a scalar has the declared type; a whole number also fits a double."""
    if isinstance(declared, T.IntegerType):
        number = F.try_variant_get(value, "$", "bigint")
        return _is("BIGINT", value) & number.between(-(2**31), 2**31 - 1)
    if isinstance(declared, T.DoubleType):
        return _is("BIGINT", value) | _is("DECIMAL", value) | _is("DOUBLE", value)
    return _is("BOOLEAN" if isinstance(declared, T.BooleanType) else "STRING", value)


def _value_problems(value: Column, declared: T.DataType, path: Column) -> Column:
    none, wrong = F.array().cast(_PROBLEMS), F.array(F.struct(path.alias("field_path"), F.lit(WRONG).alias("problem")))
    if isinstance(declared, T.StructType):
        found = F.when(_is("OBJECT", value), object_problems(value, declared, F.concat(path, F.lit("."))))
    elif isinstance(declared, T.ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        inner = F.transform(elements, lambda x: _value_problems(x, declared.elementType, path))
        found = F.when(_is("ARRAY", value), F.flatten(inner))
    else:
        found = F.when(_fits(value, declared), none)
    return F.when(value.isNull() | _is("VOID", value), none).otherwise(F.coalesce(found, wrong))


def object_problems(value: Column, declared: T.StructType, prefix: Column) -> Column:
    """``field_path`` and ``problem`` of every field of a JSON object, at any depth, that ``declared`` does not hold."""

    def of_field(entry: Column) -> Column:
        name, inner = entry["key"], entry["value"]
        path = F.concat(prefix, name)
        found = F.when(F.lit(False), F.array().cast(_PROBLEMS))
        for field in declared.fields:
            found = found.when(name == field.name, _value_problems(inner, field.dataType, path))
        return found.otherwise(F.array(F.struct(path.alias("field_path"), F.lit(UNKNOWN).alias("problem"))))

    return F.flatten(F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), of_field))


def schema_drift(files: DataFrame, declared: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Per field and problem: documents and files that have it, and when the first of these files landed.

    ``files`` has one text per path. A field the schema lacks is unknown, also
    when its value is null; a value that is not null and not of the declared
    kind has the wrong type. What lies inside such a value is not looked at.
    """
    docs = files.select("file_path", LANDED_AT, F.explode(document_variants(F.col("content"))).alias("doc"))
    problems = F.array_distinct(object_problems(F.col("doc"), declared, F.lit("")))
    found = docs.filter(_is("OBJECT", F.col("doc"))).select("file_path", LANDED_AT, F.explode(problems).alias("at"))
    per_file = found.groupBy("at.field_path", "at.problem", "file_path").agg(F.count("*").alias("documents"), F.min(LANDED_AT).alias(LANDED_AT))
    return per_file.groupBy("field_path", "problem").agg(
        F.sum("documents").alias("documents"), F.count("*").alias("files"), F.min(LANDED_AT).alias("first_landed_at")
    )
