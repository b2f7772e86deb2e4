"""Reading property documents from landed JSON.

Two forms of the same input are supported:

* Landed files under a folder (or any Hadoop URI). Multi-line files are read
  with Spark's JSON source; a multi-line file cannot be split, so parallelism
  is one task per file. JSON Lines files split freely.
* A table of landed file texts (``file_path``, ``landed_at``, ``content``), one
  row per file version. Texts are decoded with ``from_json`` with the same
  outcome as the multi-line file reader, but row-parallel: a file's text is one
  row, so no task is bound to a single large file listing.

Decoding outcome for one text, as the multi-line reader gives it: an array
gives one document per element, a single object one document, empty text or
``[]`` none, several values one after another only the first, and text that is
not JSON one document with every field null. Fields outside the schema are
ignored and a value of the wrong type nulls only that field.
"""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelworks.model import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, LANDED_AT, SOURCE_FILE
from parcelworks.sources.tables import UNLIMITED_FILE_AGE

# Ship this module's vectorised helpers to Python workers by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Options that make the file stream read each path once, in its first version:
# a rewrite in place keeps its path and is never read again, as long as the
# path stays in the source's seen-file log (kept for maxFileAge).


# ---------------------------------------------------------------- files ---


def read_json_documents(
    spark: SparkSession, path: str, schema: T.StructType = DOCUMENT_SCHEMA, multi_line: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Batch-read JSON files under ``path`` against a fixed schema."""
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("mode", mode)
        .option("recursiveFileLookup", True)
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Batch-read JSON Lines files against a fixed schema.

    Spark's line reader turns a line holding a JSON array into one row per
    element; :func:`decode_json_lines` keeps exactly one row per line.
    """
    return read_json_documents(spark, path, schema, multi_line=False)


def infer_json_documents(spark: SparkSession, path: str, multi_line: bool = True, sampling_ratio: float = 1.0) -> DataFrame:
    """Batch-read JSON files with a schema inferred from their contents.

    The schema of multi-line files is inferred from their texts: the JSON source
    infers it in few tasks, each of which handles the list of all files for every file.
    """
    reader = spark.read.option("samplingRatio", sampling_ratio)
    if not multi_line:
        return reader.option("recursiveFileLookup", True).json(path)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    texts = files.select(F.col("content").cast("string"))
    inferred = reader.json(texts.rdd.map(lambda row: row[0].removeprefix("\ufeff"))).schema
    return read_json_documents(spark, path, inferred)


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Document columns plus the path and modification time of the file each came from."""
    return df.select(
        *DOCUMENT_COLUMNS,
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias(LANDED_AT),
    )


def json_document_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = DOCUMENT_SCHEMA,
    multi_line: bool = True,
    max_file_age: str = UNLIMITED_FILE_AGE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the JSON files landing under ``path``.

    The first run reads the files already present, later runs each newly
    landed file once. Rows carry their file's path and modification time.
    ``max_files_per_trigger`` bounds the files of one micro-batch.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("multiLine", multi_line)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.json(path)
    return with_file_lineage(stream)


# ---------------------------------------------------------- file texts ---


def current_versions(files: DataFrame) -> DataFrame:
    """The latest version (by ``landed_at``) of each file path."""
    return files.groupBy("file_path").agg(
        F.max(LANDED_AT).alias(LANDED_AT),
        F.max_by("content", LANDED_AT).alias("content"),
    )


def first_versions(files: DataFrame) -> DataFrame:
    """The first version (by ``landed_at``) of each file path."""
    return files.groupBy("file_path").agg(
        F.min(LANDED_AT).alias(LANDED_AT),
        F.min_by("content", LANDED_AT).alias("content"),
    )


def _blank(text: Column) -> Column:
    return text.rlike(r"^[ \t\r\n]*$")


def _null_document() -> Column:
    return F.lit(None).cast(DOCUMENT_SCHEMA)


def decode_documents(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents decoded from whole multi-line file texts, with the file reader's outcome."""
    text = F.col(content)
    docs = F.coalesce(F.from_json(text, T.ArrayType(DOCUMENT_SCHEMA)), F.array(_null_document()))
    return files.filter(~F.coalesce(_blank(text), F.lit(False))).select(*keep, F.explode(docs).alias("_doc")).select(
        *keep, *[F.col("_doc").getField(c).alias(c) for c in DOCUMENT_COLUMNS]
    )


def decode_json_lines(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents decoded from JSON Lines texts: one per non-blank line; a bad line gives a null document."""
    lines = files.select(*keep, F.explode(F.split(F.col(content), r"\r?\n")).alias("_line"))
    # Exploding an array of one keeps the optimiser from parsing the line once per column.
    parsed = F.array(F.from_json(F.col("_line"), DOCUMENT_SCHEMA))
    return lines.filter(~_blank(F.col("_line"))).select(*keep, F.explode(parsed).alias("_doc")).select(
        *keep, *[F.col("_doc").getField(c).alias(c) for c in DOCUMENT_COLUMNS]
    )


# --------------------------------------------------------- corrupt files ---

_JSON_WS = " \t\r\n"


def _reject_constant(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


def strict_decoder() -> json.JSONDecoder:
    """A decoder that accepts RFC 8259 JSON only (no NaN or Infinity)."""
    return json.JSONDecoder(parse_constant=_reject_constant, parse_int=str, parse_float=str)


_TOKEN = re.compile(
    r'[ \t\r\n]*(?:([{}\[\],:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
    r"|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null))"
)


def end_of_json_value(text: str, pos: int) -> int:
    """Where the JSON value at ``pos`` ends, however deeply it nests; ValueError if there is none."""
    closers: list[str] = []
    # What may come next: a value, a key, or what follows a value; "first" also allows an empty container.
    expected = "value"
    while True:
        token = _TOKEN.match(text, pos)
        if token is None:
            raise ValueError(f"not JSON at {pos}")
        pos = token.end()
        mark, string, _ = token.groups()
        if closers and mark == closers[-1] and expected in ("after", "first value", "first key"):
            closers.pop()
            expected = "after"
        elif expected in ("value", "first value") and mark in ("{", "["):
            closers.append("}" if mark == "{" else "]")
            expected = "first key" if mark == "{" else "first value"
            continue
        elif expected in ("value", "first value") and mark is None:
            expected = "after"
        elif expected in ("key", "first key") and string is not None:
            colon = _TOKEN.match(text, pos)
            if colon is None or colon.group(1) != ":":
                raise ValueError(f"not JSON at {pos}")
            pos, expected = colon.end(), "value"
            continue
        elif expected == "after" and mark == "," and closers:
            expected = "key" if closers[-1] == "}" else "value"
            continue
        else:
            raise ValueError(f"not JSON at {pos}")
        if not closers:
            return pos


def classify_json_text(text: str | None, decoder: json.JSONDecoder | None = None) -> str | None:
    """Problem of one file text for the multi-line reader, or None if it reads fully.

    ``empty``: blank, or an array with no element (no document);
    ``several_values``: two or more JSON values in a row (only the first is read);
    ``not_json``: anything else that is not one JSON value (read as a null row).
    """
    if text is None:
        return None
    pos, end = 0, len(text)
    while pos < end and text[pos] in _JSON_WS:
        pos += 1
    if pos == end:
        return "empty"
    decoder = decoder or strict_decoder()
    values = []
    try:
        while pos < end:
            try:
                value, pos = decoder.raw_decode(text, pos)
            except RecursionError:  # nested too deeply for the decoder
                value, pos = text, end_of_json_value(text, pos)
            values.append(value)
            while pos < end and text[pos] in _JSON_WS:
                pos += 1
    except ValueError:
        return "not_json"
    if len(values) >= 2:
        return "several_values"
    if isinstance(values[0], list) and not values[0]:
        return "empty"
    return None


def json_text_problem(text: Column) -> Column:
    """:func:`classify_json_text` over a column of file texts.

    Without Arrow, whose batches hold thousands of rows: whole files would fill a worker's memory.
    """
    return F.udf(classify_json_text, T.StringType(), useArrow=False)(text)


def corrupt_files(files: DataFrame) -> DataFrame:
    """File versions whose text silently yields no documents, a null row, or only its first."""
    flagged = files.select("file_path", LANDED_AT, json_text_problem(F.col("content")).alias("problem"))
    return flagged.filter(F.col("problem").isNotNull()).select(
        "file_path",
        LANDED_AT,
        "problem",
        F.when(F.col("problem") == "empty", F.lit(0)).otherwise(F.lit(1)).cast("long").alias("rows_read"),
    )
