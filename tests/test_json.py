"""Decoding landed JSON: file texts decode exactly as the multi-line file reader reads the files."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelworks.sources import json_docs
from tests.compare import norm

# Made-up file texts covering the outcomes of the multi-line reader.
TEXTS = {
    "array.json": '[{"property_id": "A", "size_sqm": 85}, {"property_id": "B", "size_sqm": "85,5", "extra": 1}]',
    "object.json": '{"property_id": "C", "construction_year": "1987", "address": {"borough": "M\\u00f6wenhafen"}}',
    "unescaped.json": '{"property_id": "C2", "address": {"borough": "Möwenhafen"}}',
    "several.json": '{"property_id": "D"}\n{"property_id": "E"}\n',
    "truncated.json": '[{"property_id": "F", "size_sqm": 12',
    "trailing_comma.json": '[{"property_id": "G"},]',
    "empty.json": "",
    "blank.json": "  \n ",
    "empty_array.json": "[]",
    "nested.json": '[{"property_id": "H", "transaction_history": [{"transaction_id": "T", "sale_price_eur": 100, '
    '"market_conditions": {"demand_index": 7}}]}]',
}


@pytest.fixture(scope="module")
def landed(spark):
    root = tempfile.mkdtemp(prefix="landed-json-")
    for name, text in TEXTS.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    files = spark.createDataFrame([(n, text) for n, text in TEXTS.items()], "file_path string, content string")
    return root, files


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_text_decoding_equals_file_reader(spark, landed):
    root, files = landed
    from_files = json_docs.read_json_documents(spark, root)
    from_texts = json_docs.decode_documents(files)
    assert _rows(from_texts) == _rows(from_files)
    assert from_texts.count() == 2 + 1 + 1 + 1 + 1 + 1 + 0 + 0 + 0 + 1


def test_wrong_type_nulls_only_that_field(spark, landed):
    _, files = landed
    rows = {r["property_id"]: r for r in json_docs.decode_documents(files).collect() if r["property_id"]}
    assert rows["B"]["size_sqm"] is None
    assert rows["A"]["size_sqm"] == 85.0
    assert rows["C"]["construction_year"] is None
    assert rows["C"]["address"]["borough"] == rows["C2"]["address"]["borough"] == "Möwenhafen"
    assert rows["H"]["transaction_history"][0]["sale_price_eur"] == 100.0


def test_json_lines_one_document_per_line(spark):
    text = '{"property_id": "A"}\n\n{"property_id": "B"}\r\nnot json\n'
    files = spark.createDataFrame([("x.jsonl", text)], "file_path string, content string")
    got = [r["property_id"] for r in json_docs.decode_json_lines(files).collect()]
    assert sorted(got, key=str) == sorted(["A", "B", None], key=str)


@pytest.mark.parametrize(
    "text,problem",
    [
        ("", "empty"),
        ("  \n", "empty"),
        ("[]", "empty"),
        (" [ ] ", "empty"),
        ('{"a": 1}\n{"a": 2}', "several_values"),
        ("[1] [2]", "several_values"),
        ('[{"a": 1},]', "not_json"),
        ('[{"a": 1', "not_json"),
        ('{"a": NaN}', "not_json"),
        ('{"a": 1}', None),
        ('[{"a": 1}, {"b": 2}]', None),
        ("42", None),
        ("1" * 6000, None),
        ("[" * 200_000 + "]" * 200_000, None),
        ('{"a":' * 200_000 + "1" + "}" * 200_000 + " 7", "several_values"),
        ("[" * 200_000 + "]" * 199_999, "not_json"),
    ],
    ids=lambda x: str(x)[:20],
)
def test_classify_json_text(text, problem):
    assert json_docs.classify_json_text(text) == problem


def test_corrupt_files_report(spark):
    files = spark.createDataFrame(
        [("a.json", "[]", None), ("b.json", "[1,", None), ("c.json", "{}", None), ("d.json", "{} {}", None)],
        "file_path string, content string, landed_at timestamp_ntz",
    )
    got = {r["file_path"]: (r["problem"], r["rows_read"]) for r in json_docs.corrupt_files(files).collect()}
    assert got == {"a.json": ("empty", 0), "b.json": ("not_json", 1), "d.json": ("several_values", 1)}


def test_current_and_first_versions(spark):
    files = spark.createDataFrame(
        [("p", "2025-01-01 00:00:00", "old"), ("p", "2025-02-01 00:00:00", "new"), ("q", "2025-01-05 00:00:00", "only")],
        "file_path string, landed_at string, content string",
    ).selectExpr("file_path", "cast(landed_at as timestamp_ntz) as landed_at", "content")
    current = {r["file_path"]: r["content"] for r in json_docs.current_versions(files).collect()}
    first = {r["file_path"]: r["content"] for r in json_docs.first_versions(files).collect()}
    assert current == {"p": "new", "q": "only"}
    assert first == {"p": "old", "q": "only"}


def test_json_lines_text_decoding_equals_line_reader(spark):
    root = tempfile.mkdtemp(prefix="landed-jsonl-")
    # made-up JSON Lines file: documents, a blank line, a bad line, a wrong type
    text = '{"property_id": "A", "size_sqm": 40}\n\n{"property_id": "B", "size_sqm": "x"}\nnot json\n{"property_id": "C"}\n'
    with open(os.path.join(root, "batch.jsonl"), "w", encoding="utf-8") as fh:
        fh.write(text)
    files = spark.createDataFrame([("batch.jsonl", text)], "file_path string, content string")
    assert _rows(json_docs.decode_json_lines(files)) == _rows(json_docs.read_json_lines(spark, root))


@pytest.mark.parametrize("text", ["{}", "[]", '{"a": [1, {"b": null}], "c": "x\\n"}', "-1.5e3", "[[], {}, true]"])
def test_end_of_json_value_finds_whole_values(text):
    assert json_docs.end_of_json_value(text + " 1", 0) == len(text)


@pytest.mark.parametrize("text", ["", "{", "[1,]", '{"a" 1}', '{"a": 1,}', "[1 2]", "{1: 2}", "]", "[}", ","])
def test_end_of_json_value_refuses_other_text(text):
    with pytest.raises(ValueError):
        json_docs.end_of_json_value(text, 0)


def test_schema_of_many_files_is_inferred_in_parallel(spark, tmp_path):
    mark = "\ufeff"
    for i in range(40):
        (tmp_path / f"{i}.json").write_text(f'{mark if i else ""}[{{"a": {i},\n "b{i % 2}": "é"}}]', encoding="utf-8")
    (tmp_path / "cut.json").write_text('[{"a": 1', encoding="utf-8")  # made-up truncated file
    context = spark.sparkContext
    context.setJobGroup("infer-many", "schema of many files")
    docs = json_docs.infer_json_documents(spark, str(tmp_path))
    context.setJobGroup("", "")
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("infer-many") for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages) >= 4
    native = spark.read.option("multiLine", True).json(str(tmp_path))
    assert docs.schema == native.schema
    assert sorted(map(str, docs.collect())) == sorted(map(str, native.collect()))


def test_whole_files_are_classified_a_few_at_a_time(spark, capsys):
    texts = spark.createDataFrame([("[]",), ("{} {}",), ("[1",), ("[{}]",), (None,)], "content string")  # made-up file texts
    found = texts.select(json_docs.json_text_problem(F.col("content")).alias("problem"))
    assert [r["problem"] for r in found.collect()] == ["empty", "several_values", "not_json", None, None]
    found.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
