"""Texts of several JSON values, large hex values, patterns with backslashes and empty tables; all made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerowx.functions import json_values as J
from aerowx.operators import filters
from aerowx.operators import maintenance as M
from aerowx.plans import ingest, readings
from aerowx.plans import maintenance as jobs
from aerowx.sources import catalog


def test_json_text_is_one_whole_value(spark):
    texts = {
        '{"a":1}': '{"a":1}', ' [1, 2] ': "[1,2]", "5": "5", "null": "null", '{"a":1}{"b":2}': None, '{"a":1} }': None,
        "5 6": None, "1,2": None, "": None, "  ": None, '{"a":1': None, '"x" y': None, '{"a":1}]': None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.to_json(J.strict_json(F.col("t"))))
    assert dict(map(tuple, rows.collect())) == texts


def test_hex_of_any_length_is_kept(spark):
    texts = {
        '"0x1F"': "31", '"-a"': "-10", "10": "16", '"ffffffffffffffffff"': str(16**18 - 1), '"' + "f" * 31 + '"': str(16**31 - 1),
        '"' + "f" * 40 + '"': '"' + "f" * 40 + '"', '"zz"': None, '""': None, "10.5": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.to_json(J.hex_to_number(F.parse_json("t"))))
    assert dict(map(tuple, rows.collect())) == texts


def test_joined_documents_stay_apart(spark):
    docs = ['{"a":1}{"b":2}', '{"a":1}{"b":3}', '{"a":1}', '{"a": 1}']
    table = spark.createDataFrame(list(enumerate(docs)), "id bigint, data string")
    assert sorted(r["id"] for r in M.dedup_documents(table).collect()) == [0, 1, 2]


def test_backslashes_in_patterns_are_themselves(spark):
    names = spark.createDataFrame([(1, "a\\b"), (2, "ab"), (3, "a%b")], "id bigint, measurement string")
    assert [r["id"] for r in filters.filter_measurement(names, "a\\%").collect()] == [1]


def test_maintenance_runs_again_and_keeps_rows(spark):
    spark.createDataFrame([(1, "{}"), (2, "{ }"), (3, "[]")], "id bigint, data string").write.saveAsTable("rerun_docs")
    assert [jobs.dedup_table(spark, "rerun_docs")["removed"] for _ in range(3)] == [1, 0, 0]
    with pytest.raises(RuntimeError):
        catalog.rewrite_table(spark, "rerun_docs", lambda d: d.where("false"))
    assert spark.table("rerun_docs").count() == 2


def test_empty_and_undated_documents(spark, tmp_path):
    schema = "id bigint, info string, data string"
    for name, rows in {"empty": [], "undated": [(1, "", '{"measurement": "m", "time": null, "fields": {"humidity": 5}}')]}.items():
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/weather_docs.parquet")
        assert readings.hot_day_count(spark, folder).count() == 1
        assert ingest.weather_doc_rejects(spark, folder).count() + readings.readings(spark, folder).count() == len(rows)
        assert dict(readings.readings(spark, folder).dtypes).get("event_date", "date") == "date"
