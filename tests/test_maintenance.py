"""Deduplication, retention, compaction of catalog tables and column statistics."""

import datetime as dt
import os

from pyspark.sql import functions as F

from aerowx.operators import maintenance
from aerowx.sources import catalog
from tests.test_aircraft import _messages, position, t

DOCS = "id bigint, info string, data string"


def test_dedup_merges_equal_json_values(spark):
    rows = [
        (5, "", '{"a": 1, "b": {"c": 12.0, "d": [1, 2]}}'),
        (3, "", '{"b": {"d": [1, 2], "c": 12.00}, "a": 1}'),
        (7, "", '{"a": "1", "b": {"c": 12, "d": [1, 2]}}'),
        (8, "", '{"a": 1, "b": {"c": 12, "d": [2, 1]}}'),
        (9, "", "not json"),
        (10, "", "not json"),
        (11, "", "not  json"),
        (12, None, None),
        (13, "", None),
        (14, "", '{"rssi": -1.5}'),
        (15, "", '{"rssi": -1.25}'),
    ]
    df = spark.createDataFrame(rows, DOCS)
    kept = {r["id"]: r["data"] for r in maintenance.dedup_documents(df).collect()}
    assert set(kept) == {3, 7, 8, 9, 11, 12, 14, 15}
    assert kept[3] == rows[1][2]
    again = maintenance.dedup_documents(maintenance.dedup_documents(df))
    assert {r["id"] for r in again.collect()} == set(kept)
    audit = maintenance.dedup_audit(df, maintenance.dedup_documents(df)).collect()[0]
    assert (audit["pre_migrate"], audit["post_migrate"], audit["removed"]) == (11, 8, 3)


def test_retention_boundaries(spark):
    as_of = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)
    cutoff = dt.datetime(2026, 11, 15)
    rows = [
        dict(position("A", cutoff), transmission_type=7),
        dict(position("B", cutoff - dt.timedelta(microseconds=1)), transmission_type=7),
        dict(position("C", cutoff - dt.timedelta(days=40)), transmission_type=3),
        dict(position("D", cutoff - dt.timedelta(days=40)), transmission_type=None),
        dict(position("E", None), transmission_type=8),
        dict(position("F", cutoff - dt.timedelta(days=1)), transmission_type=8),
    ]
    m = _messages(spark, rows)
    kept = sorted(r["hex_ident"] for r in maintenance.apply_retention(m, as_of).collect())
    assert kept == ["A", "C", "D", "E"]
    twice = maintenance.apply_retention(maintenance.apply_retention(m, as_of), as_of)
    assert sorted(r["hex_ident"] for r in twice.collect()) == kept
    assert maintenance.retention_cutoff(dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)).day == 28


def test_column_stats_close_to_exact(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "adsb_messages.parquet"))
    stats = {r["column_name"]: r for r in maintenance.column_stats(m).collect()}
    assert len(stats) == 23
    for c in ("hex_ident", "generated_time", "lat", "callsign", "transmission_type"):
        exact = m.select(F.countDistinct(c)).first()[0]
        nulls = m.where(F.col(c).isNull()).count()
        assert stats[c]["nulls"] == nulls and stats[c]["rows"] == m.count()
        assert abs(stats[c]["distinct_values"] - exact) <= 0.1 * exact


def test_rewrite_and_swap_catalog_table(spark):
    name = "messages_rewrite_test"
    catalog.ensure_messages_table(spark, name)
    rows = [dict(position("A", t(12, 0)), transmission_type=7), dict(position("B", t(12, 0, day=30)), transmission_type=3)]
    _messages(spark, rows).withColumn("parsed_date", F.to_date("parsed_time")).write.insertInto(name)
    result = catalog.rewrite_table(
        spark, name, lambda m: maintenance.apply_retention(m, dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc))
    )
    assert (result["before"], result["after"]) == (2, 1)
    assert [r["hex_ident"] for r in spark.table(name).collect()] == ["B"]
    assert spark.table(result["previous"]).count() == 2
    catalog.refresh_statistics(spark, name)
    again = catalog.rewrite_table(spark, name, lambda m: m)
    assert (again["before"], again["after"]) == (1, 1)
    assert spark.table(result["previous"]).count() == 2 and spark.table(again["previous"]).count() == 1


def test_catalog_views_and_table_jobs(spark):
    from aerowx.plans import maintenance as jobs

    name = catalog.ensure_catalog(spark, "adsb_test", "messages")
    assert catalog.ensure_catalog(spark, "adsb_test", "messages") == name
    rows = [
        dict(position("A", t(12, 0)), transmission_type=3),
        {"message_type": "MSG", "transmission_type": 1, "hex_ident": "A", "callsign": "QXA1    ", "parsed_time": t(12, 1)},
        dict(position("B", t(12, 0, day=1)), transmission_type=8),
    ]
    _messages(spark, rows).withColumn("parsed_date", F.to_date("parsed_time")).write.insertInto(name)
    assert spark.table("flights").count() == 1 and spark.table("callsigns").count() == 1
    result = jobs.expire_messages(spark, name, dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc))
    assert (result["before"], result["after"]) == (3, 2)
    assert (result["removed"], result["partitions"]) == (1, 1)
    compacted = jobs.compact_messages(spark, name)
    assert compacted["after"] == 2

    spark.createDataFrame([(1, '{"a": 1}'), (2, '{"a": 1.0}'), (3, '{"a": 2}')], "id bigint, data string").write.saveAsTable("docs_dedup_test")
    assert jobs.dedup_table(spark, "docs_dedup_test") == {"pre_migrate": 3, "post_migrate": 2, "removed": 1}


def test_interrupted_swap_is_completed(spark):
    spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, data string").write.saveAsTable("swap_docs")
    spark.createDataFrame([(1, "a")], "id bigint, data string").write.saveAsTable("swap_docs_rewrite")
    spark.sql("ALTER TABLE swap_docs RENAME TO swap_docs_previous")
    catalog.finish_interrupted_swap(spark, "swap_docs")
    assert spark.table("swap_docs").count() == 1 and spark.table("swap_docs_previous").count() == 2


def test_numbers_are_compared_by_value(spark):
    """However they are written and however many digits they have; text that is not JSON is compared as it is."""
    digits = "1" * 41
    texts = ["100", "1e2", "100.00", f"[{digits}1]", f"[{digits}2]", f"[{digits}10e-1]", "1", '1,"#end"] x', '"1"', "-0", "0.0", "01"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, data string")
    assert sorted(r["id"] for r in maintenance.dedup_documents(docs).collect()) == [0, 3, 4, 6, 7, 8, 9, 11]
