"""Capture jobs, order lifecycles and compaction against plain-Python versions of their rules."""

import json

from pyspark.sql import functions as F

from marketlake.operators.orders import order_lifecycle
from marketlake.plans import capture
from marketlake.sources.changes import captured_changes, parse_changes


def _changes(spark, rows):
    """Parsed changes from (table, type, ts, data) rows, offsets in order; made up for the tests."""
    values = [(i, json.dumps({"database": "shop", "table": t, "type": k, "ts": ts, "data": d}), None)
              for i, (t, k, ts, d) in enumerate(rows)]
    return parse_changes(spark.createDataFrame(values, "change_offset long, value string, recv_ts timestamp"), "db")


def test_captured_changes_carry_both_images(spark):
    feed = captured_changes(_changes(spark, [
        ("t", "insert", 1, {"id": 1, "v": "a"}), ("t", "insert", 1, {"id": 2, "v": "a"}), ("t", "delete", 2, {"id": 2}),
        ("t", "update", 10, {"id": 1, "v": "b"}), ("t", "update", 10, {"id": 1, "v": "b"}),
        ("t", "delete", 11, {"id": 1, "v": "b"}), ("t", "delete", 12, {"id": 1}), ("t", "insert", 13, {"id": 2, "v": None}),
    ]), 10)
    got = [(r.id, r.op, r.change_offset, r.before and r.before["v"], r.after and r.after["v"])
           for r in feed.sort("id", F.col("change_offset").asc_nulls_first()).collect()]
    assert got == [("1", "r", None, None, "a"), ("1", "u", 3, "a", "b"), ("1", "d", 5, "b", None), ("2", "c", 7, None, None)]


def test_log_table_keeps_objects_and_goes_on_behind_the_last_offset(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    half = lines.agg(F.median("log_offset")).first()[0]
    lines.filter(F.col("log_offset") < half).write.parquet(f"{tmp_path}/half/log_lines.parquet")
    capture.behaviour_log_table(spark, f"{tmp_path}/half", out_dir=f"{tmp_path}/table")
    table = capture.behaviour_log_table(spark, sf0001, out_dir=f"{tmp_path}/table")
    rows = {r.log_offset: r for r in table.collect()}
    valid = 0
    for line in lines.collect():
        try:
            doc = json.loads(line.value)
        except (TypeError, ValueError):
            doc = None
        assert (line.log_offset in rows) == isinstance(doc, dict)
        if isinstance(doc, dict):
            valid += 1
            row = rows[line.log_offset]
            assert row.ts == doc.get("ts") and (row.start is None) == (doc.get("start") is None)
            assert (row.dt is None) == (row.ts is None)
            assert row.common["mid"] == doc["common"].get("mid")
    assert table.count() == valid


def test_order_lifecycle(spark):
    order = {"id": 1, "user_id": 5, "total_amount": 9.5, "create_time": "2024-03-01 08:00:00"}
    got = order_lifecycle(_changes(spark, [
        ("comment_info", "insert", 1, {"id": 1, "order_id": "1"}),
        ("order_info", "insert", 1709251200, order | {"order_status": "1001"}),
        ("order_info", "update", 1709251260, order | {"id": "1", "order_status": "1002"}),
        ("order_info", "update", 1709251270, order | {"order_status": "1002"}),
        ("order_info", "delete", 1709251280, order),
        ("order_refund_info", "insert", 1709251290, {"id": 1, "order_id": 1, "refund_amount": 2.25, "create_time": "2024-03-02 08:00:00"}),
        ("order_refund_info", "insert", 1709251290, {"id": 2, "order_id": 1, "refund_amount": None}),
        ("order_info", "insert", 1709251200, order | {"id": 2, "order_status": "1003"}),
    ])).sort("order_id").collect()
    assert [(r.order_status, r.pay_seconds, r.refund_count, float(r.refund_amount), r.comment_count) for r in got] == [
        ("1002", 60, 2, 2.25, 1), ("1003", None, 0, 0.0, 0)]
    assert got[0].cancel_time is None and got[1].cancel_time is not None


def test_a_late_change_in_a_later_run_corrects_the_feed(spark, tmp_path):
    # Change messages made up for the test; the times of the second run's lie between or before the first run's.
    def arrive(rows):
        values = [(i, json.dumps({"database": "shop", "table": "t", "type": kind, "ts": 1709222400 + ts, "data": data}), None) for i, kind, ts, data in rows]
        spark.createDataFrame(values, "change_offset long, value string, recv_ts timestamp").write.mode("append").parquet(f"{tmp_path}/db_changes.parquet")

    def feed(at):
        rows = capture.snapshot_then_changes(spark, str(tmp_path), at=at, out_dir=f"{tmp_path}/{at[11:13]}").collect()
        return sorted((r.id, r.change_offset or -1, r.op, r.before and r.before["v"], r.after and r.after["v"]) for r in rows)

    arrive([(0, "insert", 0, {"id": 1, "v": "a"}), (1, "insert", 0, {"id": 2, "v": "x"}), (2, "update", 9000, {"id": 1, "v": "a"}), (3, "insert", 9500, {"id": 3, "v": "n"})])
    assert feed("2024-03-01 01:00:00") == [("1", -1, "r", None, "a"), ("2", -1, "r", None, "x"), ("3", 3, "c", None, "n")]
    arrive([(4, "update", 8000, {"id": 1, "v": "late"}), (5, "delete", 60, {"id": 2})])
    want = [("1", -1, "r", None, "a"), ("1", 2, "u", "late", "a"), ("1", 4, "u", "a", "late"), ("3", 3, "c", None, "n")]
    assert feed("2024-03-01 01:00:00") == want == feed("2024-03-01 01:00:00")
    assert [r[:3] for r in feed("2024-03-01 02:30:00")] == [("1", -1, "r"), ("1", 2, "u"), ("3", 3, "c")]


def test_a_stopped_rewrite_is_completed_before_the_next_write(spark, tmp_path):
    from marketlake.sources import sinks
    path = str(tmp_path / "stats")
    rows = spark.createDataFrame([("2024-03-01 00:00:00", "a", 1), ("2024-03-01 00:00:00", "a", 2), ("2024-03-02 00:00:00", "b", 1)], "stt string, k string, ts long")
    sinks.append_stats(rows, path)
    # As if a stop had come after the old partition went and before the new one stood.
    rows.filter("ts = 2").selectExpr("*", "to_date(stt) dt").write.partitionBy("dt").parquet(f"{path}_rewrites/half")
    spark.createDataFrame([("half", False)], "name string, done boolean").write.parquet(f"{path}_rewrites/notes")
    rows.filter("ts > 2").selectExpr("*", "date'2024-03-01' dt").write.mode("overwrite").parquet(f"{path}/dt=2024-03-01")
    sinks.append_stats(rows.filter("k = 'b'"), path)
    assert sorted((r.k, r.ts) for r in spark.read.parquet(path).collect()) == [("a", 2), ("b", 1), ("b", 1)]
    sinks.compact_stats(spark, path, ["stt", "k"])
    assert sorted((r.k, r.ts) for r in spark.read.parquet(path).collect()) == [("a", 2), ("b", 1)]
