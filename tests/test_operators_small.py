"""Operators on small hand-built inputs, including odd rows."""

import datetime
import decimal

from pyspark.sql import functions as F

from marketlake.operators import logins, orders, ticks
from marketlake.sources import access_log
from marketlake.sources.changes import parse_changes
from marketlake.sources.logs import parse_log_lines

UTC = datetime.timezone.utc


def _log(spark, rows):
    df = spark.createDataFrame(rows, "log_offset long, value string")
    return parse_log_lines(df.withColumn("recv_ts", F.current_timestamp()))


def test_only_exact_json_objects_are_log_rows(spark):
    # Made-up log lines: valid, trailing brace, array, number, empty, single quotes.
    rows = [(1, '{"ts": 1}'), (2, '{"ts": 1}}'), (3, "[]"), (4, "42"), (5, ""), (6, "{'a': 1}"), (7, ' {"ts":2} ')]
    got = {r.log_offset: r.valid for r in _log(spark, rows).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: True}


def _changes(spark, rows, feed="db"):
    df = spark.createDataFrame(rows, "change_offset long, value string").withColumn("recv_ts", F.current_timestamp())
    return parse_changes(df, feed)


def test_change_validity_and_exact_number_text(spark):
    rows = [
        (1, '{"table":"t","type":"insert","ts":1,"data":{"id":1,"amount":12.0,"name":"x","note":null}}'),
        (2, '{"table":"","type":"insert","ts":1,"data":{"id":2}}'),
        (3, '{"table":"t","type":"insert","ts":1,"data":{}}'),
        (4, '{"table":"t","type":"insert","ts":1,"data":null}'),
        (5, '{"table":"t","type":"insert","ts":1,"data":{"id":"5"}}}'),
    ]
    got = {r.change_offset: (r.valid, r.data) for r in _changes(spark, rows).collect()}
    assert got[1] == (True, {"id": "1", "amount": "12.0", "name": "x", "note": None})
    assert [got[i][0] for i in (2, 3, 4, 5)] == [False, False, False, False]


def test_order_detail_join_bounds_are_inclusive(spark):
    t0 = datetime.datetime(2024, 3, 1, 0, 0, 0, tzinfo=UTC)
    o = spark.createDataFrame([(1, 1, 1, "1001", t0, decimal.Decimal("1.00"), decimal.Decimal("0.00"))],
                              "id long, user_id long, province_id long, order_status string, create_time timestamp, "
                              "total_amount decimal(16,2), feight_fee decimal(16,2)")
    d = spark.createDataFrame(
        [(10 + s, 1, 5, "n", 1, t0 + datetime.timedelta(seconds=s), decimal.Decimal("1.00")) for s in (-6, -5, 5, 6)],
        "id long, order_id long, sku_id long, sku_name string, sku_num long, create_time timestamp, "
        "split_total_amount decimal(16,2)",
    ).withColumn("order_price", F.lit(None).cast("decimal(16,2)")).withColumn(
        "split_activity_amount", F.lit(None).cast("decimal(16,2)")).withColumn(
        "split_coupon_amount", F.lit(None).cast("decimal(16,2)"))
    got = sorted(r.detail_id for r in orders.join_order_detail(o, d).collect())
    assert got == [5, 15]


def test_retention_percentages_round_half_up(spark):
    counts = spark.createDataFrame([(datetime.date(2024, 1, 1), 3, 1, 2, 0, 0, 0, 0, 3, 0, 0)],
                                   "base_day date, user_count long, remain1 long, remain2 long, remain3 long, "
                                   "remain4 long, remain5 long, remain6 long, remain7 long, remain15 long, remain30 long")
    r = logins.retention_rates(counts).first()
    assert (r.day1, r.day2, r.day3, r.day7) == ("33.33%", "66.67%", "0.00%", "100.00%")


def test_pair_average_truncates_toward_zero_and_skips_bad_lines(spark):
    lines = spark.createDataFrame(
        [(0, "1,3"), (1, " 1 , -6 "), (2, "1,2,3"), (3, "x,1"), (4, "1,4"), (5, "2,-3"), (6, "2,0"), (7, "1")],
        "line_no long, line string")
    got = sorted(tuple(r) for r in ticks.pair_average(ticks.parse_kv_lines(lines)).collect())
    assert got == [(1, 1, -1), (2, 1, -1)]


def test_access_frames_decode_and_round_trip(spark):
    good = access_log.encode_message({"ip": "10.0.0.1", "time": "1709222400000", "type": "GET", "api": "/a", "num": " 7 "})
    unknown = good + b"\x32\x01x"  # field 6, skipped
    frames = spark.createDataFrame(
        [(1, good), (2, unknown), (3, good[:-2]), (4, b""), (5, b"\x0a\x02\xff\xfe")],
        "frame_offset long, payload binary")
    typed = {r.frame_offset: r for r in access_log.typed_access_log(frames).collect()}
    assert sorted(typed) == [1, 2, 4]
    assert typed[1].num == 7 and typed[1].event_time == datetime.datetime(2024, 2, 29, 16, 0)
    assert typed[4].ip is None and typed[4].num is None
    assert sorted(r.frame_offset for r in access_log.quarantined_frames(frames).collect()) == [3, 5]
    again = access_log.typed_access_log(
        access_log.typed_access_log(frames).select("frame_offset", access_log.encoded_payload().alias("payload")))
    assert sorted((r.frame_offset, r.ip, r.num) for r in again.collect()) == sorted(
        (r.frame_offset, r.ip, r.num) for r in typed.values())


def test_compaction_rewrites_only_the_given_day(spark, tmp_path):
    from marketlake.sources import sinks

    path = str(tmp_path / "stats")
    schema = "stt string, keyword string, source string, ct long, ts long"
    v1 = spark.createDataFrame([("2024-03-01 00:00:00", "a", "SEARCH", 1, 1), ("2024-03-02 00:00:00", "b", "SEARCH", 5, 1)], schema)
    v2 = spark.createDataFrame([("2024-03-01 00:00:00", "a", "SEARCH", 2, 2), ("2024-03-02 00:00:00", "b", "SEARCH", 6, 2)], schema)
    sinks.append_stats(v1, path)
    sinks.append_stats(v2, path)
    sinks.compact_stats(spark, path, ["stt", "keyword", "source"], dt="2024-03-01")
    rows = sorted((str(r.dt), r.ct, r.ts) for r in spark.read.parquet(path).collect())
    assert rows == [("2024-03-01", 2, 2), ("2024-03-02", 5, 1), ("2024-03-02", 6, 2)]
    latest = sinks.publish_stats(spark.createDataFrame([], schema), path, ["stt", "keyword", "source"])
    assert sorted((r.keyword, r.ct) for r in latest.collect()) == [("a", 2), ("b", 6)]
