"""Product measures read each log line once."""

import json

from marketlake.operators import stats
from marketlake.sources.logs import parse_log_lines


def test_page_measures_parse_the_log_once(spark):
    # Log lines made up for this test.
    page = {"page_id": "good_detail", "item": "5"}
    shown = [{"item_type": "sku_id", "item": "6"}, {"item_type": "activity_id", "item": "7"}, {"item_type": "sku_id", "item": "x"}]
    texts = [{"page": page, "ts": 1, "displays": shown}, {"page": {"page_id": "home"}, "ts": 2, "displays": shown[:1]},
             {"page": page, "ts": 3}, {"page": page, "ts": 4, "start": None}, {"page": page, "ts": 5, "start": {}}]
    lines = spark.createDataFrame([(i, json.dumps(t)) for i, t in enumerate(texts)], "log_offset long, value string")
    measures = stats.product_page_measures(parse_log_lines(lines, ()))
    rows = measures.filter("sku_id is not null").select("ms", "sku_id", "click_ct", "display_ct").collect()
    assert sorted(map(tuple, rows)) == [(1, 5, 1, None), (1, 6, None, 1), (2, 6, None, 1), (3, 5, 1, None), (4, 5, 1, None)]
    assert measures._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_product_stats_count_an_order_once_without_multiplying_rows(spark):
    rows = [(1, 5, 10, None, 1), (1, 5, 10, None, 2), (2, 5, 11, None, 3), (3, 5, None, 10, None), (4, 5, None, None, 4)]
    measures = spark.createDataFrame(rows, "ms long, sku_id long, _order_o long, _order_p long, order_sku_num int")
    found = stats.product_stats(measures)
    assert [tuple(r) for r in found.select("order_ct", "paid_order_ct", "refund_order_ct", "order_sku_num").collect()] == [(2, 1, 0, 10)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
