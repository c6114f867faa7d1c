"""The whole warehouse run compared with plain-Python versions of its layers."""

from collections import Counter

import pytest

from marketlake.plans.full_run import warehouse_run
from tests import bruteforce as rules


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_every_dataset_holds_what_its_layer_gives_also_when_run_again(spark, data_root, folder, monkeypatch, tmp_path):
    d = f"{data_root}/{folder}"
    expected = Counter({f"dwd_{kind}_log": 0 for kind in ("start", "page", "display")})
    expected.update(f"dwd_{row[1]}_log" for row in rules.base_log_split(d) if row[1] != "dirty")
    routed = rules.db_route_changes(d)
    for row in routed:
        expected[row[5]] += row[4] == "kafka"
    expected.update(sink for sink, _, _ in rules.dim_tables_upsert(d))

    # Later layers see only page rows and the routed facts, with the fields that their rule lists.
    def routed_facts(_, table):
        first = {}
        for row in sorted((r for r in routed if r[4] == "kafka" and r[2] == table and r[3] == "insert"), key=lambda r: r[1]):
            if row[6].get("id") is not None:
                first.setdefault(row[6]["id"], row[6])
        return list(first.values())

    page_rows = [row for row in rules.log_rows(d)[0] if not row["start"]]
    monkeypatch.setattr(rules, "facts_of", routed_facts)
    monkeypatch.setattr(rules, "log_rows", lambda _: (page_rows, []))
    layers = {
        "dwm_unique_visitor": rules.unique_visits, "dwm_user_jump_detail": rules.bounces, "dwm_order_wide": rules.order_wide,
        "dwm_payment_wide": rules.payment_wide, "visitor_stats": rules.visitor_stats, "product_stats": rules.product_stats,
        "province_stats": rules.province_stats,
    }
    expected |= Counter({name: len(layer(d)) for name, layer in layers.items()})
    searches = {row["log_offset"]: row["ts"] // 10_000 for row in page_rows if row["ts"] is not None}
    expected["keyword_stats"] = len({(searches[offset], word) for offset, _, word in rules.extract_keywords(d)})

    for _ in range(2):
        got = warehouse_run(spark, d, out_dir=f"{tmp_path}/warehouse")
        assert {row.dataset: row.records for row in got.collect()} == dict(expected)
