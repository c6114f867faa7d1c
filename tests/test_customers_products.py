"""Customer and product jobs compared with plain-Python versions of their rules."""

import datetime
import itertools
from collections import Counter, defaultdict

import pytest

from marketlake.operators import products
from marketlake.plans import customers
from marketlake.plans import products as product_jobs
from tests import bruteforce as rules
from tests.helpers import normalize, rows_of

FOLDERS = ["sf0.001", "odd"]


def _sorted(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def _log(data_dir):
    """Log rows as (offset, ts, common, page, is it a start row)."""
    for line in rules.load(data_dir, "log_lines"):
        doc = rules.as_object(line["value"])
        if doc is not None:
            part = {k: doc.get(k) if isinstance(doc.get(k), dict) else None for k in ("common", "page")}
            common = {k: rules.text_of(v) for k, v in (part["common"] or {}).items()}
            yield line["log_offset"], rules.to_long(doc.get("ts")), common, part["page"], doc.get("start") is not None


def _instant(seconds):
    return datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_visit_sessions(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    devices = defaultdict(list)
    for offset, ts, common, page, start in _log(d):
        if not start and common.get("mid") is not None and ts is not None:
            devices[common["mid"]].append((ts, offset, common, page))
    expected = []
    for mid, rows in devices.items():
        visit = []
        for row in sorted(rows, key=lambda r: r[:2]):
            entry = row[3] is not None and row[3].get("last_page_id") in (None, "")
            if entry or not visit:
                visit = []
                expected.append((mid, visit))
            visit.append(row)
    got = rows_of(customers.visit_sessions(spark, d))
    assert got == _sorted(
        (mid, v[0][1], v[0][0], v[-1][0], len(v), sum(int(float((r[3] or {}).get("during_time") or 0)) for r in v),
         (v[0][3] or {}).get("page_id"), (v[-1][3] or {}).get("page_id"), v[0][2].get("ch"), v[0][2].get("vc"))
        for mid, v in expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_attribution(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    seen = defaultdict(list)
    for offset, ts, common, _, _ in _log(d):
        if ts is not None:
            seen[rules.to_long(common.get("uid"))].append((ts, offset, common.get("mid"), common.get("ch")))
    expected = []
    for o in rules.typed_orders(d):
        before = [t for t in seen[o[3]] if o[10] and o[3] is not None and t[0] <= o[14]]
        ts, offset, mid, ch = max(before, key=lambda t: t[:2]) if before else (None,) * 4
        expected.append((o[0], o[3], o[10], o[4], offset, ts, mid, ch))
    assert rows_of(customers.order_attribution(spark, d)) == _sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_person_ids(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    near = defaultdict(set)
    for _, _, common, _, _ in _log(d):
        ids = [f"{kind}:{common[c]}" for kind, c in (("device", "mid"), ("user", "uid")) if common.get(c)]
        for a in ids:
            near[a].update(ids)
    expected, done = [], set()
    for first in near:
        person, ahead = set(), {first} - done
        while ahead:
            person |= ahead
            ahead = set().union(*(near[m] for m in ahead)) - person
        done |= person
        kinds = Counter(m.split(":", 1)[0] for m in person)
        expected += [(*m.split(":", 1), min(person), kinds["device"], kinds["user"]) for m in person]
    assert rows_of(customers.person_ids(spark, d)) == _sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_profile(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    users = rules.current(d, "db_changes", "user_info")
    ordered, counts, paid, pieces, visits = defaultdict(list), Counter(), Counter(), defaultdict(Counter), defaultdict(list)
    for o in rules.typed_orders(d):
        ordered[o[3]].append(o)
    for table in ("cart_info", "favor_info"):
        counts.update((table, rules.to_long(f.get("user_id"))) for f in rules.facts_of(d, table))
    for p in rules.facts_of(d, "payment_info"):
        paid[rules.to_long(p.get("user_id"))] += rules.dec(p.get("total_amount")) or 0
    for w in rules.order_wide(d):
        if w[23] is not None:
            pieces[w[2]][w[23]] += w[7] or 0
    for _, ts, common, _, _ in _log(d):
        if ts is not None:
            visits[rules.to_long(common.get("uid"))].append(ts)
    expected = []
    for user, data in users.items():
        days = [datetime.date.fromisoformat(o[12]) for o in ordered[user] if o[12]]
        last = max(days, default=None)
        expected.append((
            user, data.get("user_level"), len(ordered[user]), rules.dec(sum(o[4] or 0 for o in ordered[user])), last,
            (datetime.date(2024, 3, 4) - last).days if last else None, rules.dec(paid[user]), counts["cart_info", user],
            counts["favor_info", user], min(pieces[user], key=lambda c: (-pieces[user][c], c), default=None),
            len({rules.local_day(t) for t in visits[user]}), max(visits[user], default=None)))
    assert rows_of(customers.user_profile(spark, d)) == _sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bought_together(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    baskets = defaultdict(set)
    for line in rules.facts_of(d, "order_detail"):
        order, sku = rules.to_long(line.get("order_id")), rules.to_long(line.get("sku_id"))
        if order is not None and sku is not None:
            baskets[order].add(sku)
    single = Counter(s for b in baskets.values() for s in b)
    both = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    assert rows_of(product_jobs.bought_together(spark, d)) == _sorted(
        (a, b, n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in both.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_at_order(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    history = defaultdict(list)
    for c in rules.changes(d, "catalog_changes", "catalog"):
        if c["table"] == "sku_info" and c["ts"] is not None and c["type"] in ("insert", "bootstrap-insert", "update", "delete"):
            history[rules.to_long(c["data"].get("id"))].append((c["ts"], c["offset"], c["type"], rules.dec(c["data"].get("price"))))
    expected = []
    for line in rules.facts_of(d, "order_detail"):
        sku, time, price = rules.to_long(line.get("sku_id")), rules.local_time(line.get("create_time")), rules.dec(line.get("order_price"))
        known = [c for c in history[sku] if time and sku is not None and c[0] * 1000 <= rules._ms(time)]
        ts, _, kind, listed = max(known, key=lambda c: c[:2]) if known else (None, None, "delete", None)
        if kind == "delete":
            ts = listed = None
        gap = None if None in (price, listed, rules.to_long(line.get("sku_num"))) else (price - listed) * rules.to_long(line.get("sku_num"))
        expected.append((rules.to_long(line.get("id")), rules.to_long(line.get("order_id")), sku, time, price, listed,
                         None if ts is None else _instant(ts), gap))
    assert rows_of(product_jobs.price_at_order(spark, d)) == _sorted(expected)


def test_product_keyword_stats(spark, data_root):
    d = f"{data_root}/sf0.001"
    words = {w["word"].strip().lower() for w in rules.load(d, "seg_dict")} - {""}
    expected = Counter()
    for row in rules.product_stats(d):
        for token in rules.segment(row[3], words, max(map(len, words))) if row[3] else []:
            for source, n in (("CLICK", row[12]), ("CART", row[14]), ("ORDER", row[17])):
                if n:
                    expected[row[0], row[1], token, source] += n
    got = product_jobs.product_keyword_stats(spark, d)
    assert got.columns == ["stt", "edt", "keyword", "source", "ct", "ts"]
    assert rows_of(got) == _sorted((*key, n, 0) for key, n in expected.items())


def test_price_of_the_last_change_in_a_second(spark):
    schema = "table string, valid boolean, type string, ts long, change_offset long, data map<string,string>"
    changes = [("sku_info", True, t, ts, n, {"id": "1", "price": p})
               for n, (t, ts, p) in enumerate([("insert", 10, "5"), ("update", 10, "6.50"), ("delete", 20, "6.50")])]
    periods = products.price_periods(spark.createDataFrame(changes, schema))
    lines = spark.createDataFrame([(n, 1, 1, _instant(t), 7, 2) for n, t in enumerate([9, 10, 19, 20])],
                                  "id int, order_id int, sku_id long, create_time timestamp, order_price int, sku_num int")
    got = {r.detail_id: r.gap_amount for r in products.price_gaps(lines, periods).collect()}
    assert {k: v and float(v) for k, v in got.items()} == {0: None, 1: 1.0, 2: 1.0, 3: None}
