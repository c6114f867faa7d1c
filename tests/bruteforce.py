"""Plain-Python versions of the warehouse rules, written from their definitions.

They run on small tables only and serve as independent answers for jobs
that have no reference SQL.
"""

import datetime
import json

import pyarrow.parquet as pq
import regex

ZONE = datetime.timezone(datetime.timedelta(hours=8))


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def as_object(text):
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def to_long(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    try:
        return int(str(v).strip())
    except ValueError:
        return None


def local_day(ms):
    return datetime.datetime.fromtimestamp(ms / 1000, ZONE).date()


def log_rows(data_dir):
    """Valid log rows in offset order with the repaired flag, plus dirty offsets."""
    lines = sorted(load(data_dir, "log_lines"), key=lambda r: r["log_offset"])
    rows, dirty, seen_new = [], [], set()
    for r in lines:
        doc = as_object(r["value"])
        if doc is None:
            dirty.append(r["log_offset"])
            continue
        common = doc.get("common") if isinstance(doc.get("common"), dict) else {}
        page = doc.get("page") if isinstance(doc.get("page"), dict) else None
        is_new = text_of(common.get("is_new"))
        mid = text_of(common.get("mid"))
        if mid is not None and is_new == "1":
            if mid in seen_new:
                is_new = "0"
            seen_new.add(mid)
        rows.append({
            "log_offset": r["log_offset"], "mid": mid, "is_new": is_new,
            "ar": text_of(common.get("ar")), "ch": text_of(common.get("ch")), "vc": text_of(common.get("vc")),
            "start": doc.get("start") is not None, "page": page,
            "displays": doc.get("displays") if isinstance(doc.get("displays"), list) else None,
            "ts": to_long(doc.get("ts")),
        })
    return rows, dirty


def is_entry(row):
    return row["page"] is not None and row["page"].get("last_page_id") in (None, "")


def base_log_split(data_dir):
    rows, dirty = log_rows(data_dir)
    out = [(o, "dirty", None, None, None, None, None, None, None) for o in dirty]
    for r in rows:
        page = r["page"] or {}
        kind = "start" if r["start"] else "page"
        out.append((r["log_offset"], kind, None, r["mid"], r["is_new"], text_of(page.get("page_id")),
                    text_of(page.get("item")), text_of(page.get("item_type")), r["ts"]))
        if kind == "page" and r["displays"]:
            for i, d in enumerate(r["displays"], 1):
                d = d if isinstance(d, dict) else {}
                out.append((r["log_offset"], "display", i, r["mid"], r["is_new"], text_of(page.get("page_id")),
                            text_of(d.get("item")), text_of(d.get("item_type")), r["ts"]))
    return out


def unique_visits(data_dir):
    rows, _ = log_rows(data_dir)
    best = {}
    for r in rows:
        if not is_entry(r) or r["mid"] is None or r["ts"] is None:
            continue
        key = (r["mid"], local_day(r["ts"]))
        if key not in best or (r["ts"], r["log_offset"]) < (best[key]["ts"], best[key]["log_offset"]):
            best[key] = r
    return [(m, d, r["log_offset"], r["ts"], text_of(r["page"].get("page_id")), r["is_new"], r["ar"], r["ch"], r["vc"])
            for (m, d), r in best.items()]


def bounces(data_dir, within=10_000):
    rows, _ = log_rows(data_dir)
    by_mid = {}
    for r in rows:
        if not r["start"] and r["mid"] is not None and r["ts"] is not None:
            by_mid.setdefault(r["mid"], []).append(r)
    out = []
    for seq in by_mid.values():
        seq.sort(key=lambda r: (r["ts"], r["log_offset"]))
        for i, r in enumerate(seq):
            if is_entry(r) and (i + 1 == len(seq) or seq[i + 1]["ts"] >= r["ts"] + within):
                out.append((r["log_offset"], r["mid"], r["ts"], text_of(r["page"].get("page_id")), r["is_new"],
                            r["ar"], r["ch"], r["vc"]))
    return out


TOKEN = regex.compile(r"\p{Han}+|[\p{L}\p{N}--\p{Han}]+", regex.V1)
HAN = regex.compile(r"^\p{Han}+$")


def segment(text, words, max_len):
    out = []
    for tok in TOKEN.findall(text):
        if not HAN.match(tok):
            out.append(tok.lower())
            continue
        i = 0
        while i < len(tok):
            step = 1
            for n in range(min(max_len, len(tok) - i), 1, -1):
                if tok[i:i + n] in words:
                    step = n
                    break
            out.append(tok[i:i + step])
            i += step
    return out


def extract_keywords(data_dir):
    rows, _ = log_rows(data_dir)
    words = {str(w["word"]).strip().lower() for w in load(data_dir, "seg_dict")}
    words.discard("")
    max_len = max(len(w) for w in words)
    out = []
    for r in rows:
        page = r["page"] or {}
        if text_of(page.get("page_id")) == "good_list" and page.get("item") is not None and r["ts"] is not None:
            for i, k in enumerate(segment(text_of(page.get("item")), words, max_len), 1):
                out.append((r["log_offset"], i, k))
    return out


def changes(data_dir, name, feed):
    out = []
    for r in load(data_dir, name):
        doc = as_object(r["value"])
        if doc is None:
            continue
        table, data = doc.get("table"), doc.get("data")
        if not isinstance(table, str) or not table or not isinstance(data, dict) or not data:
            continue
        out.append({"feed": feed, "offset": r["change_offset"], "table": table, "type": doc.get("type"),
                    "ts": to_long(doc.get("ts")), "data": {k: text_of(v) for k, v in data.items()}})
    return out


def rules_at(rule_rows, ts_ms):
    store = {}
    for r in sorted(rule_rows, key=lambda r: r["event_offset"]):
        if r["ts_ms"] > ts_ms:
            continue
        before = dict(r["before"] or [])
        after = dict(r["after"] or [])
        if r["op"] in ("u", "d"):
            store.pop((before.get("source_table"), before.get("operate_type")), None)
        if r["op"] in ("r", "c", "u") and r["after"] is not None:
            store[(after.get("source_table"), after.get("operate_type"))] = after
    return store


def db_route_changes(data_dir):
    rule_rows = load(data_dir, "rule_changes")
    out = []
    for c in changes(data_dir, "db_changes", "db") + changes(data_dir, "catalog_changes", "catalog"):
        typ = "insert" if c["type"] == "bootstrap-insert" else c["type"]
        rule = rules_at(rule_rows, (c["ts"] or 0) * 1000).get((c["table"], typ)) if c["ts"] is not None else None
        if rule is None or rule.get("sink_type") not in ("kafka", "hbase"):
            continue
        cols = (rule.get("sink_columns") or "").split(",")
        data = {k: v for k, v in c["data"].items() if k in cols}
        out.append((c["feed"], c["offset"], c["table"], typ, rule["sink_type"], rule["sink_table"], data,
                    rule.get("sink_pk"), c["ts"]))
    return out


def dim_tables_upsert(data_dir):
    rows = [r for r in db_route_changes(data_dir) if r[4] == "hbase"]
    rows.sort(key=lambda r: (r[8], r[1]))
    tables = {}
    for feed, off, table, typ, st, sink, data, pk, ts in rows:
        key_col = pk if pk else "id"
        pk_val = data.get(key_col)
        if pk_val is None:
            continue
        key = (sink, pk_val)
        if typ == "delete":
            tables.pop(key, None)
        else:
            tables.setdefault(key, {}).update(data)
    return [(s, p, d) for (s, p), d in tables.items()]


def cdc_current_tables(data_dir):
    rows = [c for c in changes(data_dir, "db_changes", "db") if c["data"].get("id") is not None]
    rows.sort(key=lambda c: (c["ts"] if c["ts"] is not None else -1, c["offset"]))
    state = {}
    for c in rows:
        key = (c["table"], c["data"]["id"])
        if c["type"] in ("insert", "bootstrap-insert", "update"):
            state[key] = c["data"]
        elif c["type"] == "delete":
            state.pop(key, None)
    return [(t, i, d) for (t, i), d in state.items()]


def dec(v):
    import decimal
    if v is None:
        return None
    try:
        return decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"))
    except decimal.InvalidOperation:
        return None


def local_time(text):
    if not isinstance(text, str):
        return None
    try:
        t = datetime.datetime.strptime(text.strip(), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(tzinfo=ZONE).astimezone(datetime.timezone.utc).replace(tzinfo=None)


def facts_of(data_dir, table):
    first = {}
    for c in changes(data_dir, "db_changes", "db"):
        if c["table"] == table and c["type"] == "insert" and c["data"].get("id") is not None:
            key = c["data"]["id"]
            if key not in first or c["offset"] < first[key]["offset"]:
                first[key] = c
    return [c["data"] for c in first.values()]


def typed_orders(data_dir):
    out = []
    for d in facts_of(data_dir, "order_info"):
        ct = local_time(d.get("create_time"))
        local = ct.replace(tzinfo=datetime.timezone.utc).astimezone(ZONE) if ct else None
        out.append((to_long(d.get("id")), to_long(d.get("province_id")), d.get("order_status"), to_long(d.get("user_id")),
                    dec(d.get("total_amount")), dec(d.get("activity_reduce_amount")), dec(d.get("coupon_reduce_amount")),
                    dec(d.get("original_total_amount")), dec(d.get("feight_fee")), local_time(d.get("expire_time")), ct,
                    local_time(d.get("operate_time")), local.strftime("%Y-%m-%d") if local else None,
                    local.strftime("%H") if local else None,
                    int(ct.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000) if ct else None))
    return out


def current(data_dir, name, table, feed="x"):
    rows = [c for c in changes(data_dir, name, feed) if c["table"] == table and c["data"].get("id") is not None]
    rows.sort(key=lambda c: (c["ts"] if c["ts"] is not None else -1, c["offset"]))
    state = {}
    for c in rows:
        if c["type"] in ("insert", "bootstrap-insert", "update"):
            state[c["data"]["id"]] = c["data"]
        elif c["type"] == "delete":
            state.pop(c["data"]["id"], None)
    return {to_long(k): v for k, v in state.items() if to_long(k) is not None}


def order_wide(data_dir, as_of=datetime.date(2024, 3, 4)):
    orders = {to_long(d.get("id")): d for d in facts_of(data_dir, "order_info")}
    users = current(data_dir, "db_changes", "user_info")
    prov = current(data_dir, "catalog_changes", "base_province")
    sku = current(data_dir, "catalog_changes", "sku_info")
    spu = current(data_dir, "catalog_changes", "spu_info")
    c3 = current(data_dir, "catalog_changes", "base_category3")
    tm = current(data_dir, "catalog_changes", "base_trademark")
    out = []
    for d in facts_of(data_dir, "order_detail"):
        o = orders.get(to_long(d.get("order_id")))
        if o is None:
            continue
        ot, dt = local_time(o.get("create_time")), local_time(d.get("create_time"))
        if ot is None or dt is None or abs((dt - ot).total_seconds()) > 5:
            continue
        u = users.get(to_long(o.get("user_id")), {})
        age = None
        if u.get("birthday"):
            try:
                age = (as_of - datetime.date.fromisoformat(u["birthday"])).days // 365
            except ValueError:
                age = None
        p = prov.get(to_long(o.get("province_id")), {})
        s = sku.get(to_long(d.get("sku_id")))
        spu_id = to_long(s.get("spu_id")) if s else None
        c3_id = to_long(s.get("category3_id")) if s else None
        tm_id = to_long(s.get("tm_id")) if s else None
        out.append((to_long(d.get("id")), to_long(d.get("order_id")), to_long(o.get("user_id")),
                    to_long(o.get("province_id")), o.get("order_status"), ot, to_long(d.get("sku_id")),
                    to_long(d.get("sku_num")), dec(d.get("order_price")), dec(d.get("split_total_amount")),
                    dec(d.get("split_activity_amount")), dec(d.get("split_coupon_amount")), dec(o.get("total_amount")),
                    dec(o.get("feight_fee")), u.get("gender"), age, p.get("name"), p.get("area_code"),
                    p.get("iso_code"), p.get("iso_3166_2"), s.get("sku_name") if s else d.get("sku_name"), spu_id,
                    spu.get(spu_id, {}).get("spu_name"), c3_id, c3.get(c3_id, {}).get("name"), tm_id,
                    tm.get(tm_id, {}).get("tm_name")))
    return out


def _fmt(ms):
    return datetime.datetime.fromtimestamp(ms / 1000, ZONE).strftime("%Y-%m-%d %H:%M:%S")


def visitor_stats(data_dir):
    rows, _ = log_rows(data_dir)
    acc = {}

    def add(ts, keys, **m):
        w = ts // 10000 * 10000
        k = (w, *keys)
        cur = acc.setdefault(k, {"uv_ct": 0, "pv_ct": 0, "sv_ct": 0, "uj_ct": 0, "dur_sum": 0})
        for name, v in m.items():
            cur[name] += v

    for r in rows:
        if not r["start"] and r["page"] is not None and r["ts"] is not None:
            dur = r["page"].get("during_time")
            try:
                dur = int(float(dur)) if dur is not None else 0
            except ValueError:
                dur = 0
            add(r["ts"], (r["vc"], r["ch"], r["ar"], r["is_new"]), pv_ct=1, dur_sum=dur, sv_ct=1 if is_entry(r) else 0)
    for m, d, off, ts, pid, is_new, ar, ch, vc in unique_visits(data_dir):
        add(ts, (vc, ch, ar, is_new), uv_ct=1)
    for off, mid, ts, pid, is_new, ar, ch, vc in bounces(data_dir):
        add(ts, (vc, ch, ar, is_new), uj_ct=1)
    return [(_fmt(w), _fmt(w + 10000), vc, ch, ar, nw, m["uv_ct"], m["pv_ct"], m["sv_ct"], m["uj_ct"], m["dur_sum"], 0)
            for (w, vc, ch, ar, nw), m in acc.items()]


def payment_wide(data_dir):
    wide = order_wide(data_dir)
    by_order = {}
    for w in wide:
        by_order.setdefault(w[1], []).append(w)
    out = []
    for p in facts_of(data_dir, "payment_info"):
        cb = local_time(p.get("callback_time"))
        if cb is None:
            continue
        for w in by_order.get(to_long(p.get("order_id")), []):
            if cb - datetime.timedelta(minutes=30) <= w[5] <= cb:
                out.append({"order_id": to_long(p.get("order_id")), "sku_id": w[6], "amount": w[9], "time": cb})
    return out


def _ms(t):
    return int(t.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)


def product_stats(data_dir, daily=False):
    import decimal
    rows, _ = log_rows(data_dir)
    acc = {}
    zero = decimal.Decimal("0.00")
    size = 86_400_000 if daily else 10000

    def add(sku, ms, **m):
        if sku is None or ms is None:
            return
        if daily:
            start = (ms + 8 * 3600_000) // 86_400_000 * 86_400_000 - 8 * 3600_000
        else:
            start = ms // 10000 * 10000
        k = (start, sku)
        cur = acc.setdefault(k, {"display_ct": 0, "click_ct": 0, "favor_ct": 0, "cart_ct": 0, "order_sku_num": 0,
                                 "order_amount": zero, "orders": set(), "payment_amount": zero, "paid": set(),
                                 "refunds": set(), "refund_amount": zero, "comment_ct": 0, "good_comment_ct": 0})
        for name, v in m.items():
            if isinstance(cur[name], set):
                if v is not None:
                    cur[name].add(v)
            elif v is not None:
                cur[name] += v

    for r in rows:
        if r["start"] or r["ts"] is None:
            continue
        page = r["page"] or {}
        if text_of(page.get("page_id")) == "good_detail":
            add(to_long(page.get("item")), r["ts"], click_ct=1)
        for d in r["displays"] or []:
            if isinstance(d, dict) and text_of(d.get("item_type")) == "sku_id":
                add(to_long(d.get("item")), r["ts"], display_ct=1)
    for table, field in [("favor_info", "favor_ct"), ("cart_info", "cart_ct")]:
        for f in facts_of(data_dir, table):
            t = local_time(f.get("create_time"))
            add(to_long(f.get("sku_id")), _ms(t) if t else None, **{field: 1})
    for f in facts_of(data_dir, "order_refund_info"):
        t = local_time(f.get("create_time"))
        add(to_long(f.get("sku_id")), _ms(t) if t else None, refund_amount=dec(f.get("refund_amount")),
            refunds=to_long(f.get("order_id")))
    for f in facts_of(data_dir, "comment_info"):
        t = local_time(f.get("create_time"))
        add(to_long(f.get("sku_id")), _ms(t) if t else None, comment_ct=1,
            good_comment_ct=1 if f.get("appraise") == "1201" else 0)
    for w in order_wide(data_dir):
        add(w[6], _ms(w[5]), order_sku_num=w[7], order_amount=w[9], orders=w[1])
    for p in payment_wide(data_dir):
        add(p["sku_id"], _ms(p["time"]), payment_amount=p["amount"], paid=p["order_id"])
    sku = current(data_dir, "catalog_changes", "sku_info")
    spu = current(data_dir, "catalog_changes", "spu_info")
    c3 = current(data_dir, "catalog_changes", "base_category3")
    tm = current(data_dir, "catalog_changes", "base_trademark")
    out = []
    for (w, sku_id), m in acc.items():
        s = sku.get(sku_id, {})
        spu_id, tm_id, c3_id = to_long(s.get("spu_id")), to_long(s.get("tm_id")), to_long(s.get("category3_id"))
        if daily:
            out.append((_fmt(w), _fmt(w + size), sku_id, s.get("sku_name"), tm.get(tm_id, {}).get("tm_name"),
                        c3.get(c3_id, {}).get("name"), m["display_ct"], m["click_ct"], m["favor_ct"], m["cart_ct"],
                        m["order_sku_num"], m["order_amount"], len(m["orders"]), m["payment_amount"], len(m["paid"]),
                        len(m["refunds"]), m["refund_amount"], m["comment_ct"], m["good_comment_ct"], 0))
            continue
        out.append((_fmt(w), _fmt(w + size), sku_id, s.get("sku_name"), dec(s.get("price")), spu_id,
                    spu.get(spu_id, {}).get("spu_name"), tm_id, tm.get(tm_id, {}).get("tm_name"), c3_id,
                    c3.get(c3_id, {}).get("name"), m["display_ct"], m["click_ct"], m["favor_ct"], m["cart_ct"],
                    m["order_sku_num"], m["order_amount"], len(m["orders"]), m["payment_amount"], len(m["paid"]),
                    len(m["refunds"]), m["refund_amount"], m["comment_ct"], m["good_comment_ct"], 0))
    return out


def cumulative(data_dir, step_ms=300_000):
    import decimal
    acc = {}
    for r in load(data_dir, "maker_events"):
        ms = int(r["ts1"].timestamp() * 1000)
        day = (ms + 8 * 3600_000) // 86_400_000 * 86_400_000 - 8 * 3600_000
        key = (day, r["manufacturer_name"], r["event_id"], -1 if r["state"] is None else r["state"])
        step = (ms - day) // step_ms + 1
        acc.setdefault(key, {}).setdefault(step, []).append(r["agg"])
    out = []
    for (day, name, ev, st), steps in acc.items():
        total = None
        for k in range(min(steps), 86_400_000 // step_ms + 1):
            for a in steps.get(k, []):
                if a is not None:
                    total = (total or decimal.Decimal(0)) + a
            out.append((datetime.datetime.fromtimestamp(day / 1000, datetime.timezone.utc).replace(tzinfo=None),
                        datetime.datetime.fromtimestamp((day + k * step_ms) / 1000, datetime.timezone.utc).replace(tzinfo=None),
                        name, ev, st, None if total is None else str(total.quantize(decimal.Decimal("0.01")))))
    return out


def late_arrivals(data_dir, delay=3000):
    inputs = {}
    rows, _ = log_rows(data_dir)
    inputs["log"] = [(r["log_offset"], r["ts"]) for r in rows if r["ts"] is not None]
    for table in ["order_info", "order_detail"]:
        first = {}
        for c in changes(data_dir, "db_changes", "db"):
            if c["table"] == table and c["type"] == "insert" and c["data"].get("id") is not None:
                if c["data"]["id"] not in first or c["offset"] < first[c["data"]["id"]][0]:
                    first[c["data"]["id"]] = (c["offset"], c["data"])
        inputs[table] = [(o, _ms(local_time(d.get("create_time")))) for o, d in first.values()
                         if local_time(d.get("create_time")) is not None]
    acc = {}
    for name, evs in inputs.items():
        top = None
        for off, ms in sorted(evs):
            hour = datetime.datetime.fromtimestamp(ms / 1000, ZONE).strftime("%Y-%m-%d %H")
            cur = acc.setdefault((name, hour), [0, 0, None])
            cur[0] += 1
            if top is not None and ms < top - delay:
                cur[1] += 1
                short = top - delay - ms
                cur[2] = short if cur[2] is None else max(cur[2], short)
            top = ms if top is None else max(top, ms)
    return [(n, h, a, b, c) for (n, h), (a, b, c) in acc.items()]


def current_text(data_dir, table, key="id", before_ts=None):
    rows = [c for c in changes(data_dir, "catalog_changes", "catalog")
            if c["table"] == table and c["data"].get(key) is not None
            and (before_ts is None or (c["ts"] is not None and c["ts"] < before_ts))]
    rows.sort(key=lambda c: (c["ts"] if c["ts"] is not None else -1, c["offset"]))
    state = {}
    for c in rows:
        if c["type"] in ("insert", "bootstrap-insert", "update"):
            state[c["data"][key]] = c["data"]
        elif c["type"] == "delete":
            state.pop(c["data"][key], None)
    return state


def dim_province(data_dir):
    prov, region = current_text(data_dir, "base_province"), current_text(data_dir, "base_region")
    return [(i, p.get("name"), p.get("area_code"), p.get("iso_code"), p.get("iso_3166_2"), p.get("region_id"),
             region.get(p.get("region_id"), {}).get("region_name")) for i, p in prov.items()]


def plain(v):
    if v is None:
        return None
    text = str(v)
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def dim_coupon(data_dir):
    dic = current_text(data_dir, "base_dic", key="dic_code")
    out = []
    for i, c in current_text(data_dir, "coupon_info").items():
        t = c.get("coupon_type")
        ca, ba, bd = dec(c.get("condition_amount")), dec(c.get("benefit_amount")), dec(c.get("benefit_discount"))
        cn = to_long(c.get("condition_num"))
        rule = {"3201": f"spend {plain(ca)} save {plain(ba)}" if ca is not None and ba is not None else None,
                "3202": f"buy {cn} pay {plain(bd)}" if cn is not None and bd is not None else None,
                "3203": f"save {plain(ba)}" if ba is not None else None}.get(t)
        out.append((i, c.get("coupon_name"), t, dic.get(t, {}).get("dic_name"), ca, cn, c.get("activity_id"), ba, bd,
                    rule, c.get("range_type"), dic.get(c.get("range_type"), {}).get("dic_name"),
                    to_long(c.get("limit_num")), to_long(c.get("taken_count")), c.get("start_time"), c.get("end_time")))
    return out


def dim_user_history(data_dir):
    per_day = {}
    for c in changes(data_dir, "db_changes", "db"):
        if c["table"] != "user_info" or c["type"] not in ("bootstrap-insert", "insert", "update", "delete"):
            continue
        uid = c["data"].get("id")
        if uid is None or c["ts"] is None:
            continue
        day = datetime.datetime.fromtimestamp(c["ts"], ZONE).date()
        key = (uid, day)
        if key not in per_day or (c["ts"], c["offset"]) > (per_day[key]["ts"], per_day[key]["offset"]):
            per_day[key] = c
    by_user = {}
    for (uid, day), c in per_day.items():
        by_user.setdefault(uid, []).append((day, c))
    fields = ["login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday", "gender",
              "create_time", "operate_time"]
    out = []
    for uid, days in by_user.items():
        days.sort(key=lambda x: x[0])
        for i, (day, c) in enumerate(days):
            if c["type"] == "delete":
                continue
            end = days[i + 1][0] - datetime.timedelta(days=1) if i + 1 < len(days) else datetime.date(9999, 12, 31)
            out.append((uid, *[c["data"].get(f) for f in fields], day, end))
    return out


def daily_funnel(data_dir):
    rows, _ = log_rows(data_dir)
    days = {}

    def stage(day):
        return days.setdefault(day, {"v": set(), "d": set(), "c": 0, "o": set(), "b": set(), "p": set()})

    for r in rows:
        if not r["start"] and r["page"] is not None and r["mid"] is not None and r["ts"] is not None:
            s = stage(local_day(r["ts"]))
            s["v"].add(r["mid"])
            if text_of(r["page"].get("page_id")) == "good_detail":
                s["d"].add(r["mid"])

    def day_of(text):
        t = local_time(text)
        return None if t is None else t.replace(tzinfo=datetime.timezone.utc).astimezone(ZONE).date()

    for f in facts_of(data_dir, "cart_info"):
        if day_of(f.get("create_time")):
            stage(day_of(f.get("create_time")))["c"] += 1
    for f in facts_of(data_dir, "order_info"):
        d = day_of(f.get("create_time"))
        if d:
            stage(d)["o"].add(to_long(f.get("id")))
            if to_long(f.get("user_id")) is not None:
                stage(d)["b"].add(to_long(f.get("user_id")))
    for f in facts_of(data_dir, "payment_info"):
        d = day_of(f.get("callback_time"))
        if d and to_long(f.get("order_id")) is not None:
            stage(d)["p"].add(to_long(f.get("order_id")))
    return [(d, len(s["v"]), len(s["d"]), s["c"], len({x for x in s["o"] if x is not None}), len(s["b"]), len(s["p"]))
            for d, s in days.items()]


def top_keywords(data_dir, date, k=5):
    rows, _ = log_rows(data_dir)
    ts_of = {r["log_offset"]: r["ts"] for r in rows}
    day = datetime.date(date // 10000, date // 100 % 100, date % 100)
    counts = {}
    for off, _pos, kw in extract_keywords(data_dir):
        if local_day(ts_of[off] // 1000 * 1000) == day:
            counts[kw] = counts.get(kw, 0) + 10
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(kw, ct, i) for i, (kw, ct) in enumerate(ranked, 1)]


def daily_gmv(data_dir, date):
    import decimal
    day = datetime.date(date // 10000, date // 100 % 100, date % 100)
    total = decimal.Decimal("0.00")
    for w in order_wide(data_dir):
        if w[5].replace(tzinfo=datetime.timezone.utc).astimezone(ZONE).date() == day and w[9] is not None:
            total += w[9]
    return [(total,)]


def province_stats(data_dir, daily=False):
    import decimal
    acc = {}
    for w in order_wide(data_dir):
        ms = _ms(w[5])
        if daily:
            start = (ms + 8 * 3600_000) // 86_400_000 * 86_400_000 - 8 * 3600_000
            end = start + 86_400_000
        else:
            start, end = ms // 10000 * 10000, ms // 10000 * 10000 + 10000
        cur = acc.setdefault((start, end, w[3]), {"names": w[16:20], "amt": decimal.Decimal("0.00"), "orders": set()})
        if w[9] is not None:
            cur["amt"] += w[9]
        cur["orders"].add(w[1])
    return [(_fmt(s), _fmt(e), p, *m["names"], m["amt"], len(m["orders"]), 0) for (s, e, p), m in acc.items()]


def visitor_stats_daily(data_dir):
    rows, _ = log_rows(data_dir)
    acc = {}

    def day_start(ms):
        return (ms + 8 * 3600_000) // 86_400_000 * 86_400_000 - 8 * 3600_000

    def cur(ts, keys):
        return acc.setdefault((day_start(ts), *keys), {"uv": set(), "pv_ct": 0, "sv_ct": 0, "uj_ct": 0, "dur_sum": 0})

    for r in rows:
        keys = (r["vc"], r["ch"], r["ar"], r["is_new"])
        if not r["start"] and r["page"] is not None and r["ts"] is not None:
            dur = r["page"].get("during_time")
            try:
                dur = int(float(dur)) if dur is not None else 0
            except ValueError:
                dur = 0
            c = cur(r["ts"], keys)
            c["pv_ct"] += 1
            c["dur_sum"] += dur
            c["sv_ct"] += 1 if is_entry(r) else 0
        if is_entry(r) and r["mid"] is not None and r["ts"] is not None:
            cur(r["ts"], keys)["uv"].add(r["mid"])
    for off, mid, ts, pid, is_new, ar, ch, vc in bounces(data_dir):
        cur(ts, (vc, ch, ar, is_new))["uj_ct"] += 1
    return [(_fmt(s), _fmt(s + 86_400_000), vc, ch, ar, nw, len(m["uv"]), m["pv_ct"], m["sv_ct"], m["uj_ct"], m["dur_sum"], 0)
            for (s, vc, ch, ar, nw), m in acc.items()]


def _null_first(t):
    return tuple((x is not None, x) for x in t)


def dim_sku(data_dir, dt="2024-03-03"):
    end = datetime.datetime.fromisoformat(dt) + datetime.timedelta(days=1)
    before = int(end.replace(tzinfo=ZONE).timestamp())
    sku, spu, c3, c2, c1, tm = (current_text(data_dir, t, before_ts=before) for t in ["sku_info", "spu_info", "base_category3", "base_category2",
                                                 "base_category1", "base_trademark"])
    attrs, sale = {}, {}
    for a in current_text(data_dir, "sku_attr_value", before_ts=before).values():
        attrs.setdefault(a.get("sku_id"), []).append(
            (a.get("attr_id"), a.get("value_id"), a.get("attr_name"), a.get("value_name")))
    for a in current_text(data_dir, "sku_sale_attr_value", before_ts=before).values():
        sale.setdefault(a.get("sku_id"), []).append(
            (a.get("sale_attr_id"), a.get("sale_attr_value_id"), a.get("sale_attr_name"), a.get("sale_attr_value_name")))
    out = []
    for i, s in sku.items():
        p = spu.get(s.get("spu_id"), {})
        k3 = c3.get(s.get("category3_id"), {})
        k2 = c2.get(k3.get("category2_id"), {})
        k1 = c1.get(k2.get("category1_id"), {})
        out.append((i, dec(s.get("price")), s.get("sku_name"), s.get("sku_desc"), dec(s.get("weight")),
                    s.get("is_sale") == "1", s.get("spu_id"), p.get("spu_name"), s.get("category3_id"),
                    k3.get("name"), k3.get("category2_id"), k2.get("name"), k2.get("category1_id"), k1.get("name"),
                    s.get("tm_id"), tm.get(s.get("tm_id"), {}).get("tm_name"),
                    sorted(attrs.get(i, []), key=_null_first), sorted(sale.get(i, []), key=_null_first), s.get("create_time"),
                    datetime.date.fromisoformat(dt)))
    return out


def dim_activity(data_dir):
    dic = current_text(data_dir, "base_dic", key="dic_code")
    acts = current_text(data_dir, "activity_info")
    out = []
    for i, r in current_text(data_dir, "activity_rule").items():
        t = r.get("activity_type")
        a = acts.get(r.get("activity_id"), {})
        ca, ba, bd = dec(r.get("condition_amount")), dec(r.get("benefit_amount")), dec(r.get("benefit_discount"))
        cn = to_long(r.get("condition_num"))
        rule = {"3101": f"spend {plain(ca)} save {plain(ba)}" if ca is not None and ba is not None else None,
                "3102": f"spend {plain(ca)} pay {plain(bd)}" if ca is not None and bd is not None else None,
                "3103": f"buy {cn} pay {plain(bd)}" if cn is not None and bd is not None else None}.get(t)
        out.append((i, r.get("activity_id"), a.get("activity_name"), t, dic.get(t, {}).get("dic_name"),
                    a.get("activity_desc"), a.get("start_time"), a.get("end_time"), ca, cn, ba, bd, rule,
                    to_long(r.get("benefit_level"))))
    return out
