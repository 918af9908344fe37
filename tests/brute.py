"""Plain-Python statements of the jobs, applied row by row and batch by batch.

Slow but obvious: used to check the Spark jobs on small tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc
FIRST_LOAD = dt.datetime(2024, 12, 31)
FEED_LOAD = dt.datetime(2027, 1, 1)


def rows(folder: str, table: str) -> list[dict]:
    out = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    for r in out:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(UTC).replace(tzinfo=None)
    return out


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def sha(s: str) -> str:
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def U(x) -> str:
    return "" if x is None else str(x).strip(" ").upper()


def row_hash(*vals) -> str:
    return md5("||".join("" if v is None else v for v in vals))


def hash_diff(*vals) -> str:
    return sha("||".join(U(v) for v in vals))


def _nullable(v):
    return (v is not None, v.encode("utf-8") if isinstance(v, str) else v) if v is not None else (False, 0)


def latest(group: list[dict], cols: list[str]) -> dict:
    return max(group, key=lambda r: tuple(_nullable(r[c]) for c in cols))


def reduce_batch(batch: list[dict], key: str, attrs: list[str], keyfn=lambda k: k) -> dict:
    by = defaultdict(list)
    for r in batch:
        if r[key] is not None:
            by[keyfn(r[key])].append(r)
    return {k: latest(g, ["sent_at", *attrs]) for k, g in by.items()}


def batches(updates: list[dict]) -> dict[int, list[dict]]:
    out = defaultdict(list)
    for r in updates:
        out[r["batch_no"]].append(r)
    return dict(sorted(out.items()))


def dim_customers(folder: str) -> dict[int, dict]:
    by = defaultdict(list)
    for r in rows(folder, "crm_customers"):
        if r["customer_id"] is not None:
            by[r["customer_id"]].append(r)
    return {k: latest(g, ["exported_at", "source_file", "customer_name", "city"]) for k, g in by.items()}


# ----------------------------------------------------------------- vault


def customer_satellite_all(folder: str) -> list[tuple]:
    """Satellite after the first load and every batch, appended batch by batch."""
    sat = []
    latest_by_key = {}
    for k, r in dim_customers(folder).items():
        hk = sha(str(k))
        row = (hk, hash_diff(r["customer_name"], r["city"]), r["customer_name"], r["city"], FIRST_LOAD, "CRM")
        sat.append(row)
        latest_by_key[hk] = row
    for _, b in batches(rows(folder, "customer_updates")).items():
        load = max(r["sent_at"] for r in b)
        for k, r in reduce_batch(b, "customer_id", ["customer_name", "city"]).items():
            hk = sha(str(k))
            hd = hash_diff(r["customer_name"], r["city"])
            if hk not in latest_by_key or latest_by_key[hk][1] != hd:
                row = (hk, hd, r["customer_name"], r["city"], load, "CRM")
                sat.append(row)
                latest_by_key[hk] = row
    return sat


def customer_hub_all(folder: str) -> list[tuple]:
    hub = {}
    for k in {r["customer_id"] for r in rows(folder, "crm_customers") if r["customer_id"] is not None}:
        hub[sha(str(k))] = (sha(str(k)), k, FIRST_LOAD, "CRM")
    for _, b in batches(rows(folder, "customer_updates")).items():
        load = max(r["sent_at"] for r in b)
        for k in {r["customer_id"] for r in b if r["customer_id"] is not None}:
            hub.setdefault(sha(str(k)), (sha(str(k)), k, load, "CRM"))
    return list(hub.values())


def money_text(p) -> str:
    if p is None:
        return ""
    return str(Decimal(repr(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def product_satellite_all(folder: str) -> list[tuple]:
    products = rows(folder, "erp_products")
    by = defaultdict(list)
    for r in products:
        if r["product_id"] is not None:
            by[sha(U(r["product_id"]))].append(r)
    sat, latest_by_key = [], {}
    attrs = ["product_name", "category", "price"]
    for hk, g in by.items():
        r = latest(g, ["exported_at", "source_file", *attrs])
        row = (hk, hash_diff(r["product_name"], r["category"], money_text(r["price"])), r["product_name"],
               r["category"], r["price"], FIRST_LOAD, "ERP")
        sat.append(row)
        latest_by_key[hk] = row
    for _, b in batches(rows(folder, "product_updates")).items():
        load = max(r["sent_at"] for r in b)
        for hk, r in reduce_batch(b, "product_id", attrs, keyfn=lambda k: sha(U(k))).items():
            hd = hash_diff(r["product_name"], r["category"], money_text(r["price"]))
            if hk not in latest_by_key or latest_by_key[hk][1] != hd:
                row = (hk, hd, r["product_name"], r["category"], r["price"], load, "ERP")
                sat.append(row)
                latest_by_key[hk] = row
    return sat


# ------------------------------------------------------------------- SCD


def product_history(folder: str) -> list[tuple]:
    """Type 2 product history by value comparison, batch by batch."""
    attrs = ["product_name", "category", "price"]
    by = defaultdict(list)
    for r in rows(folder, "erp_products"):
        if r["product_id"] is not None:
            by[U(r["product_id"])].append(r)
    current, closed = {}, []
    for k, g in by.items():
        r = latest(g, ["exported_at", "source_file", *attrs])
        current[k] = [k, r["product_name"], r["category"], r["price"], True, FIRST_LOAD, None]
    for _, b in batches(rows(folder, "product_updates")).items():
        load = max(r["sent_at"] for r in b)
        for k, r in reduce_batch(b, "product_id", attrs, keyfn=U).items():
            new = [k, r["product_name"], r["category"], r["price"], True, load, None]
            if k not in current:
                current[k] = new
            elif current[k][1:4] != new[1:4]:
                old = current[k]
                closed.append((*old[:4], False, old[5], load))
                current[k] = new
    return closed + [tuple(v) for v in current.values()]


def products_upserted(folder: str) -> list[tuple]:
    attrs = ["product_name", "category", "price"]
    by = defaultdict(list)
    for r in rows(folder, "erp_products"):
        if r["product_id"] is not None:
            by[U(r["product_id"])].append(r)
    dim = {}
    for k, g in by.items():
        r = latest(g, ["exported_at", "source_file", *attrs])
        dim[k] = (k, r["product_name"], r["category"], r["price"], r["exported_at"])
    for _, b in batches(rows(folder, "product_updates")).items():
        for k, r in reduce_batch(b, "product_id", attrs, keyfn=U).items():
            dim[k] = (k, r["product_name"], r["category"], r["price"], r["sent_at"])
    return list(dim.values())


# ------------------------------------------------------------ order feed

ISO_Z = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$", re.ASCII)
SPACE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$", re.ASCII)


def order_time(s):
    if not isinstance(s, str):
        return None
    if ISO_Z.match(s):
        text = s.replace("Z", "+00:00")
    elif SPACE.match(s):
        text = s.replace(" ", "T") + "+00:00"
    else:
        return None
    if text.startswith("0000"):
        return None
    try:
        return dt.datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)
    except ValueError:
        return None


def _reject_constant(name):
    raise ValueError(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def parse_line(line: str):
    """(valid, order) for a non-blank line; None for a blank one."""
    if line is None or line.strip() == "":
        return None
    try:
        obj = json.loads(line, parse_constant=_reject_constant, object_pairs_hook=_no_duplicates)
    except (ValueError, RecursionError):
        return (False, None)
    if not isinstance(obj, dict) or not is_int(obj.get("order_id")):
        return (False, None)
    cid = obj.get("customer_id")
    if cid is not None:
        if is_int(cid):
            pass
        elif isinstance(cid, float) and cid.is_integer() and -(2**63) <= cid < 2**63:
            cid = int(cid)
        else:
            return (False, None)
    items = obj.get("items")
    if items is not None:
        if not isinstance(items, list):
            return (False, None)
        parsed = []
        for e in items:
            if not isinstance(e, dict):
                return (False, None)
            pid, q = e.get("product_id"), e.get("quantity")
            if pid is not None and not isinstance(pid, str):
                return (False, None)
            if q is None or is_int(q):
                pass
            elif isinstance(q, str) and re.fullmatch(r"[0-9]+", q, re.ASCII) and int(q) < 2**63:
                q = int(q)
            else:
                return (False, None)
            parsed.append((pid, q))
        items = parsed
    od = obj.get("order_date")
    return (True, (obj["order_id"], cid, order_time(od if isinstance(od, str) else None), items,
                   obj.get("coupon_code")))


def feed_orders(folder: str) -> list[tuple]:
    """(file_path, line_no, order_id, customer_id, order_date, items) for each valid line."""
    out = []
    for r in rows(folder, "order_feed"):
        p = parse_line(r["line"])
        if p and p[0]:
            out.append((r["file_path"], r["line_no"], *p[1][:4]))
    return out


def feed_daily_units(folder: str) -> list[tuple]:
    first = {}
    for fp, ln, oid, cid, od, items in sorted(feed_orders(folder), key=lambda t: (t[0].encode(), t[1])):
        first.setdefault(oid, (od, items))
    agg = defaultdict(lambda: [0, None])
    for od, items in first.values():
        for pid, q in items or []:
            if pid is None:
                continue
            k = (od.date() if od else None, pid)
            agg[k][0] += 1
            if q is not None:
                agg[k][1] = (agg[k][1] or 0) + q
    return [(k[0], k[1], v[0], v[1]) for k, v in agg.items()]


def scd1_all_batches(folder: str) -> list[tuple]:
    dim = {k: (k, r["customer_name"], r["city"], row_hash(r["customer_name"], r["city"]))
           for k, r in dim_customers(folder).items()}
    for _, b in batches(rows(folder, "customer_updates")).items():
        for k, r in reduce_batch(b, "customer_id", ["customer_name", "city"]).items():
            h = row_hash(r["customer_name"], r["city"])
            if k not in dim or dim[k][3] != h:
                dim[k] = (k, r["customer_name"], r["city"], h)
    return list(dim.values())


def link_hash(order_id, customer_id, product_id) -> str:
    return sha("||".join(U(x) for x in (order_id, customer_id, product_id)))


def link_satellite_rows(folder: str, source: str) -> list[tuple]:
    """Distinct (link hash, order time, quantity) rows of raw orders or valid feed lines."""
    if source == "web_orders":
        orders = [(r["order_id"], r["customer_id"], order_time(r["order_date"]), r["items"])
                  for r in rows(folder, "web_orders")]
        load = FIRST_LOAD
        orders = [(o, c, d, [(i["product_id"], i["quantity"]) for i in its] if its else its) for o, c, d, its in orders]
    else:
        orders = [(o, c, d, its) for _, _, o, c, d, its in feed_orders(folder)]
        load = FEED_LOAD
    out = {}
    for o, c, d, its in orders:
        for pid, q in its or []:
            out[(link_hash(o, c, pid), d, q, load, "WEB_SHOP")] = None
    return list(out)
