"""Brute-force reference for the CSV landing loads, written with the standard csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

COLUMNS = {
    "customers": [("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
                  ("email", "string"), ("phone", "string"), ("city", "string"), ("country", "string"),
                  ("signup_date", "date")],
    "products": [("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
                 ("brand", "string"), ("price", "decimal(10,2)"), ("stock", "int")],
    "orders": [("order_id", "bigint"), ("customer_id", "bigint"), ("order_date", "date"),
               ("status", "string"), ("payment_method", "string")],
    "order_items": [("order_item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
                    ("quantity", "int"), ("unit_price", "decimal(10,2)"), ("discount_percent", "decimal(5,2)"),
                    ("line_total", "decimal(10,2)")],
}

_BAD = object()


def _convert(text, kind):
    if text is None:
        return None
    if kind == "string":
        return text
    if kind in ("bigint", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return _BAD
        v = int(text)
        lim = 2**63 if kind == "bigint" else 2**31
        return v if -lim <= v < lim else _BAD
    if kind.startswith("decimal"):
        p, s = map(int, kind[8:-1].split(","))
        if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
            return _BAD
        try:
            v = Decimal(text).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return _BAD
        return v if len(v.as_tuple().digits) <= p or abs(v) < Decimal(10) ** (p - s) else _BAD
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return _BAD
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return _BAD
    raise ValueError(kind)


def _fields(line):
    return next(csv.reader([line], quotechar='"', doublequote=True))


def load(rows, dataset):
    """rows: iterable of (file_path, dataset, line_number, line). Returns (loaded rows, status per file)."""
    files = {}
    for path, ds, num, line in rows:
        if ds == dataset:
            files.setdefault(path, []).append((num, line))
    out, status = [], {}
    cols = COLUMNS[dataset]
    for path, lines in files.items():
        lines.sort()
        header = [h.strip().lower() for h in _fields(lines[0][1])] if lines and lines[0][0] == 1 else None
        good, bad, n_data = [], False, 0
        for num, line in lines:
            if num == 1 or line == "":
                continue
            n_data += 1
            if header is None:
                bad = True
                continue
            f = _fields(line)
            if len(f) != len(header):
                bad = True
                continue
            rec = []
            for name, kind in cols:
                raw = f[header.index(name)] if name in header else None
                raw = None if raw == "" else raw
                v = _convert(raw, kind)
                if v is _BAD:
                    bad = True
                rec.append(v)
            good.append(tuple(rec))
        status[path] = (n_data, "rejected" if bad else "loaded")
        if not bad:
            out.extend(good)
    return out, status
