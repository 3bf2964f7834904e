"""A plain-Python reading of landing lines, written from the parsing rules alone, to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

FEEDS = {
    "customers": [("customer_id", "s"), ("name", "s"), ("email", "s"), ("country", "s"), ("signup_date", "d")],
    "orders": [("order_id", "s"), ("customer_id", "s"), ("order_date", "d"), ("status", "s")],
    "order_items": [("order_item_id", "s"), ("order_id", "s"), ("product_id", "s"), ("quantity", "i"), ("price", "m")],
}


def split_line(text: str):
    """Fields of a line, or None when quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        while i < n and text[i] == " ":
            i += 1
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            while i < n and text[i] == " ":
                i += 1
            value = "".join(buf)
            if i < n and text[i] != ",":
                return None
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return None
                j += 1
            value = text[i:j].strip(" ") or None
            i = j
        fields.append(value)
        if i >= n:
            return fields
        i += 1


def convert(value, kind):
    """(ok, typed value)."""
    if value is None or kind == "s":
        return True, value
    if kind == "d":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
            return False, None
        try:
            return True, dt.date.fromisoformat(value)
        except ValueError:
            return False, None
    if kind == "i":
        if not re.fullmatch(r"[+-]?\d+", value) or not -(2**31) <= int(value) < 2**31:
            return False, None
        return True, int(value)
    if not re.fullmatch(r"[+-]?\d+(\.\d{1,2})?", value):
        return False, None
    try:
        d = Decimal(value)
    except InvalidOperation:
        return False, None
    if abs(d) >= Decimal(10) ** 10:
        return False, None
    return True, d.quantize(Decimal("0.01"))


def parse_rows(rows):
    """rows: (source_file, line_no, line, received_at). Returns (parsed, audit) for every delivery."""
    files = {}
    for sf, no, line, rec in rows:
        files.setdefault((sf, rec), []).append((no, line))
    first = {}
    for sf, rec in files:
        first[sf] = min(first.get(sf, rec), rec)
    parsed, audit = [], []
    for (sf, rec), lines in files.items():
        feed = sf.split("/")[1]
        lines.sort()
        header_raw = dict(lines).get(1)
        header = None if header_raw is None else header_raw.lstrip("﻿").removesuffix("\r")
        names = split_line(header) if header is not None else None
        declared = ",".join(n for n, _ in FEEDS.get(feed, []))
        counts = [0, 0, 0]
        for no, line in lines:
            if no == 1:
                continue
            text = line.removesuffix("\r")
            if text.strip(" ") == "" or text.lstrip("﻿") == header:
                continue
            counts[0] += 1
            fields = split_line(text)
            reason, values = None, {}
            if fields is None or names is None or len(fields) != len(names):
                reason = "field_count"
            else:
                for name, kind in FEEDS[feed]:
                    raw = fields[names.index(name)] if name in names else None
                    ok, v = convert(raw, kind)
                    if not ok:
                        reason = "bad_value"
                    values[name] = v
            counts[1 if reason is None else 2] += 1
            parsed.append((feed, sf, rec, no, line, reason, values, rec != first[sf]))
        audit.append((sf, rec, feed, rec != first[sf], header == declared, *counts))
    return parsed, audit
