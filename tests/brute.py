"""Plain-Python versions of jobs that SQL cannot state, for comparison."""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import re
from collections import Counter, defaultdict

NULLS = {"", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL", "None", "<NA>", "#N/A", "#NA"}
REQUIRED = ["Date", "Day_Date", "Item", "Price", "Table", "Payment"]


def _time(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}", v):
        return None
    try:
        return dt.datetime.strptime(v.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _day(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d").date()
    except ValueError:
        return None


def _decimal(v):
    return float(v) if v is not None and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) else None


def _integral(v):
    return int(v.split(".")[0]) if v is not None and re.fullmatch(r"[+-]?\d+(\.0*)?", v) else None


def read_exports(rows):
    """(loaded rows, rejected rows, unparsable times) from (file, line_no, line)."""
    headers = {}
    for f, n, line in rows:
        if n == 1:
            line = line[:-1] if line.endswith("\r") else line
            headers[f] = next(csv.reader([line[1:] if line.startswith("﻿") else line]))
    ok, rejected, bad_times = [], [], []
    for f, n, line in rows:
        if n == 1:
            continue
        line = line[:-1] if line.endswith("\r") else line
        if line == "":
            continue
        fields = next(csv.reader([line]))
        h = headers.get(f)

        def cell(c):
            v = fields[h.index(c)] if c in h else None
            return None if v is None or v in NULLS else v

        if h is not None and len(fields) == len(h) and "Date" in h:
            v = cell("Date")
            if v is not None and _time(v) is None:
                bad_times.append((f, n, v))
        if h is None or any(c not in h for c in REQUIRED):
            rejected.append((f, n, line, "missing_column"))
            continue
        if len(fields) != len(h):
            rejected.append((f, n, line, "field_count"))
            continue
        day, price, table = cell("Day_Date"), cell("Price"), cell("Table")
        if day is not None and _day(day) is None:
            rejected.append((f, n, line, "bad_day_date"))
        elif price is not None and _decimal(price) is None:
            rejected.append((f, n, line, "bad_price"))
        elif table is not None and _integral(table) is None:
            rejected.append((f, n, line, "bad_table"))
        else:
            ok.append((f, n, _time(cell("Date")), _day(day), cell("Item"), _decimal(price), _integral(table), cell("Payment")))
    return ok, rejected, bad_times


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spelling_clusters(counts: dict, key_of, min_length: int = 8):
    """{(item, cluster_id, size, sales)} by comparing every pair of names."""
    names = [n for n in counts if key_of(n)]
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(names, 2):
        ka, kb = key_of(a), key_of(b)
        if ka == kb or (len(ka) >= min_length and len(kb) >= min_length and one_edit(ka, kb)):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    groups = defaultdict(list)
    for n in names:
        groups[find(n)].append(n)
    return Counter((n, min(g), len(g), counts[n]) for g in groups.values() if len(g) > 1 for n in g)
