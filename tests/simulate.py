"""Plain-Python, file-by-file loads used as an independent check of the
distributed replays. Small inputs only."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import re

import pyarrow.parquet as pq

DMY = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4}")
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def parse_date(s):
    if s is None or not DMY.fullmatch(s):
        return None
    try:
        d = dt.datetime.strptime(s, "%d/%m/%Y").date()
    except ValueError:
        return None
    return d


def parse_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def parse_amount(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not DEC.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def key(email):
    h = hashlib.md5(email.encode("utf-8")).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def routed(folder, route):
    files = [
        f for f in rows(folder, "landed_files")
        if f["folder"] == "/landing/imports" and f["file_name"].endswith(".csv")
        and f["file_name"].split(".", 1)[0] == route
    ]
    return sorted(files, key=lambda f: (f["landed_at"], f["file_id"]))


def replay_users(folder, start_empty=False):
    table = {} if start_empty else {r["id"]: dict(r) for r in rows(folder, "user_history")}
    next_id = max(table, default=0) + 1
    lines_by_file = {}
    for r in rows(folder, "user_rows"):
        lines_by_file.setdefault(r["file_id"], []).append(r)
    for f in routed(folder, "users"):
        as_of = f["landed_at"]
        first = {}
        for r in sorted(lines_by_file.get(f["file_id"], []), key=lambda r: r["line_no"]):
            d = parse_date(r["date_of_birth"])
            if r["name"] is None or r["email"] is None or d is None:
                continue
            first.setdefault(r["email"], (r["name"], d))
        cur = {}
        for r in table.values():
            if r["is_current"]:
                c = cur.get(r["email"])
                if c is None or (r["version_number"], r["id"]) > (c["version_number"], c["id"]):
                    cur[r["email"]] = r
        opened = []
        for email, (name, d) in first.items():
            c = cur.get(email)
            if c is None:
                opened.append(dict(user_id=key(email), name=name, email=email, date_of_birth=d, version_number=1))
            elif (c["name"], c["date_of_birth"]) != (name, d):
                table[c["id"]] = dict(c, effective_end_date=as_of, is_current=False)
                opened.append(dict(user_id=c["user_id"], name=name, email=email, date_of_birth=d,
                                   version_number=c["version_number"] + 1))
        for o in sorted(opened, key=lambda o: (o["user_id"], o["email"])):
            table[next_id] = dict(o, id=next_id, effective_start_date=as_of, effective_end_date=None, is_current=True)
            next_id += 1
        top = {}
        for r in table.values():
            if r["is_current"]:
                top[r["user_id"]] = max(top.get(r["user_id"], r["version_number"]), r["version_number"])
        table = {i: r for i, r in table.items() if not (r["is_current"] and r["version_number"] < top[r["user_id"]])}
    return list(table.values())


def replay_transactions(folder):
    table = {r["id"]: dict(r) for r in rows(folder, "txn_store")}
    lines_by_file = {}
    for r in rows(folder, "txn_rows"):
        lines_by_file.setdefault(r["file_id"], []).append(r)
    for f in routed(folder, "transactions"):
        as_of = f["landed_at"]
        sets = {}
        for r in lines_by_file.get(f["file_id"], []):
            i, a, d = parse_int(r["id"]), parse_amount(r["amount"]), parse_date(r["transaction_date"])
            if i is None or r["user_id"] is None or a is None or d is None:
                continue
            sets.setdefault(i, set()).add((r["user_id"], a, dt.datetime.combine(d, dt.time())))
        for i, values in sets.items():
            if len(values) != 1:
                continue
            (u, a, d), = values
            old = table.get(i)
            if old is None:
                table[i] = dict(id=i, user_id=u, amount=a, transaction_date=d, created_at=as_of, updated_at=as_of)
            elif (old["user_id"], old["amount"], old["transaction_date"]) != (u, a, d):
                table[i] = dict(old, user_id=u, amount=a, transaction_date=d, updated_at=as_of)
    return list(table.values())
