"""A one-mutation-at-a-time model of the change log, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt

OPS = {"put", "delete_column", "delete_row", "delete_family"}
MAX_VALUE_BYTES = 500_000


def reason(m, families_by_table):
    if m["table_name"] not in families_by_table:
        return "unknown_table"
    if m["op"] not in OPS:
        return "bad_op"
    if not m["row_key"]:
        return "bad_row_key"
    fams = families_by_table[m["table_name"]]
    if m["op"] in ("put", "delete_column", "delete_family"):
        if m["family"] is None or m["family"] not in fams:
            return "unknown_family"
    if m["op"] in ("put", "delete_column"):
        cols = m["columns"]
        if cols is None or len(cols) == 0 or any(c is None for c in cols):
            return "bad_columns"
    if m["op"] == "put":
        vals = m["cell_values"]
        if vals is None or any(v is None for v in vals) or len(vals) != len(m["columns"]):
            return "bad_columns"
        if any(len(v.encode("utf-8")) > MAX_VALUE_BYTES for v in vals):
            return "value_too_large"
    return None


def epoch_ms(ts: dt.datetime) -> int:
    delta = ts - dt.datetime(1970, 1, 1)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def apply(cells, mutations, families_by_table):
    """cells: iterable of (t, r, f, q, version, value); returns the final set of tuples."""
    store = {}
    for t, r, f, q, v, val in cells:
        store[(t, r, f, q, v)] = val
    for m in sorted(mutations, key=lambda m: (m["batch"], m["mutation_id"])):
        if reason(m, families_by_table) is not None:
            continue
        t, r = m["table_name"], m["row_key"]
        if m["op"] == "put":
            version = epoch_ms(m["ts"])
            for q, val in zip(m["columns"], m["cell_values"]):
                store[(t, r, m["family"], q, version)] = val
        elif m["op"] == "delete_row":
            for k in [k for k in store if k[0] == t and k[1] == r]:
                del store[k]
        elif m["op"] == "delete_family":
            for k in [k for k in store if k[0] == t and k[1] == r and k[2] == m["family"]]:
                del store[k]
        else:
            cols = set(m["columns"])
            for k in [k for k in store if k[0] == t and k[1] == r and k[2] == m["family"] and k[3] in cols]:
                del store[k]
    return {(*k, v) for k, v in store.items()}
