"""The history of wide-table rows against a replay of one change at a time."""

import datetime as dt
import random

import pytest

from quarry.operators import history
from quarry.plans import celltables
from tests import model
from tests.test_mutations import _load

SCHEMA = ("mutation_id bigint, batch bigint, ts timestamp_ntz, table_name string, op string, row_key string, "
          "family string, columns array<string>, cell_values array<string>")


def replay(cells, changes, families, rows):
    """Rows of the history, from the whole state before and after every change."""
    state, out = {tuple(c[:5]): c[5] for c in cells if tuple(c[:2]) in rows}, []

    def newest(state):
        best = {}
        for (*cell, version), value in state.items():
            if version >= best.get(tuple(cell), (version,))[0]:
                best[tuple(cell)] = version, value
        return {cell: value for cell, (_, value) in best.items()}

    for m in sorted(changes, key=lambda m: (m["batch"], m["mutation_id"])):
        if (m["table_name"], m["row_key"]) not in rows or model.reason(m, families):
            continue
        before = newest(state)
        state = {r[:5]: r[5] for r in model.apply([(*k, v) for k, v in state.items()], [m], families)}
        after = newest(state)
        if m["op"] == "put":
            touched = {(m["table_name"], m["row_key"], m["family"], c) for c in m["columns"]}
        else:
            touched = set(before) - set(after)
        out += [(m["mutation_id"], m["batch"], m["op"], *c, before.get(c), after.get(c)) for c in touched]
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_of_requested_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    cells, changes, families = _load(source)
    asked = {tuple(r) for r in spark.read.parquet(f"{source}/cell_requests.parquet").select("table_name", "row_key").collect()}
    want = replay(cells, changes, families, asked)
    got = celltables.wide_key_history(spark, source)
    assert want and sorted((tuple(r) for r in got.collect()), key=repr) == want


@pytest.mark.parametrize("seed", range(4))
def test_random_changes_to_few_cells(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2026, 5, 4)
    changes = []
    for i in range(400):
        op = rng.choice(["put"] * 5 + ["delete_column", "delete_row", "delete_family"])
        columns = rng.choices("abc", k=rng.randint(1, 3))
        changes.append({
            "mutation_id": i, "batch": rng.randint(0, 5), "ts": start + dt.timedelta(milliseconds=rng.randint(0, 20)),
            "table_name": "t", "op": op, "row_key": rng.choice(["r", "s"]), "family": rng.choice("fg") if op != "delete_row" else None,
            "columns": columns if op in ("put", "delete_column") else None,
            "cell_values": [str(rng.randint(0, 9)) for _ in columns] if op == "put" else None,
        })
    cells = [("t", "r", "f", "a", model.epoch_ms(start) + v, f"old{v}") for v in (3, 9)]
    df = spark.createDataFrame([tuple(m.values()) for m in changes], SCHEMA)
    stored = spark.createDataFrame(cells, "table_name string, row_key string, family string, qualifier string, version bigint, value string")
    catalog = spark.createDataFrame([("t", ["f", "g"])], "table_name string, families array<string>")
    rows = spark.createDataFrame([("t", "r"), ("t", "r"), ("t", "none")], "table_name string, row_key string")
    got = history.key_history(stored, df, rows, catalog)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == replay(cells, changes, {"t": {"f", "g"}}, {("t", "r")})
