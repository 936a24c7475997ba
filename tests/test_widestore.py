import pyarrow.parquet as pq
import pytest

from quarry.operators import changelog
from quarry.plans import widestore
from quarry.sources.tables import read_table
from tests import model


def _cells(rows):
    return {tuple(r) for r in rows}


def _expected(source, ops=None):
    cells = [tuple(r.values()) for r in pq.read_table(f"{source}/cells.parquet").select(
        ["table_name", "row_key", "family", "qualifier", "version", "value"]).to_pylist()]
    muts = pq.read_table(f"{source}/mutations.parquet").to_pylist()
    if ops:
        muts = [m for m in muts if m["op"] in ops]
    cat = {r["table_name"]: set(r["families"] or []) for r in pq.read_table(
        f"{source}/wide_tables.parquet").to_pylist()}
    return model.apply(cells, muts, cat)


@pytest.mark.parametrize("job,ops", [
    (widestore.wide_put, ["put"]),
    (widestore.wide_delete_columns, ["delete_column"]),
    (widestore.wide_delete_rows, ["delete_row"]),
    (widestore.wide_apply_mutations, None),
])
def test_store_jobs_match_model(spark, sf001, job, ops):
    got = job(spark, sf001).collect()
    assert len(got) == len(_cells(got))
    assert _cells(got) == _expected(sf001, ops)


def test_apply_resumes_after_stop(spark, odd):
    store = widestore.open_store(spark, odd, "resume")
    changes = read_table(spark, odd, "mutations")
    changelog.apply_change_log(store, changes, batches_per_step=10, stop_after_steps=3)
    applied = store.manifest().applied_batch
    assert applied is not None
    done = sorted(r[0] for r in changes.select("batch").distinct().collect())
    assert applied == done[min(29, len(done) - 1)]
    # mid-way readers see the logged batches applied on the fly
    partial = _cells(changelog.current_cells(store).collect())
    assert partial  # state exists
    changelog.apply_change_log(store, changes, batches_per_step=10)
    assert _cells(store.cells().collect()) == _expected(odd)
    # a third run finds nothing to do and changes nothing
    changelog.apply_change_log(store, changes, batches_per_step=10)
    assert _cells(store.cells().collect()) == _expected(odd)
    rejects = {tuple(r) for r in changelog.rejected_changes(store).collect()}
    assert rejects == {tuple(r) for r in widestore.wide_mutation_rejects(spark, odd).collect()}


def test_drop_family_and_refusals(spark, sf001):
    cells = widestore.wide_drop_family(spark, sf001).collect()
    assert not [c for c in cells if c.table_name == "agent_status" and c.family == "n"]
    store = widestore.open_store(spark, sf001, "refuse")
    before = store.manifest()
    for table, family in [("nope", "f"), ("agent_status", "zz"), ("table1", "info")]:
        with pytest.raises(ValueError):
            store.drop_family(table, family)
    assert store.manifest() == before


def test_create_list_drop(spark, sf001):
    fams = {tuple(r) for r in widestore.wide_create(spark, sf001).collect()}
    cat = pq.read_table(f"{sf001}/wide_tables.parquet").to_pylist()
    assert fams == {(t["table_name"], f, t["max_versions"]) for t in cat for f in t["families"]}
    names = {r.table_name for r in widestore.wide_list_tables(spark, sf001).collect()}
    assert names == {t["table_name"] for t in cat}
    left = {r.table_name for r in widestore.wide_drop_table(spark, sf001).collect()}
    assert left == names - {"user_profile"}


def test_version_prune(spark, sf001):
    rows = pq.read_table(f"{sf001}/cells.parquet").to_pylist()
    limits = {t["table_name"]: t["max_versions"] for t in pq.read_table(f"{sf001}/wide_tables.parquet").to_pylist()}
    by_cell = {}
    for r in rows:
        by_cell.setdefault((r["table_name"], r["row_key"], r["family"], r["qualifier"]), []).append(r)
    want = set()
    for key, versions in by_cell.items():
        for r in sorted(versions, key=lambda r: -r["version"])[: limits[key[0]]]:
            want.add((*key, r["version"], r["value"]))
    assert _cells(widestore.wide_version_prune(spark, sf001).collect()) == want


def test_set_cells_inserts_and_replaces(spark, sf001):
    store = widestore.open_store(spark, sf001, "setcells")
    before = _cells(store.cells(["table1"]).collect())
    some = sorted(before)[0]
    updates = spark.createDataFrame(
        [
            ("table1", some[1], some[2], some[3], some[4], "replaced"),  # same version: replaced
            ("table1", "new-key", "info", "varName", 5, "fresh"),
            ("table1", "new-key", "nofamily", "varName", 5, "x"),  # made up: undeclared family
        ],
        "table_name string, row_key string, family string, qualifier string, version bigint, value string",
    )
    refused = changelog.set_cells(store, updates).collect()
    assert [r.reason for r in refused] == ["unknown_family"]
    after = _cells(store.cells(["table1"]).collect())
    assert ("table1", "new-key", "info", "varName", 5, "fresh") in after
    assert (*some[:5], "replaced") in after and some not in after
    assert len(after) == len(before) + 1


def test_batches_in_parts_and_upserts_lose_no_change(spark, odd):
    store = widestore.open_store(spark, odd, "parts")
    rows = spark.createDataFrame(
        [("table1", "upserted", "info", "varName", 5, "fresh")],
        "table_name string, row_key string, family string, qualifier string, version bigint, value string",
    )
    changes = read_table(spark, odd, "mutations")
    waiting = changelog.pending_batches(store, changes)
    changelog.set_cells(store, rows)
    assert changelog.pending_batches(store, changes) == waiting
    for part in range(2):
        some = changes.where(f"mutation_id % 2 = {part}")
        changelog.log_batches(store, some, waiting, step=f"part-{part}")
        if part:  # a repeated part changes nothing
            changelog.log_batches(store, some, waiting, step=f"part-{part}")
    changelog.compact(store)
    upserted = ("table1", "upserted", "info", "varName", 5, "fresh")
    assert _cells(store.cells().collect()) == _expected(odd) | {upserted}


def test_key_reads_are_whole_with_and_without_buckets(spark, sf001):
    store = widestore.open_store(spark, sf001, "keyreads")
    assert store.bounds("metrics_hex")

    def check():
        rows = _cells(store.cells(["metrics_hex"]).collect())
        keys = sorted({r[1] for r in rows}, key=str.encode)
        start, stop = keys[len(keys) // 4], keys[-1]
        inside = {r for r in rows if start.encode() <= r[1].encode() < stop.encode()}
        found = store.key_range("metrics_hex", start, stop).drop("bucket")
        assert inside and _cells(found.collect()) == inside
        some = spark.createDataFrame([(k,) for k in keys[::3]], "row_key string")
        looked_up = store.lookup("metrics_hex", some).drop("bucket")
        assert _cells(looked_up.collect()) == {r for r in rows if r[1] in keys[::3]}

    check()
    changelog.apply_change_log(store, read_table(spark, sf001, "mutations"))
    check()
