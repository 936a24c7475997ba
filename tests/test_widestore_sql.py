import pytest

from quarry.plans import layout, widestore

CASES = [
    ("wide_mutation_rejects", widestore.wide_mutation_rejects, widestore.WIDE_MUTATION_REJECTS_SQL),
    ("wide_put", widestore.wide_put, widestore.WIDE_PUT_SQL),
    ("wide_delete_columns", widestore.wide_delete_columns, widestore.WIDE_DELETE_COLUMNS_SQL),
    ("wide_delete_rows", widestore.wide_delete_rows, widestore.WIDE_DELETE_ROWS_SQL),
    ("wide_apply_mutations", widestore.wide_apply_mutations, widestore.WIDE_APPLY_MUTATIONS_SQL),
    ("wide_version_prune", widestore.wide_version_prune, widestore.WIDE_VERSION_PRUNE_SQL),
    ("wide_drop_family", widestore.wide_drop_family, widestore.WIDE_DROP_FAMILY_SQL),
    ("wide_create", widestore.wide_create, widestore.WIDE_CREATE_SQL),
    ("wide_list_tables", widestore.wide_list_tables, widestore.WIDE_LIST_TABLES_SQL),
    ("wide_drop_table", widestore.wide_drop_table, widestore.WIDE_DROP_TABLE_SQL),
    ("wide_presplit", layout.wide_presplit, layout.WIDE_PRESPLIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd"])
def test_matches_reference_sql(spark, check_sql, request, folder, name, job, sql):
    source = request.getfixturevalue(folder)
    check_sql(job(spark, source), sql, source)
