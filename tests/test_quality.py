"""Schema checks and loads against their plain SQL at sf0.01."""

from __future__ import annotations

import pytest

from shelfwise.operators import quality_sql as S
from shelfwise.plans import loading as L
from shelfwise.plans import quality as P
from tests.compare import assert_columns, assert_same

CASES = [
    ("check_not_null", "table_name string, column_name string, row_key bigint"),
    ("check_primary_keys", "table_name string, row_key bigint"),
    ("check_unique", "table_name string, column_name string, row_key bigint, value string"),
    ("check_foreign_keys", "table_name string, column_name string, row_key bigint, missing_key bigint"),
    ("check_row_rules", "table_name string, rule string, row_key bigint"),
    ("check_lengths", "table_name string, column_name string, row_key bigint, length int"),
    ("validate_library", "table_name string, rule string, violation_count bigint"),
]


@pytest.mark.parametrize("name,columns", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, root, duck, name, columns):
    df = getattr(P, name)(spark, root)
    assert_columns(df, columns)
    assert_same(df, duck, getattr(S, name.upper() + "_SQL"))


def test_split_valid_loans(spark, root, duck, tmp_path):
    df = L.split_valid_loans(spark, root, out=str(tmp_path))
    assert_columns(df, "loan_id bigint, valid boolean, reason string")
    assert_same(df, duck, S.SPLIT_VALID_LOANS_SQL)
    stored = spark.read.parquet(str(tmp_path / "loans.parquet"))
    quarantined = spark.read.parquet(str(tmp_path / "loans_quarantine.parquet"))
    assert stored.count() == df.where("valid").count()
    assert quarantined.count() == df.where("not valid").count()
    assert quarantined.where("reason is null").count() == 0


def test_build_library_database_refuses_dirty_tables(spark, root, duck, tmp_path):
    target = str(tmp_path / "db")
    df = L.build_library_database(spark, root, out=target)
    assert_columns(df, "table_name string, row_count bigint, violation_count bigint, written boolean")
    assert_same(df, duck, S.BUILD_LIBRARY_DATABASE_SQL)
    assert not (tmp_path / "db").exists()
