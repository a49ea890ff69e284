"""Tests for building and incrementally loading the star schema."""

from datetime import date

import pytest

from orderloom.operators import joins
from orderloom.plans.star_schema import (
    CUSTOMER_DIM,
    DATE_DIM,
    DIMENSIONS,
    FACT_TABLE,
    PRODUCT_DIM,
    ReferentialIntegrityError,
    check_referential_integrity,
    load_star,
    read_star,
    run_build_star_schema,
)
from orderloom.sources.store import Store
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    make_table_df,
    query_sql,
    sale,
    settings,
    collect_tuples,
)


@pytest.fixture
def star(spark, tmp_path):
    store = Store(spark, tmp_path)
    lines = [sale(1), sale(2, customer_name=None), sale(3, customer_name="")]
    load_star(store, make_table_df(spark, "raw_sales", lines))
    return store


@pytest.mark.parametrize("data", ["odd", "sf0.01", "empty"])
def test_facts_match_loaded_table_with_one_surrogate_key_per_member(
    spark, data_dirs, data
):
    facts = run_build_star_schema(spark, data_dirs[data]).toArrow()
    actual = facts.drop_columns([dimension.key for dimension in DIMENSIONS])
    expected = query_sql(data_dirs[data], "append_ignore_conflicts")
    assert_same_table(actual, expected.select(actual.column_names))
    rows = facts.to_pylist()
    assert all(row["date_key"] == int(f"{row['order_date']:%Y%m%d}") for row in rows)
    for _, key_column, natural_key_columns in (CUSTOMER_DIM, PRODUCT_DIM):
        key_pairs = {
            (row[key_column], tuple(row[name] for name in natural_key_columns))
            for row in rows
        }
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )
        existing_keys = {row[key_column] for row in rows if not row["is_new"]}
        assert all(
            new_key > max(existing_keys, default=0)
            for new_key in dict(key_pairs).keys() - existing_keys
        )
        assert min(existing_keys, default=1) > 0


@pytest.mark.parametrize("shuffled", [False, True])
def test_load_preserves_surrogate_keys_and_appends_only_new_rows(
    spark, star, monkeypatch, shuffled
):
    if shuffled:
        monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
        monkeypatch.setattr(joins, "BROADCAST_KEY_LIMIT", 0)
    before = star.snapshot()
    lines = [
        sale(1, customer_name="Resent"),
        sale(4, customer_name=None),
        sale(5, customer_name="ACME", order_date="2024-12-01"),
    ]
    with settings(spark, LARGE_DATA_CONF if shuffled else {}):
        assert load_star(star, make_table_df(spark, "raw_sales", lines)) == 2
    after = star.snapshot()
    assert collect_tuples(
        read_star(after), "order_number", "customer_key", "customer_name", "load_no"
    ) == [
        (1, 3, "Acme", 1),
        (2, 1, None, 1),
        (3, 2, "", 1),
        (4, 1, None, 2),
        (5, 4, "ACME", 2),
    ]
    assert after.read(CUSTOMER_DIM.table).count() == 4
    assert collect_tuples(after.read(DATE_DIM.table)) == [
        (20230315, date(2023, 3, 15), date(2023, 3, 1), 2023, 1, 3),
        (20241201, date(2024, 12, 1), date(2024, 12, 1), 2024, 4, 7),
    ]
    assert all(
        set(before.folders(name)) <= set(after.folders(name)) for name in before.names()
    )


def test_repeated_load_writes_nothing(spark, star):
    assert load_star(star, make_table_df(spark, "raw_sales", [sale(1), sale(2)])) == 1
    assert star.snapshot().version == 1
    assert star.unused_folders() == []


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            ["customer_key + 10 AS customer_key", "customer_name", "country"],
            "several keys",
        ),
        (
            ["customer_key", "customer_name", "'Elsewhere' AS country"],
            "2 members for key 3",
        ),
    ],
)
def test_load_does_not_commit_when_dimension_is_corrupt(spark, star, damage, message):
    with star.begin() as txn:
        txn.append(CUSTOMER_DIM.table, txn.read(CUSTOMER_DIM.table).selectExpr(*damage))
    with pytest.raises(ReferentialIntegrityError, match=message):
        load_star(star, make_table_df(spark, "raw_sales", [sale(4)]))
    assert star.snapshot().version == txn.version


def test_integrity_check_detects_orphaned_facts(star):
    facts_df = star.read(FACT_TABLE)
    with pytest.raises(
        ReferentialIntegrityError, match="dim_product has 0 members for key 2"
    ):
        check_referential_integrity(
            star.snapshot(),
            facts_df.withColumn("product_key", facts_df.product_key + 1),
        )
