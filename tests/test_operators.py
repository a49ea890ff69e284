"""Test skew-handling operators against brute-force results, forcing the large-data code paths."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, product
from math import comb
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from orderloom.operators import joins
from orderloom.operators.dedup import keep_first, keep_last, find_duplicates
from orderloom.operators.itemsets import FrequentItemsetMiner
from orderloom.operators.linking import connected_components, build_single_edit_edges
from orderloom.operators.running import (
    order_statistics,
    quantile_position,
    with_running_totals,
    with_row_numbers,
)
from orderloom.operators.sequences import collapse_runs, fill_from_nearest_row
from orderloom.operators.skew import split_large_groups, spread_if_few
from orderloom.plans.anomalies import unit_price_outliers
from orderloom.sources.datasets import read_sales
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    settings,
    make_df_from_columns,
    collect_tuples,
)

SKEWED_KEYS = Random(1).choices([0, 1, 2, 3], weights=[1, 30, 1, 8], k=300)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def events(spark, values):
    """Return a DataFrame of ``key``, unique ``time`` and ``value``, plus a dict of its rows by key."""
    groups = defaultdict(list)
    for time, (key, value) in enumerate(zip(SKEWED_KEYS, values)):
        groups[key].append((time, value))
    return make_df_from_columns(
        spark, key=SKEWED_KEYS, time=range(300), value=values
    ), dict(sorted(groups.items()))


def test_dedup_returns_first_last_and_duplicate_rows(spark):
    df, groups = events(spark, [None, "a", "b"] * 100)
    assert collect_tuples(keep_first(df, ["key"], ["time"])) == [
        (k, *g[0]) for k, g in groups.items()
    ]
    assert collect_tuples(keep_last(df, ["key"], ["time"])) == [
        (k, *g[-1]) for k, g in groups.items()
    ]
    assert collect_tuples(find_duplicates(df, ["key"], "time", first="first")) == [
        (key, *row, group[0][0]) for key, group in groups.items() for row in group[1:]
    ]


def test_splits_out_groups_above_size_limit(spark):
    df, groups = events(spark, range(300))
    small_groups_df, large_groups_df = split_large_groups(
        df, ["key"], limit=len(groups[3])
    )
    assert collect_tuples(large_groups_df, "key", "group_size") == [
        (1, len(groups[1]))
    ] * len(groups[1])
    assert collect_tuples(small_groups_df) == collect_tuples(df.where("key <> 1"))
    assert split_large_groups(df, ["key"], limit=300)[1] is None


def test_repartitions_only_medium_sized_inputs(spark):
    df = spark.range(100, numPartitions=1)
    expected_partitions = min(4, spark.sparkContext.defaultParallelism)
    assert spread_if_few(df, 40_000, "id").rdd.getNumPartitions() == expected_partitions
    assert spread_if_few(df, 100, "id") is df
    assert spread_if_few(df, 10**12, "id") is df


def test_running_totals_and_row_numbers(spark):
    values = Random(2).choices(range(-5, 9), k=300)
    df, groups = events(spark, values)
    totals_df = with_running_totals(df, ["time"], {"total": "value"})
    assert collect_tuples(totals_df, "time", "total") == list(
        enumerate(accumulate(values))
    )
    assert collect_tuples(
        with_row_numbers(df, [F.desc("time")], ["key"]), "key", "place", "time"
    ) == [
        (key, row_number, time)
        for key, group in groups.items()
        for row_number, (time, _) in enumerate(reversed(group), start=1)
    ]


def test_order_statistics(spark):
    rng = Random(3)
    df, groups = events(
        spark, [rng.randint(-3, 9) ** 9 + rng.randint(0, 2) for _ in SKEWED_KEYS]
    )
    counts_df = df.groupBy("key", "value").agg(F.count("*").alias("weight"))
    positions = {f"p{n}": quantile_position(n, 7) for n in range(1, 8)}
    expected = []
    for key, group in groups.items():
        values = sorted(value for _, value in group)
        quantiles = (values[-(-len(values) * n // 7) - 1] for n in range(1, 8))
        expected.append((key, len(values), *quantiles))
    assert (
        collect_tuples(order_statistics(counts_df, ["key"], "value", positions))
        == expected
    )


@pytest.mark.parametrize(
    "donors", [range(150, 160), range(0, 300, 7)], ids=["rare", "common"]
)
def test_nulls_are_forward_filled_with_backward_fill_fallback(spark, donors):
    df, groups = events(
        spark, [time if time in donors else None for time in range(300)]
    )
    expected = []
    for key, group in groups.items():
        non_null_times = [time for time, value in group if value is not None]
        for time, value in group:
            earlier_times = [
                source_time for source_time in non_null_times if source_time < time
            ]
            if value is None:
                expected.append(
                    (
                        key,
                        time,
                        max(earlier_times, default=min(non_null_times, default=None)),
                    )
                )
    assert (
        collect_tuples(fill_from_nearest_row(df, ["key"], ["time"], "value"))
        == expected
    )


@pytest.mark.parametrize("run_length", [1, 130])
def test_runs_are_collapsed_across_blocks(spark, run_length):
    run_values = Random(4).choices([None, "a", "b"], k=300)
    df, groups = events(spark, [run_values[time // run_length] for time in range(300)])
    expected = []
    for key, group in groups.items():
        runs = [list(run) for _, run in groupby(group, lambda event: event[1])]
        starts = [*(run[0][0] for run in runs), None]
        expected += [
            (key, n + 1, run[0][1], len(run), starts[n], starts[n + 1])
            for n, run in enumerate(runs)
        ]
    result_df = collapse_runs(df, ["key"], "time", "value", limit=20)
    assert (
        collect_tuples(
            result_df, "key", "run_no", "value", "length", "start", "next_start"
        )
        == expected
    )


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_price_outliers_match_sql_for_high_volume_products(spark, data_dirs, data):
    outliers_df = unit_price_outliers(read_sales(spark, data_dirs[data]), limit=40)
    assert_matches_sql(outliers_df, data_dirs[data], "unit_price_outliers")


@pytest.mark.parametrize("limit", [2, 100])
def test_filter_by_keys_broadcasts_only_within_key_limit(
    spark, monkeypatch, capsys, limit
):
    monkeypatch.setattr(joins, "BROADCAST_KEY_LIMIT", limit)
    matched_df = joins.filter_by_keys(
        spark.range(50), make_df_from_columns(spark, id=[3, 3, 9, 70, None]), ["id"]
    )
    assert collect_tuples(matched_df) == [(3,), (9,)]
    matched_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit == 100)


@pytest.mark.parametrize(("limit", "needed"), [(3, 4), (3, 19), (100, 4)])
def test_frequent_itemsets_are_independent_of_basket_size_limit(spark, limit, needed):
    rng = Random(5)
    baskets = [rng.choices("aaabbbccdefghijk", k=size) for size in [1, 3, 9, 14] * 15]
    basket_ids, items = zip(
        *((n, item) for n, basket in enumerate(baskets) for item in basket)
    )
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(set(basket)), size)
    )
    miner = FrequentItemsetMiner(
        make_df_from_columns(spark, basket=basket_ids, item=items), needed, limit
    )
    for item, count in collect_tuples(miner.item_counts()):
        assert count == sum(item in basket for basket in baskets)
    assert collect_tuples(miner.frequent_sets(max_size=4)) == sorted(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= needed
    )


def test_oversized_basket_is_counted_without_pair_explosion(spark):
    oversized_basket_df = spark.range(500_000).selectExpr(
        "0L AS basket", "id div 5 AS item"
    )
    small_baskets_df = spark.range(8).selectExpr(
        "1 + id % 4 AS basket", "id div 4 AS item"
    )
    assert collect_tuples(
        FrequentItemsetMiner(
            oversized_basket_df.union(small_baskets_df), 5
        ).frequent_pairs()
    ) == [(0, 1, 5)]


def test_duplicate_baskets_are_expanded_only_once(spark):
    duplicate_baskets_df = spark.range(20 * 20_000).selectExpr(
        "id div 20 AS basket", "id % 20 AS item"
    )
    itemsets_df = FrequentItemsetMiner(duplicate_baskets_df, 10).frequent_sets(
        max_size=5
    )
    assert collect_tuples(
        itemsets_df.groupBy(F.size("itemset"), "baskets").count()
    ) == [(size, 20_000, comb(20, size)) for size in range(2, 6)]


def find_connected_components(edges):
    """Return the connected components of an edge list as sorted lists of nodes."""
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [c for c in components if c not in overlapping] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))


def test_edges_connect_strings_at_edit_distance_one(spark):
    all_texts = [
        "".join(chars) for n in range(1, 8) for chars in product("abc", repeat=n)
    ]
    texts = Random(6).sample(all_texts, 150)
    expected_edges = duckdb.execute(
        "SELECT a, b FROM unnest($1) x(a) JOIN unnest($1) y(b) ON levenshtein(a, b) = 1",
        [texts],
    ).fetchall()
    # A four-byte code point must still count as a single character.
    multibyte_texts = [text.replace("c", "\U0001f600") for text in texts]
    edges = build_single_edit_edges(
        make_df_from_columns(spark, text=multibyte_texts)
    ).collect()
    ascii_edges = [[text.replace("\U0001f600", "c") for text in edge] for edge in edges]
    assert find_connected_components(ascii_edges) == find_connected_components(
        expected_edges
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(500, n) for n in range(501, 560)]
        + [(900, 901)]
    )
    a, b = zip(*edges)
    components_df = connected_components(make_df_from_columns(spark, a=a, b=b))
    grouped_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert [
        nodes for (nodes,) in collect_tuples(grouped_df, "nodes")
    ] == find_connected_components(edges)


def test_lookup_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    skew_join_conf = {
        **LARGE_DATA_CONF,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        result = (
            joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        )
    hot_rows_per_partition = result[result.key == 0].task.value_counts()
    assert (
        hot_rows_per_partition.sum() == 30_000 and hot_rows_per_partition.max() < 5000
    )
