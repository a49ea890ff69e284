"""Market basket analysis. Each order's basket is its set of distinct products."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.itemsets import FrequentItemsetMiner
from orderloom.session import materialize, run_concurrently
from orderloom.sources.datasets import read_sales


def products_bought_together(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift."""
    basket_items = _to_basket_items(sales)
    miner = FrequentItemsetMiner(basket_items, min_orders)
    pairs, product_order_counts, order_count = run_concurrently(
        sales.sparkSession,
        miner.frequent_pairs,
        lambda: materialize(miner.item_counts()),
        basket_items.select("basket").distinct().count,
    )
    for side in ("a", "b"):
        pairs = pairs.join(product_order_counts.toDF(side, f"orders_{side}"), side)
    return pairs.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "baskets AS pair_orders",
        "orders_a",
        "orders_b",
        "baskets / orders_a AS confidence_a_to_b",
        "baskets / orders_b AS confidence_b_to_a",
        f"double(baskets) * {order_count} / (double(orders_a) * orders_b) AS lift",
    )


def frequent_product_sets(
    sales: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 5,
) -> DataFrame:
    """Return frequent itemsets meeting ``min_orders`` and ``min_support`` as bundle candidates."""
    basket_items = _to_basket_items(sales)
    order_count = basket_items.select("basket").distinct().count()
    min_support_count = max(min_orders, ceil(order_count * min_support))
    itemsets = FrequentItemsetMiner(basket_items, min_support_count).frequent_sets(
        max_size
    )
    return itemsets.selectExpr(
        "itemset AS products",
        "size(itemset) AS set_size",
        "baskets AS total_orders",
        f"baskets / {order_count} AS support",
    )


def _to_basket_items(sales: DataFrame) -> DataFrame:
    return sales.selectExpr("order_number AS basket", "product_code AS item")


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are ordered together, with their association metrics."""
    return products_bought_together(read_sales(spark, data_dir))


def run_frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to five products that are frequently ordered together."""
    return frequent_product_sets(read_sales(spark, data_dir))
