"""Product recommendations based on the purchases of similar customers.

Customers are clustered by label propagation on the bipartite customer-product graph, and each is
recommended its cluster's most popular products. All purchases are used, and the cost is linear in
their number: there are no pairwise comparisons of customers or products, and no customer is
scored against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.text import is_known
from orderloom.operators.joins import lookup, union_all
from orderloom.operators.running import with_row_numbers
from orderloom.session import materialize, run_concurrently
from orderloom.sources.datasets import CUTOFF_DATE, read_sales

_PURCHASE_KEY = ["customer_name", "product_code"]


def recommend_products(
    sales: DataFrame, cutoff: date, k: int = 10, min_gain: float = 0.005
) -> DataFrame:
    """Rank the top ``k`` products that each known customer hadn't purchased by ``cutoff``.

    A customer gets fewer only if it has purchased all other products. Label propagation stops
    when an iteration improves modularity, which is at most 1, by less than ``min_gain``.
    """
    purchases = materialize(
        sales.filter(is_known("customer_name") & (F.col("order_date") <= cutoff))
        .groupBy(*_PURCHASE_KEY)
        .agg(F.count("*").alias("lines"))
    )
    customers, global_ranks = run_concurrently(
        sales.sparkSession,
        lambda: cluster_customers(purchases, min_gain),
        lambda: _rank_products_globally(purchases),
    )
    cluster_ranks = _rank_products_by_cluster(
        purchases.join(customers.drop("lines"), "customer_name"), global_ranks, k
    )
    rank_window = Window.partitionBy("customer_name").orderBy("place")
    return (
        _explode_top_ranks(
            customers.select("customer_name", "taste", "links"), "links", k
        )
        .join(cluster_ranks, ["taste", "place"])
        .join(purchases, _PURCHASE_KEY, "left_anti")
        .withColumn("row_position", F.row_number().over(rank_window))
        .filter(F.col("row_position") <= k)
        .select("customer_name", "row_position", "product_code")
    )


def cluster_customers(purchases: DataFrame, min_gain: float) -> DataFrame:
    """Assign each customer a cluster label (``taste``) by label propagation.

    Labels are initialised from each customer's most frequently ordered product. Each iteration
    propagates them from customers to products and back. Modularity is bounded and never
    decreases, so the loop converges.

    The result includes each customer's order line count (``lines``), distinct product count
    (``links``) and contribution to modularity (``strength``).
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    seed_labels = purchases.withColumns(
        {"taste": F.xxhash64("product_code"), "links": F.lit(1)}
    )
    customers = _select_strongest_cluster(
        seed_labels.withColumn("strength", F.col("lines")), "customer_name"
    )
    current_modularity = 0.0
    while True:
        products = _propagate_labels(
            purchases, customers, "customer_name", "product_code"
        )
        customers = _propagate_labels(
            purchases, products, "product_code", "customer_name"
        )
        previous_modularity = current_modularity
        current_modularity = modularity(customers)
        if current_modularity - previous_modularity < min_gain:
            return customers


def modularity(customers: DataFrame) -> float:
    """Return the modularity of a ``cluster_customers`` result.

    This is the fraction of order lines within clusters minus the fraction expected by chance.
    """
    return customers.agg(F.sum("strength") / F.sum("lines")).first()[0] or 0.0


def _propagate_labels(
    purchases: DataFrame, source_labels: DataFrame, source: str, target: str
) -> DataFrame:
    """Assign each ``target`` the cluster that maximises its observed minus expected line count.

    Subtracting the expected count prevents the largest cluster from absorbing all the others
    (Barber and Clark, 2009).
    """
    total_lines = source_labels.agg(F.sum("lines")).scalar()
    cluster_shares = source_labels.groupBy("taste").agg(
        (F.sum("lines") / total_lines).alias("taste_share")
    )
    target_totals = purchases.groupBy(target).agg(F.sum("lines").alias("own_lines"))
    candidates = (
        purchases.join(source_labels.select(source, "taste"), source)
        .groupBy(target, "taste")
        .agg(F.sum("lines").alias("lines"), F.count("*").alias("links"))
    )
    candidates = lookup(
        lookup(candidates, cluster_shares, ["taste"]), target_totals, [target]
    )
    modularity_score = F.expr("lines - own_lines * taste_share")
    return _select_strongest_cluster(
        candidates.withColumn("strength", modularity_score), target
    )


def _select_strongest_cluster(candidates: DataFrame, owner: str) -> DataFrame:
    return materialize(
        candidates.groupBy(owner).agg(
            F.max(F.struct("strength", "taste"))["taste"].alias("taste"),
            F.max("strength").alias("strength"),
            F.sum("lines").alias("lines"),
            F.sum("links").alias("links"),
        )
    )


def _rank_products_globally(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, storing the rank in ``place``."""
    products = purchases.groupBy("product_code").agg(F.count("*").alias("buyers"))
    return materialize(
        with_row_numbers(products, [F.desc("buyers"), "product_code"]).drop("buyers")
    )


def _rank_products_by_cluster(
    purchases: DataFrame, global_ranks: DataFrame, k: int
) -> DataFrame:
    """Rank products by buyer count within each cluster, storing the rank in ``place``.

    Each ranking is padded with globally popular products so that it includes ``k`` that no
    customer in the cluster has purchased.
    """
    keys = ["taste", "product_code"]
    buyer_counts = materialize(
        purchases.groupBy(*keys).agg(F.count("*").alias("buyers"))
    )
    fallbacks = _explode_top_ranks(
        buyer_counts.groupBy("taste").count(), "count", k
    ).join(global_ranks, "place")
    candidates = (
        union_all(buyer_counts.join(global_ranks, "product_code"), fallbacks)
        .groupBy(*keys, F.col("place").alias("overall"))
        .agg(F.zeroifnull(F.sum("buyers")).alias("buyers"))
    )
    ranked = with_row_numbers(candidates, [F.desc("buyers"), "overall"], keys=["taste"])
    return materialize(ranked.select(*keys, "place"))


def _explode_top_ranks(df: DataFrame, count_col: str, k: int) -> DataFrame:
    """Explode each row into one row per rank (``place``) from 1 to ``count_col + k``.

    At least ``k`` ranks remain after excluding the ``count_col`` products already purchased.
    Ranks are generated in chunks of 1,000 to avoid a huge array when that count is large.
    """
    max_rank = F.col(count_col) + k
    start = F.col("start")
    return (
        df.withColumn("start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(1000))))
        .hint("rebalance")
        .withColumn(
            "place", F.explode(F.sequence(start, F.least(start + 999, max_rank)))
        )
        .drop(count_col, "start")
    )


def run_product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend ten products that each customer hasn't purchased yet."""
    return recommend_products(read_sales(spark, data_dir), cutoff)
