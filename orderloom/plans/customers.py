"""Customer analytics. Customer count grows with the data, so no plan ranks them in one task."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_index, sales_month
from orderloom.functions.money import percentage, sum_amount, sum_or_zero
from orderloom.functions.text import normalize_name, is_known
from orderloom.operators.joins import lookup
from orderloom.operators.linking import connected_components, build_single_edit_edges
from orderloom.operators.running import (
    order_statistics,
    quantile_position,
    with_running_totals,
)
from orderloom.session import materialize
from orderloom.sources.datasets import AS_OF, read_sales

# Maps each RFM score to its measure expression, signed so that higher is better.
SCORED_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "total_orders",
    "revenue_score": "total_revenue",
}


def revenue_ranking(sales: DataFrame) -> DataFrame:
    """Rank customers (name and country) by revenue, with individual and cumulative shares.

    Tied customers get the same rank and shares. Customers with only null amounts are excluded.
    """
    customers = materialize(
        sales.dropna(subset="total_amount")
        .groupBy("customer_name", "country")
        .agg(sum_amount("total_amount").alias("total_revenue"))
    )
    revenue_groups = customers.groupBy("total_revenue").agg(
        F.count("*").alias("tied"), F.sum("total_revenue").alias("tied_revenue")
    )
    revenue_groups = with_running_totals(
        revenue_groups,
        [F.desc("total_revenue")],
        {"customers_so_far": "tied", "revenue_so_far": "tied_revenue"},
    )
    grand_total = customers.agg(F.sum("total_revenue")).scalar()
    return lookup(customers, revenue_groups, ["total_revenue"]).select(
        "customer_name",
        "country",
        "total_revenue",
        F.expr("customers_so_far - tied + 1 AS revenue_rank"),
        percentage("total_revenue", grand_total, places=6).alias("revenue_percentage"),
        percentage("revenue_so_far", grand_total, places=6).alias(
            "cumulative_percentage"
        ),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention of known customers, grouped into cohorts by first order month."""
    cohort_month = F.min("sales_month").over(Window.partitionBy("customer_name"))
    months_since = month_index("sales_month") - month_index("cohort_month")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _aggregate_customer_months(sales.filter(is_known("customer_name")))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percentage("active_customers", "cohort_size").alias("retention_percentage"),
            "revenue",
        )
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down monthly revenue change into new, returning, expansion, contraction and churn.

    previous_revenue + new + returning + expansion - contraction - lapsed = revenue. A month
    with no sales is included if the previous month had sales.
    """
    customer_window = Window.partitionBy("customer_name").orderBy("sales_month")
    current_month = month_index("sales_month")
    components = {
        "revenue": "revenue",
        "new_revenue": "IF(months_away IS NULL, revenue, 0)",
        "returning_revenue": "IF(months_away > 1, revenue, 0)",
        "expansion": "IF(months_away = 1, greatest(revenue - last_revenue, 0), 0)",
        "contraction": "IF(months_away = 1, greatest(last_revenue - revenue, 0), 0)",
        "retained": "IF(months_away = 1, last_revenue, 0)",
    }
    monthly_totals = (
        _aggregate_customer_months(sales)
        .withColumns(
            {
                "months_away": current_month
                - F.lag(current_month).over(customer_window),
                "last_revenue": F.lag("revenue").over(customer_window),
            }
        )
        .groupBy("sales_month")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in components.items()))
    )
    current_totals = {
        name: sum_or_zero(F.expr(f"IF(ahead = 0, {name}, 0)")) for name in components
    }
    previous_revenue = sum_or_zero(F.expr("IF(ahead = 1, revenue, 0)"))
    lapsed_revenue = sum_or_zero(F.expr("IF(ahead = 1, revenue, -retained)"))
    change_columns = ("new_revenue", "returning_revenue", "expansion", "contraction")
    return (
        monthly_totals.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("sales_month", "ahead").alias("sales_month"))
        .agg(
            previous_revenue.alias("previous_revenue"),
            *(current_totals[name].alias(name) for name in change_columns),
            lapsed_revenue.alias("lapsed_revenue"),
            current_totals["revenue"].alias("revenue"),
        )
        .orderBy("sales_month")
    )


def _aggregate_customer_months(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by customer and month, which keeps per-customer window partitions small."""
    return sales.groupBy("customer_name", sales_month()).agg(
        sum_or_zero("total_amount").alias("revenue")
    )


def reorder_curve(sales: DataFrame, as_of: date) -> DataFrame:
    """Estimate the probability that a known customer reorders within a given number of days.

    Uses the Kaplan-Meier estimator, with intervals still open at ``as_of`` right-censored. The
    curve shows after how many inactive days a customer has likely churned. Each window partition
    holds at most one row per calendar day.
    """
    next_day = F.lead("order_date").over(
        Window.partitionBy("customer_name").orderBy("order_date")
    )
    at_risk_window = Window.orderBy(F.desc("days_waited"))
    survival = F.product(F.expr("1 - reorders / still_waiting")).over(
        Window.orderBy("days_waited")
    )
    return (
        sales.filter(is_known("customer_name") & (F.col("order_date") <= as_of))
        .select("customer_name", "order_date")
        .distinct()
        .withColumn("next_day", next_day)
        .withColumn(
            "days_waited",
            F.datediff(F.coalesce("next_day", F.lit(as_of)), "order_date"),
        )
        .groupBy("days_waited")
        .agg(
            F.sum(F.count("*")).over(at_risk_window).alias("still_waiting"),
            F.count("next_day").alias("reorders"),
        )
        .filter("reorders > 0")
        .withColumn("reorder_probability", F.round(1 - survival, 9))
        .orderBy("days_waited")
    )


def rfm_measures(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, order count and revenue per known customer from sales up to ``as_of``."""
    return (
        sales.filter(is_known("customer_name") & (F.col("order_date") <= as_of))
        .groupBy("customer_name")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_number").alias("total_orders"),
            sum_or_zero("total_amount").alias("total_revenue"),
        )
    )


def rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score each of ``rfm_measures`` as 1 plus the number of full quintiles strictly below it.

    This needs only the four exact quintile boundaries of each measure, not a full ranking.
    """
    customers = materialize(rfm_measures(sales, as_of))
    value_counts = (
        customers.selectExpr(
            *(f"{measure} AS {name}" for name, measure in SCORED_MEASURES.items())
        )
        .unpivot([], list(SCORED_MEASURES), "score", "value")
        .groupBy("score", "value")
        .agg(F.count("*").alias("weight"))
    )
    quintile_positions = {f"fifth_{k}": quantile_position(k, 5) for k in range(1, 5)}
    cutoffs = {
        row.score: [row[name] for name in quintile_positions]
        for row in order_statistics(
            value_counts, ["score"], "value", quintile_positions
        ).collect()
    }
    return customers.withColumns(
        {
            name: sum(
                ((F.expr(measure) > c).cast("int") for c in cutoffs.get(name, [])),
                F.lit(1),
            )
            for name, measure in SCORED_MEASURES.items()
        }
    )


def name_clusters(sales: DataFrame) -> DataFrame:
    """Assign each known customer name to a cluster of its spelling variants.

    Names are linked if their edit distance is at most one, ignoring case and spacing. Each cluster
    is a connected component, and its canonical name is the one with the most order lines.
    """
    names = materialize(
        sales.filter(is_known("customer_name"))
        .groupBy("customer_name")
        .agg(
            F.count("*").alias("name_lines"),
            sum_amount("total_amount").alias("revenue"),
        )
        .withColumn("node", normalize_name("customer_name"))
    ).filter("node <> ''")
    components = connected_components(
        build_single_edit_edges(names.selectExpr("node AS text").distinct())
    )
    members = materialize(
        lookup(names, components, ["node"], "left").selectExpr(
            "customer_name",
            "name_lines",
            "revenue",
            "coalesce(component, node) AS cluster",
        )
    )
    canonical_sort_key = F.struct(-F.col("name_lines"), "customer_name")
    clusters = members.groupBy("cluster").agg(
        F.min_by("customer_name", canonical_sort_key).alias("canonical_name"),
        F.count("*").alias("cluster_size"),
        sum_or_zero("revenue").alias("cluster_revenue"),
    )
    return lookup(members, clusters, ["cluster"]).select(
        "customer_name",
        "name_lines",
        "canonical_name",
        "cluster_size",
        "cluster_revenue",
    )


def run_customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue to show revenue concentration."""
    return revenue_ranking(read_sales(spark, data_dir))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for each monthly cohort."""
    return cohort_retention(read_sales(spark, data_dir))


def run_monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change by customer activity."""
    return revenue_bridge(read_sales(spark, data_dir))


def run_reorder_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that a customer reorders within a given number of days."""
    return reorder_curve(read_sales(spark, data_dir), as_of)


def run_customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score every customer from one to five on recency, frequency and revenue."""
    return rfm_scores(read_sales(spark, data_dir), as_of)


def run_customer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each customer name."""
    return name_clusters(read_sales(spark, data_dir))
