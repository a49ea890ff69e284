"""Customer segmentation using k-means on recency, order count and revenue (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.customers import rfm_measures
from orderloom.session import materialize, temporary_table
from orderloom.sources.datasets import AS_OF, read_sales

MEASURES = ["recency_days", "total_orders", "total_revenue"]


def customer_segments(sales: DataFrame, as_of: date, segments: int = 5) -> DataFrame:
    """Return each known customer's RFM measures and its ``segment``, numbered from 0.

    Features are the log-transformed, standardised measures. K-means is fitted on the distinct
    points, weighted by customer count. If there are no more points than segments, each point
    gets its own segment.
    """
    customers = materialize(rfm_measures(sales, as_of))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    scales = [1 / stddev if stddev and stddev > 1e-12 else 0.0 for stddev in stddevs]
    point = F.array(
        *(
            (x - (mean or 0)) * scale
            for x, mean, scale in zip(log_features, means, scales)
        )
    )
    features_df = customers.withColumn("point", point).withColumn(
        "features", array_to_vector(point)
    )
    with temporary_table(
        features_df.groupBy("point").agg(F.count("*").alias("weight"))
    ) as points:
        sample_points = sorted(row.point for row in points.take(segments + 1))
        if len(sample_points) <= segments:
            segment_id = sum(
                ((point > F.lit(other)).cast("int") for other in sample_points),
                F.lit(0),
            )
            return customers.withColumn("segment", segment_id)
        model = KMeans(
            k=segments,
            weightCol="weight",
            predictionCol="segment",
            maxIter=100,
            tol=0,
            seed=1,
        ).fit(points.withColumn("features", array_to_vector("point")))
    return model.transform(features_df).drop("point", "features")


def run_customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group customers into five segments of similar recency, order frequency and revenue."""
    return customer_segments(read_sales(spark, data_dir), as_of)
