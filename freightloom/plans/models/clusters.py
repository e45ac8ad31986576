"""Customer segmentation based on observed behaviour rather than predefined segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log, log1p, stddev_pop, struct

from freightloom.functions.arithmetic import ratio
from freightloom.functions.status import is_billed, has_revenue
from freightloom.plans.customers.ranking import compute_customer_rfm
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import read_tables

# Training stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005
# A feature whose standard deviation is at most this value is treated as constant.
ROUNDING_TOLERANCE = 1e-13


def cluster_customers(
    customers: DataFrame, shipments: DataFrame, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on paying customers' log-transformed volume, revenue per shipment and recency.

    Features are standardised to give them equal weight; constant features are excluded.
    """
    features = {
        "log_shipments": log("shipments"),
        "log_avg_revenue": log(ratio("total_revenue", "shipments")),
        "log_recency": log1p("recency_days"),
    }
    rfm_df = compute_customer_rfm(customers, shipments, is_billed() & has_revenue())
    features_df = materialize(
        rfm_df.withColumns(features).select("customer_id", *features), "points"
    )
    feature_stats = features_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in features)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, feature_stats)
        if stddev and stddev > ROUNDING_TOLERANCE
    ]
    if not scaled_features:
        return features_df.withColumn("cluster", lit(0))

    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # MLlib can fail when k exceeds the number of distinct points.
    effective_k = features_df.select(*features).distinct().limit(clusters).count()
    kmeans = KMeans(
        k=effective_k,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=100,
        predictionCol="cluster",
    )
    return kmeans.fit(vectors_df).transform(vectors_df).drop("features")


def run_customer_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster paying customers by shipping behaviour, using four clusters by default."""
    return cluster_customers(
        *read_tables(spark, data_dir, "customers", "shipments"), clusters
    )
