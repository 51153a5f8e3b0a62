"""Taste segments: k-means clustering of customers by their preference tags."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.operators.joins import lookup_join
from ladlework.plans.menu.preferences import get_customer_tags
from ladlework.session import run_concurrently
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

_SEGMENTS_SCHEMA = (
    "customer_id bigint, tag_count bigint, segment_id bigint, centre_distance double"
)


def cluster_customers_by_tags(
    customer_tags: DataFrame, num_segments: int = 8, num_runs: int = 3
) -> DataFrame:
    """Assign each customer a `segment_id` from distinct (`customer_id`, `tag`) rows.

    Each customer is encoded as a multi-hot tag vector. `centre_distance` is its squared distance
    from the segment centroid. K-means can converge to a poor local optimum, so the lowest-cost
    model from `num_runs` initializations is kept.
    """
    customers = materialize(
        customer_tags.groupBy("customer_id").agg(F.collect_list("tag").alias("tags"))
    )
    if customers.isEmpty():
        return customer_tags.sparkSession.createDataFrame([], _SEGMENTS_SCHEMA)
    vectorizer = CountVectorizer(inputCol="tags", outputCol="features").fit(customers)
    vectors = vectorizer.transform(customers)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3).fit(vectors)

    models = run_concurrently(customer_tags.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = (
        best_model.setPredictionCol("segment_id").transform(vectors).drop("features")
    )
    return _with_centre_distance(materialize(assignments))


def customer_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight taste segments by their active food preferences."""
    tables = Tables(spark, data_dir)
    return cluster_customers_by_tags(
        get_customer_tags(tables.customer_survey, tables.recipe_tags)
    )


def _with_centre_distance(assignments: DataFrame) -> DataFrame:
    """Compute each customer's squared distance from their segment centroid.

    Centroids are recomputed from the final assignments because the model's are one iteration behind.
    """
    customer_tags = assignments.select(
        "customer_id", "segment_id", F.explode("tags").alias("tag")
    )
    segment_sizes = assignments.groupBy("segment_id").agg(F.count("*").alias("members"))
    centroids = materialize(
        customer_tags.groupBy("segment_id", "tag")
        .count()
        .join(segment_sizes, "segment_id")
        .select("segment_id", "tag", (F.col("count") / F.col("members")).alias("share"))
    )
    share = F.col("share")
    squared_norms = centroids.groupBy("segment_id").agg(
        F.sum(share * share).alias("squared_length")
    )
    # For each tag a customer has, the distance term changes from share**2 to (1 - share)**2.
    squared_distance = F.max("squared_length") + F.sum(1 - 2 * share)
    return (
        lookup_join(
            customer_tags,
            centroids.join(squared_norms, "segment_id"),
            ["segment_id", "tag"],
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("tag_count"),
            F.max("segment_id").cast("bigint").alias("segment_id"),
            F.greatest(squared_distance, F.lit(0.0)).alias("centre_distance"),
        )
    )
