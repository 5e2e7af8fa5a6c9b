"""Borrower segmentation using k-means on credit score, income and years employed."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, count, lit

from duebook.models.training import with_feature_vector
from duebook.operators.rows import create_literal_df
from duebook.plans.book import open_book
from duebook.sources.layout import Warehouse
from duebook.storage import materialize

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("credit_score", "annual_income", "years_employed")
FEATURE_EXPRESSIONS = ("credit_score", "ln(annual_income)", "years_employed")

# k-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005
# k-means can produce an empty cluster, in which case it is retried with new initial centroids.
MAX_ATTEMPTS = 25

PROFILE_SCHEMA = (
    "segment INT, customers BIGINT, mean_credit_score DOUBLE, mean_annual_income DOUBLE,"
    " mean_years_employed DOUBLE"
)


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Add ``features``: the z-scores of ``FEATURE_EXPRESSIONS``, or 0 for a constant feature."""
    stats = customers.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in FEATURE_EXPRESSIONS
        )
    ).first()
    z_scores = (
        (F.expr(expr) - mean) / stddev if has_variance else lit(0.0)
        for expr, (mean, stddev, has_variance) in zip(FEATURE_EXPRESSIONS, stats)
    )
    return customers.withColumn("features", array(*z_scores))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(features[{i}] - {value}D, 2)" for i, value in enumerate(centroid)
        )

    distances = (
        f"CAST(array({', '.join(map(squared_distance, centroids))}) AS ARRAY<DOUBLE>)"
    )
    return F.expr(f"array_position({distances}, array_min({distances}))")


def _fit_centroids(
    points: DataFrame, num_segments: int, attempt: int
) -> list[list[float]]:
    """Fit centroids to distinct, count-weighted points. With too few points, each is a centroid."""
    sample = points.limit(num_segments + 1).collect()
    if len(sample) <= num_segments:
        return sorted(point.features for point in sample)
    estimator = KMeans(
        k=num_segments,
        weightCol="count",
        initMode="random" if attempt else "k-means||",
        seed=attempt,
        tol=TOLERANCE,
        maxIter=300,
    )
    return [
        centroid.tolist()
        for centroid in estimator.fit(with_feature_vector(points)).clusterCenters()
    ]


def segment_customers(
    customers: DataFrame, num_segments: int = NUM_SEGMENTS
) -> tuple[DataFrame, DataFrame]:
    """Cluster customers with complete, valid features; return segment assignments and profiles.

    Segments are numbered by ascending mean credit score. Profiles hold segment sizes and means.
    """
    valid_customers = customers.where(
        "customer_id IS NOT NULL AND credit_score BETWEEN 300 AND 850"
        " AND annual_income > 0 AND years_employed IS NOT NULL"
    )
    standardized = _standardize_features(
        materialize(valid_customers.select("customer_id", *FEATURE_COLUMNS))
    )
    points = standardized.groupBy("features").count()
    means = [avg(feature).alias(f"mean_{feature}") for feature in FEATURE_COLUMNS]
    for attempt in range(MAX_ATTEMPTS):
        centroids = _fit_centroids(points, num_segments, attempt)
        assigned = standardized.withColumn("centre", _nearest_centroid(centroids))
        clusters = (
            assigned.groupBy("centre")
            .agg(count("*").alias("customers"), *means)
            .collect()
        )
        if len(clusters) == len(centroids):
            break
    else:
        raise RuntimeError(
            f"k-means left a segment empty in all {MAX_ATTEMPTS} attempts"
        )

    clusters.sort(key=lambda cluster: (cluster.mean_credit_score, cluster.centre))
    profiles = [
        {"segment": i, **cluster.asDict()} for i, cluster in enumerate(clusters)
    ]
    sorted_cluster_ids = lit([cluster.centre for cluster in clusters]).cast(
        "array<bigint>"
    )
    segment = (array_position(sorted_cluster_ids, col("centre")) - 1).cast("int")
    return (
        assigned.select("customer_id", *FEATURE_COLUMNS, segment.alias("segment")),
        create_literal_df(customers.sparkSession, profiles, PROFILE_SCHEMA),
    )


def borrower_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments, write the profiles, and return the assignments."""
    assignments, profiles = segment_customers(open_book(spark, data_dir).customers)
    Warehouse.at(spark, output).table("borrower_segment_profiles").replace(profiles)
    return assignments
