"""Cluster students by their loan and booking counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.analytics.students import get_identified_students
from carrel.concurrency import run_concurrently
from carrel.sources.scratch import materialize
from carrel.warehouse import Warehouse, build_fact_type_flags

# K-means converges to a local optimum, so keep the best of several runs with different seeds.
_KMEANS_RUNS = 3
_MAX_ITERATIONS = 100


def _fit_centers(points_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means centers to distinct, weighted points. With too few points, each is its own center."""
    sample_rows = points_df.take(num_clusters + 1)
    if len(sample_rows) <= num_clusters:
        return [row["point"] for row in sample_rows]
    features_df = points_df.select(array_to_vector("point").alias("features"), "weight")
    estimators = (
        KMeans(
            k=num_clusters,
            weightCol="weight",
            initMode="random",
            seed=seed,
            maxIter=_MAX_ITERATIONS,
        )
        for seed in range(_KMEANS_RUNS)
    )
    models = run_concurrently(
        points_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return [center.tolist() for center in best_model.clusterCenters()]


def _nearest_center_index(point: Column, centers: list[list[float]]) -> Column:
    distances = F.array(
        *(F.hypot(point[0] - x, point[1] - y) for x, y in centers)
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def segment_students(warehouse: Warehouse, num_segments: int = 4) -> DataFrame:
    """Return the loan count, booking count and ``segment`` of each identified student with at least one fact.

    Students are clustered on the log-transformed counts, and segments are numbered from least to most active.
    Training uses each distinct pair of counts once, weighted by its number of students, so the cost of an
    iteration does not grow with the number of students.
    """
    fact_type_flags = build_fact_type_flags()
    counts = F.count_if(fact_type_flags["is_loan"]).alias("loans"), F.count_if(
        fact_type_flags["is_booking"]
    ).alias("bookings")
    student_counts_df = warehouse.facts.groupBy("student_key").agg(*counts)
    students_df = materialize(
        get_identified_students(warehouse)
        .join(student_counts_df, "student_key")
        .drop("student_key")
    )
    point = F.array(F.log1p("loans"), F.log1p("bookings"))
    points_df = materialize(
        students_df.groupBy(point.alias("point")).agg(F.count("*").alias("weight"))
    )
    return students_df.withColumn(
        "segment",
        _nearest_center_index(
            point, sorted(_fit_centers(points_df, num_segments), key=sum)
        ),
    )
