"""Cluster people into career types by title count, collaborator count and years active."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.operators.network import careers
from castgraph.workspace import stage

_FEATURE_COLUMNS = ["titles", "collaborators", "span"]
# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-9


def cluster_careers(appearances: DataFrame, k: int = 5, restarts: int = 6) -> DataFrame:
    """Assign each credited person a ``cluster`` using k-means on standardised log features.

    The features are small integers shared by many people, so k-means runs on the distinct
    combinations, weighted by person count. The lowest-cost model of ``restarts`` runs is used.
    """
    span = F.coalesce(F.col("last_year") - F.col("first_year"), F.lit(0))
    people = stage(
        careers(appearances)
        .withColumn("span", span)
        .select("person_id", *_FEATURE_COLUMNS),
        **{feature: F.stddev_pop(F.log1p(feature)) for feature in _FEATURE_COLUMNS},
    )
    points = stage(people.rows.groupBy(*_FEATURE_COLUMNS).count())
    if points.count <= k:
        clusters = points.rows.withColumn(
            "cluster", F.row_number().over(Window.orderBy(*_FEATURE_COLUMNS)) - 1
        )
    else:
        stddevs = people.metrics.items()
        scaled = (
            F.log1p(feature) / stddev
            for feature, stddev in stddevs
            if stddev > _MIN_STDDEV
        )
        training_data = points.rows.withColumn(
            "features", array_to_vector(F.array(*scaled))
        )
        clusters = _fit_best_model(training_data, k, restarts).transform(training_data)
    assignments = people.rows.join(
        stage(clusters.select(*_FEATURE_COLUMNS, "cluster")).rows, _FEATURE_COLUMNS
    )
    return assignments.select("person_id", *_FEATURE_COLUMNS, "cluster")


def _fit_best_model(training_data: DataFrame, k: int, restarts: int) -> KMeansModel:
    @inheritable_thread_target(training_data.sparkSession)
    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=k, seed=seed, weightCol="count", predictionCol="cluster", tol=0.01
        )
        return estimator.fit(training_data)

    with ThreadPoolExecutor(restarts) as pool:
        models = list(pool.map(fit, range(restarts)))
    return min(models, key=lambda model: model.summary.trainingCost)
