"""Predict which people stay active and which pairs collaborate again in the next few years.

Both models train on a historical window. They compute features as of ``horizon`` years before the
cutoff, fit a logistic regression to the outcomes in those years, and apply it to the same features
as of the cutoff. Titles after the cutoff are never used.

If the history is too short, or the labels or idle years do not vary, the models fall back to a
baseline: the overall odds, estimated from the longest available window and halved per idle year.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.operators.graph import CastGraph
from castgraph.operators.joins import shuffle_partitions
from castgraph.operators.listings import list_coappearances
from castgraph.workspace import stage

CUTOFF_YEAR = 2015
HORIZON_YEARS = 3

_REGULARISATION = 1e-4
_MAX_LOG_ODDS = 700
# Minimum fraction of the history that must precede the as-of year of the training features.
_MIN_HISTORY_FRACTION = 0.1


def predict_active_people(
    graph: CastGraph, cutoff: int = CUTOFF_YEAR, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Predict the ``probability`` of a new title for each person credited up to ``cutoff``."""
    history = graph.where(F.col("year") <= cutoff)
    holdout_years = _choose_holdout_years(history, cutoff, horizon)
    careers = stage(
        _build_history_features(history.rows, ["person_id"], cutoff, holdout_years)
    ).rows

    def build_features(snapshot: str) -> list[Column]:
        career = F.col(snapshot)
        return [
            F.log(career.titles),
            F.log1p(career.recent),
            career.idle,
            F.log1p(career.idle),
        ]

    return _forecast(
        careers, ["person_id"], build_features, cutoff, horizon / holdout_years
    )


def predict_repeat_collaborations(
    graph: CastGraph, cutoff: int = CUTOFF_YEAR, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Predict the ``probability`` of a new shared title for each pair linked up to ``cutoff``."""
    history = graph.where(F.col("year") <= cutoff)
    holdout_years = _choose_holdout_years(history, cutoff, horizon)
    careers = stage(
        _build_history_features(history.rows, ["person_id"], cutoff, holdout_years)
    ).rows
    pair_cols = ["person_a", "person_b"]
    # Repartition once for both the pair aggregation and the join on person_a.
    coappearances = list_coappearances(history.rows).repartition(
        shuffle_partitions(graph.spark), "person_a"
    )
    pairs = _build_history_features(coappearances, pair_cols, cutoff, holdout_years)
    for join_key in pair_cols:
        pairs = pairs.join(
            careers.toDF(join_key, f"{join_key}_then", f"{join_key}_now"), join_key
        )

    def build_features(snapshot: str) -> list[Column]:
        pair = F.col(snapshot)
        career_a = F.col(f"person_a_{snapshot}")
        career_b = F.col(f"person_b_{snapshot}")
        return [
            F.log(pair.titles),
            pair.idle,
            F.log1p(pair.idle),
            F.log(career_a.titles) + F.log(career_b.titles),
            F.log1p(career_a.recent) + F.log1p(career_b.recent),
            F.greatest(career_a.idle, career_b.idle),
        ]

    return _forecast(
        stage(pairs).rows, pair_cols, build_features, cutoff, horizon / holdout_years
    )


def _choose_holdout_years(history: CastGraph, cutoff: int, horizon: int) -> int:
    """Return the longest holdout, up to ``horizon`` years, that leaves enough history, or 1."""
    candidates = range(horizon, 1, -1)
    fraction_exprs = (
        F.avg((F.col("year") < cutoff - years).cast("int")) for years in candidates
    )
    _, *fractions = history.rows.agg(F.count("*"), *fraction_exprs).first()
    return next(
        (
            years
            for years, fraction in zip(candidates, fractions)
            if (fraction or 0) >= _MIN_HISTORY_FRACTION
        ),
        1,
    )


def _build_history_features(
    events: DataFrame, key_cols: list[str], cutoff: int, horizon: int
) -> DataFrame:
    """Aggregate total ``titles``, ``recent`` titles and ``idle`` years per key at two snapshots.

    ``then`` is as of ``cutoff - horizon`` and ``now`` is as of ``cutoff``.
    """
    year = F.col("year")

    def build_snapshot(as_of_year: int) -> Column:
        return F.struct(
            F.count_if(year <= as_of_year).alias("titles"),
            F.count_if(year.between(as_of_year - horizon + 1, as_of_year)).alias(
                "recent"
            ),
            (as_of_year - F.max(F.when(year <= as_of_year, year))).alias("idle"),
        )

    snapshots = build_snapshot(cutoff - horizon).alias("then"), build_snapshot(
        cutoff
    ).alias("now")
    return events.groupBy(*key_cols).agg(*snapshots)


def _forecast(
    histories: DataFrame,
    key_cols: list[str],
    build_features: Callable[[str], list[Column]],
    cutoff: int,
    steps_ahead: float,
) -> DataFrame:
    previous, current = F.col("then"), F.col("now")
    label = (current.recent > 0).cast("double").alias("label")
    feature_cols = [
        feature.alias(f"x{i}") for i, feature in enumerate(build_features("then"))
    ]
    # Collapse identical examples into one weighted row so that training iterates over few rows.
    training_rows = histories.where(previous.titles > 0)
    examples = stage(
        training_rows.groupBy(
            label, previous.idle.alias("idle"), *feature_cols
        ).count(),
        total=F.sum("count"),
        positive=F.sum(F.col("count") * F.col("label")),
        idle_varies=F.min("idle") < F.max("idle"),
    )
    total = examples.metrics["total"] or 0
    positive = examples.metrics["positive"] or 0
    if steps_ahead == 1 and 0 < positive < total and examples.metrics["idle_varies"]:
        odds = _fit_odds(examples.rows, build_features("now"))
    else:
        odds = (
            (positive + 1)
            / (total - positive + 1)
            * (2 - 1 / current.titles)
            * 0.5**current.idle
        )
    probability = steps_ahead * odds / (1 + steps_ahead * odds)
    return histories.select(
        *key_cols,
        current.titles.alias("past_titles"),
        (cutoff - current.idle).alias("last_year"),
        probability.alias("probability"),
    )


def _fit_odds(examples: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression and return the odds for ``features`` as a Column expression."""
    vector = array_to_vector(F.array(*(f"x{i}" for i in range(len(features)))))
    estimator = LogisticRegression(weightCol="count", regParam=_REGULARISATION)
    model = estimator.fit(examples.withColumn("features", vector))
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return F.exp(F.least(sum(terms, F.lit(model.intercept)), F.lit(_MAX_LOG_ODDS)))
