"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration."""

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.lexicon import NUM_FOLDS, UNSEEN_FOLD, learn_lexicon
from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.texts import sanitise_text, text_udf
from castgraph.llm.toxicity_features import build_feature_vectors
from castgraph.operators.joins import broadcast_if_small
from castgraph.workspace import Stage

# Weight of the raw GBT score, blended in to preserve ranking where the calibration curve is flat.
_TIE_BREAK_WEIGHT = 1e-3
_EXAMPLES_PER_TASK = 10_000
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated GBT pipeline. Predicts ``base_rate`` if no pipeline was fitted."""

    base_rate: float
    lexicon: Broadcast | None = None
    stages: PipelineModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability its full ``text`` is toxic.

        Null text is treated as empty, and the score depends only on the text. Null and duplicate
        ids are passed through. Does not trigger a shuffle.
        """
        return self._scored(docs.select("doc_id", "text")).select("row.doc_id", "score")

    def remove_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return self._scored(docs).where(F.col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        row = F.struct("*").alias("row")
        if self.stages is None:
            return docs.select(row, F.lit(self.base_rate).alias("score"))
        scored = self.stages.transform(
            docs.select(row, _build_features_column(self.lexicon, F.lit(UNSEEN_FOLD)))
        )
        raw_score = vector_to_array("probability")[1]
        score = (1 - _TIE_BREAK_WEIGHT) * F.col(
            "calibrated"
        ) + _TIE_BREAK_WEIGHT * raw_score
        return scored.select("row", score.alias("score"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 50_000,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` documents labelled in ``labels (doc_id, toxic)``.

    Examples are sampled by a hash of their ids, and the lexicon keeps its ``max_terms`` strongest
    terms. One fold is held out for calibration and the trees are trained on the rest. If either
    split is missing a class, all examples are used for both training and calibration.

    Labels with a null ``doc_id`` or ``toxic``, or no matching document, are ignored. Texts are
    deduplicated, and conflicting labels resolve to toxic. Unless both classes are present, the
    model predicts a constant: 1 if there are toxic examples, otherwise 0.
    """
    examples = _sample_examples(docs, labels, max_examples)
    n_toxic = examples.metrics["toxic"]
    if not 0 < n_toxic < examples.count:
        examples.discard()
        return ToxicityModel(float(n_toxic > 0))
    lexicon = learn_lexicon(examples.rows, n_toxic, examples.count - n_toxic, max_terms)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    vectors = materialise_and_free_shuffles(
        examples.rows.select(
            "id", "label", "fold", _build_features_column(lexicon_bc, F.col("fold"))
        )
    )
    examples.discard()

    # Repartition and sort deterministically so the model does not depend on input partitioning.
    n_partitions = -(-examples.count // _EXAMPLES_PER_TASK)
    partition_id = F.pmod(F.hash("id"), F.lit(n_partitions))
    dataset = vectors.rows.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("id")
    train_set = calibration_set = dataset
    n_holdout = examples.metrics["held"]
    n_holdout_toxic = examples.metrics["held_toxic"]
    if (
        0 < n_holdout_toxic < n_toxic
        and 0 < n_holdout - n_holdout_toxic < examples.count - n_toxic
    ):
        train_set = dataset.where("fold != 0")
        calibration_set = dataset.where("fold = 0")
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.2, seed=1
    ).fit(train_set)
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="calibrated"
    ).fit(gbt_model.transform(calibration_set))
    vectors.discard()
    return ToxicityModel(
        n_toxic / examples.count, lexicon_bc, PipelineModel([gbt_model, calibrator])
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> Stage:
    """Sample distinct labelled texts, returning ``id``, ``text``, ``label`` and ``fold``."""
    sampled_labels = materialise_and_free_shuffles(
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", sanitise_text()).join(
        broadcast_if_small(sampled_labels.rows, sampled_labels.count), "doc_id"
    )
    distinct_texts = labelled_docs.groupBy("text").agg(F.max("label").alias("label"))
    is_toxic = F.col("label") == 1
    is_holdout = F.col("fold") == 0
    examples = materialise_and_free_shuffles(
        distinct_texts.withColumn("id", F.xxhash64("text")).withColumn(
            "fold", F.pmod("id", F.lit(NUM_FOLDS))
        ),
        toxic=F.count_if(is_toxic),
        held=F.count_if(is_holdout),
        held_toxic=F.count_if(is_holdout & is_toxic),
    )
    sampled_labels.discard()
    return examples


def _build_features_column(lexicon_bc: Broadcast, fold: Column) -> Column:
    features_udf = text_udf(
        lambda texts, folds: build_feature_vectors(lexicon_bc.value, texts, folds),
        "ARRAY<DOUBLE>",
        _SLICE_BYTES,
    )
    return array_to_vector(features_udf(sanitise_text(), fold)).alias("features")
