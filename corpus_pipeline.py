"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the directory of the corpus tables.
All stages except the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.decontamination import remove_contaminated
from castgraph.llm.jaccard import JaccardJoin
from castgraph.llm.quality import apply_quality_rules
from castgraph.llm.queries import pack_for_training, train_toxicity_with_holdout
from castgraph.llm.shingle_sets import Similarity
from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.tables import read_table


def apply_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts are dropped, duplicate rows are kept or dropped together, and ``n_chars``
    is recomputed from the cleaned text.
    """
    return apply_quality_rules(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5. Null text is treated as empty.

    The model is trained on the original labelled texts, not on the previous stage's output.
    """
    return train_toxicity_with_holdout(spark, sf_dir).remove_toxic(docs, threshold=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles).

    Duplicate rows are kept once. Texts without words never match and are retained.
    """
    return JaccardJoin(docs, Similarity(width=5, threshold=0.8)).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are retained."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its chunks into sequences. Null text yields only the end token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", apply_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_stage = None
    for _, transform in STAGES:
        current_stage = materialise_and_free_shuffles(transform(spark, docs, sf_dir))
        if previous_stage:
            previous_stage.discard()
        docs = current_stage.rows
        previous_stage = current_stage
    return docs
