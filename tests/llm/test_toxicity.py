"""Tests for toxicity features and accuracy on held-out labels. All insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from castgraph.llm import queries
from castgraph.llm.lexicon import NUM_FOLDS, UNSEEN_FOLD, Lexicon, learn_lexicon
from castgraph.llm.tables import read_table
from castgraph.llm.toxicity import train_toxicity_model
from castgraph.llm.toxicity_features import compute_dense_features
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    row_counts,
    get_corpus_dir,
    generate_text,
    table,
    with_edge_case_rows,
)

_LABELS_SCHEMA = "doc_id LONG, toxic INT"


def generate_toxic_text(seed, num_words=40):
    return " ".join(
        f"{generate_text(seed + i, 20)} you Snollygoster!"
        for i in range(num_words // 20)
    )


def test_features_detect_obfuscation_and_second_person_proximity():
    lexicon = Lexicon(pa.array(["snollygoster"]), np.ones((NUM_FOLDS + 1, 1)))
    texts = [
        "You big SN0LLYG0STER!!",
        "snollygoooster s.n.o.l.l.y.g.o.s.t.e.r",
        "you",
        " ",
    ]
    features = compute_dense_features(
        lexicon, pa.array(texts), pa.array([UNSEEN_FOLD] * 4)
    )
    assert features["word_density"] == pytest.approx([1 / 3, 1, 0, 0])
    assert features["obfuscation_rate"] == pytest.approx([1 / 3, 1, 0, 0])
    assert features["second_person_proximity"] == pytest.approx([1 / 6, 0, 0, 0])
    assert features["shouting_rate"] == pytest.approx([1 / 3, 0, 0, 0])
    assert features["exclamation_rate"] == pytest.approx([2 / 3, 0, 0, 0])
    assert not any(values[3] for values in features.values())


def test_lexicon_weights_are_computed_out_of_fold(spark):
    rows = [("blorp common", 1, 2)] * 9 + [
        ("common", 0, i % NUM_FOLDS) for i in range(81)
    ]
    lexicon = learn_lexicon(
        table(spark, rows, "text STRING, label INT, fold INT"), 9, 81, 10
    )
    assert lexicon.terms.to_pylist() == ["blor*", "blorp"]
    assert lexicon.weights[:, 0].tolist() == [0.75, 0.75, 0, 0.75, 0.75, 0.75]


def test_model_classifies_unseen_texts_and_handles_edge_cases(spark):
    train_rows = [
        (n, generate_toxic_text(n, 20 + n) if n % 4 == 0 else generate_text(n, n))
        for n in range(160)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(160)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = table(spark, train_rows + [train_rows[0], (3, None)])
    model = train_toxicity_model(
        docs_df, table(spark, labels, _LABELS_SCHEMA), max_examples=150, trees=3
    )

    toxic_rows = [
        (500, generate_toxic_text(500)),
        (501, generate_text(501, 30_000) + " " + generate_toxic_text(502, 30_000)),
    ]
    clean_rows = with_edge_case_rows(
        [generate_text(600, 50), generate_text(601, 60_000)]
    )
    scores = model.score(table(spark, toxic_rows + clean_rows)).collect()
    assert len(scores) == len(toxic_rows + clean_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.5} == {500, 501}
    filtered_df = model.remove_toxic(table(spark, toxic_rows + clean_rows))
    assert row_counts(filtered_df) == row_counts(
        table(spark, clean_rows)
    ) and filtered_df.columns[2:] == list(CONFLICTING_COLUMNS)
    assert model.score(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_model_predicts_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = table(spark, [(1, "some text"), (2, None)])
    model = train_toxicity_model(docs_df, table(spark, labels, _LABELS_SCHEMA))
    assert row_counts(model.score(docs_df)) == {(1, score): 1, (2, score): 1}


def test_held_out_recall_precision_and_brier_score(spark):
    corpus_dir = get_corpus_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_dir).where(F.col("held_out"))
    result = scored_df.join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (result.toxic & result.predicted).sum()
    assert true_positives / result.toxic.sum() > 0.8
    assert true_positives / result.predicted.sum() > 0.9
    assert ((result.score - result.toxic) ** 2).mean() < 0.025
