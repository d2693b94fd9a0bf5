"""Tests that each pipeline stage removes the documents it targets and keeps the rest."""

import corpus_pipeline
from castgraph.llm.tables import SCHEMAS, read_table
from tests.llm.samples import generate_text, table

_FOOTER = "Follow us for more"


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).coalesce(1)
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_filters_output_of_previous_stage(spark, tmp_path):
    benchmark_text = generate_text(900, 25)
    valid_texts = {
        doc_id: f"{generate_text(doc_id, 80)}\n{_FOOTER}" for doc_id in range(90)
    }
    # The insult is a placeholder for real toxic language.
    toxic = {
        n: f"snollygoster {generate_text(n, 80)} snollygoster\n{_FOOTER}"
        for n in range(100, 130)
    }
    low_quality = {200: None, 201: "too short", 202: "again and " * 40}
    duplicates = {300: valid_texts[3], 301: f"{generate_text(4, 80)} postscript"}
    contaminated = {400: f"{generate_text(400, 60)} {benchmark_text}"}
    all_texts = valid_texts | toxic | low_quality | duplicates | contaminated
    documents = [
        (doc_id, text, None, "site", 0)
        for doc_id, text in [*all_texts.items(), (5, valid_texts[5])]
    ]
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id in valid_texts | toxic]
    tables = {
        "documents": documents,
        "labels": labels,
        "benchmark": [(1, benchmark_text)],
    }
    data_dir = write_corpus(spark, tmp_path, **tables)

    docs_df = table(spark, documents, SCHEMAS["documents"])
    columns = docs_df.columns
    remaining_ids = set(all_texts)
    for (name, run_stage), expected_removed in zip(
        corpus_pipeline.STAGES, [low_quality, toxic, duplicates, contaminated]
    ):
        run_stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df, remaining_ids = spark.read.parquet(
            str(tmp_path / name)
        ), remaining_ids - set(expected_removed)
        assert docs_df.columns == columns
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    actual = sorted(docs_df.select("doc_id", "text", "n_chars").collect())
    assert actual == [
        (doc_id, generate_text(doc_id, 80), len(generate_text(doc_id, 80)))
        for doc_id in valid_texts
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted(row.doc_id for row in pieces_df.collect()) == sorted(valid_texts)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    assert read_table(spark, data_dir, "documents").count() == 0
    assert corpus_pipeline.run(spark, data_dir).collect() == []
