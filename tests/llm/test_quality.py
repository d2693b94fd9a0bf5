"""Tests for quality metrics, checked against plain Python, and per-host boilerplate removal."""

from collections import Counter

import pytest

from castgraph.llm.quality import QualityRules, apply_quality_rules, assess_quality
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    row_counts,
    generate_text,
    table,
    with_edge_case_rows,
    words_of,
)

_SCHEMA = "doc_id LONG, text STRING, source STRING"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def figures(text):
    words = words_of(text, lower_case=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_python_reference(spark):
    def make_distinct_words(count):
        return " ".join(map(str, range(count)))

    texts = [
        generate_text(1, 60),
        "a b\na b\na b \nA b\n\n\n \n \na b\r\n<#$%&|*>",
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(30) + " x" * 30,
        make_distinct_words(30) + " x" * 31,
        "p q\nr s p\nq r",
        generate_text(2, 100_000),
    ]
    rows = with_edge_case_rows(texts)
    quality_df = assess_quality(table(spark, [(*row, None) for row in rows], _SCHEMA))
    assert row_counts(quality_df, "doc_id", *_METRIC_COLUMNS) == Counter(
        (doc_id, *figures(text)) for doc_id, text in rows
    )
    assert quality_df.where("kept = base_failed").count() == 0


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_removes_frequent_lines_per_host_and_drops_mostly_boilerplate_documents(
    request, session
):
    def make_body(seed):
        return generate_text(seed, 60)

    menu = generate_text(100, 70)
    footers = [f"Page {n % 10} of  THE site" for n in range(5)] + [
        "page 0 of the site "
    ]
    rows = [(n, f"{menu}\n{make_body(n)}\n\n{footers[n]}", "big") for n in range(6)]
    rows += [
        rows[0],
        (0, f"{footers[0]}\n{make_body(50)}", "big"),
        (None, f"{menu}\n{make_body(51)}", "big"),
    ]
    cleaned_rows = [(n, f"{make_body(n)}\n") for n in (*range(6), 0)] + [
        (0, make_body(50)),
        (None, make_body(51)),
    ]
    dropped_rows = [(6, f"{menu}\n{generate_text(6, 25)}", "big"), (7, None, "big")]
    # Not removed: a line exactly at the limit on another host, and duplicates of one document.
    unchanged_rows = [(10 + n, f"{menu}\n{make_body(10 + n)}", None) for n in range(3)]
    unchanged_rows += [(20 + n, make_body(20), "big") for n in range(8)]

    docs_df = table(
        request.getfixturevalue(session), rows + dropped_rows + unchanged_rows, _SCHEMA
    )
    cleaned_df = apply_quality_rules(docs_df, QualityRules(max_line_documents=3))
    assert cleaned_df.columns == docs_df.columns
    expected = [(*row, "big") for row in cleaned_rows] + unchanged_rows
    assert row_counts(cleaned_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_keeps_lines_within_max_line_share(spark):
    rows = [
        (n, generate_text(n, 60) + "\nshared line" * (n < 4), "host") for n in range(20)
    ]
    rules = QualityRules(max_line_documents=3, max_line_share=0.2)
    assert row_counts(
        assess_quality(table(spark, rows, _SCHEMA), rules), "n_removed_words"
    ) == {(0,): 20}


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_unrelated_documents_on_same_host_do_not_affect_results(request, session):
    boilerplate = generate_text(-1, 80)
    menu = "\n".join(generate_text(-n, 2) for n in range(2, 42))
    texts = [f"{boilerplate}\n{generate_text(n, 20)}" for n in range(11)]
    texts += [f"{menu}\n{generate_text(n, 20)}" for n in range(11, 22)]
    texts += [f"{generate_text(n, 60)}\nFollow us for more" for n in range(22, 33)]
    expected = [(False, 80)] * 22 + [(True, 4)] * 11

    for num_unrelated in (0, 12_000):
        corpus = texts + [generate_text(100 + n, 8) for n in range(num_unrelated)]
        rows = [(n, text, "host") for n, text in enumerate(corpus)]
        quality_df = assess_quality(
            table(request.getfixturevalue(session), rows, _SCHEMA)
        )
        actual = row_counts(
            quality_df.where(f"doc_id < {len(texts)}"),
            "doc_id",
            "kept",
            "n_removed_words",
        )
        assert actual == Counter((n, *result) for n, result in enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(table(spark, [], _SCHEMA)).count() == 0
