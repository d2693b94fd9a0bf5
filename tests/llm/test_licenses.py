"""Tests that license scanning detects templates at any offset, without false positives."""

import math
import random
from collections import Counter

import pytest

from castgraph.llm import licenses
from castgraph.llm.license_templates import DEFAULT_TEMPLATES, Template
from castgraph.llm.licenses import compute_num_bands, compute_min_overlap, scan_licenses
from tests.llm.samples import generate_text, table, with_edge_case_rows


def collect_license_counts(df):
    return Counter((row.doc_id, *row.licenses) for row in df.collect())


def test_each_default_template_is_the_only_match_at_every_offset(spark):
    cases = [
        (template, offset) for template in DEFAULT_TEMPLATES for offset in range(5)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, offset)}\n * {template.text.upper()} {generate_text(0, 5 * (doc_id % 3))}",
        )
        for doc_id, (template, offset) in enumerate(cases)
    ]
    result_df = scan_licenses(table(spark, rows))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    for row in result_df.collect():
        template, offset = cases[row.doc_id]
        assert [(m.license, m.start, m.containment) for m in row.matches] == [
            (template.license, offset, 1.0)
        ]


def test_edited_templates_match_according_to_containment_threshold(spark):
    rng = random.Random(5)
    template_words = {
        f"L{size}": [f"t{size}w{i}" for i in range(size)]
        for size in (3, 7, 12, 40, 200)
    }
    rows, expected = [], {}
    for doc_id in range(150):
        name, words = rng.choice(list(template_words.items()))
        edited = [word if rng.random() > 0.09 else "other" for word in words]
        containment = len(set(zip(words, words[1:])) & set(zip(edited, edited[1:]))) / (
            len(words) - 1
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, doc_id % 17),
                        *edited,
                        generate_text(-doc_id, 30),
                    ]
                ),
            )
        )
        expected[doc_id] = [(name, containment)] * (containment >= 0.8)
    templates = [
        Template(name, " ".join(words)) for name, words in template_words.items()
    ]
    actual = scan_licenses(
        table(spark, rows), templates, max_broadcast_chars=1000
    ).collect()
    assert {
        r.doc_id: [(m.license, m.containment) for m in r.matches] for r in actual
    } == expected


def test_handles_edge_cases_long_texts_and_scattered_words(spark):
    scattered_text = f" {generate_text(3, 40)} ".join(
        ["under the", "the MIT", "MIT License"]
    )
    long_text = f"All rights reserved. {generate_text(4, 50_000)} Released under the MIT License."
    rows = with_edge_case_rows(
        ["Licensed under CC BY-NC 4.0.", long_text, scattered_text]
    )
    licenses_by_text = {
        rows[0][1]: ["CC-BY-NC-4.0"],
        long_text: ["LicenseRef-All-Rights-Reserved", "MIT"],
    }
    expected = Counter(
        (doc_id, *licenses_by_text.get(text, [])) for doc_id, text in rows
    )
    assert collect_license_counts(scan_licenses(table(spark, rows))) == expected
    assert scan_licenses(table(spark, [])).collect() == []


@pytest.mark.parametrize("length", [1, 2, 5, 6, 9, 14, 33])
def test_best_window_meets_min_overlap_assumed_by_banding(length):
    rng = random.Random(length)
    for _ in range(300):
        offset = rng.randrange(20)
        matched_positions = set(
            rng.sample(range(offset, offset + length), math.ceil(0.8 * length))
        )
        windows = (
            range(start, start + licenses.WINDOW)
            for start in range(0, 60, licenses.STRIDE)
        )
        assert max(
            len(matched_positions.intersection(window)) for window in windows
        ) >= compute_min_overlap(length, 0.8)


def test_band_count_meets_target_false_negative_rate():
    assert 0.75 ** compute_num_bands(2, 1, 0.8, 0.001) <= 0.001


@pytest.mark.parametrize("templates", [[], [Template("X", "Copyleft!")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licenses(table(spark, []), templates)
