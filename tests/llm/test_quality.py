"""Tests for quality metrics against a pure Python reference, and for per-group thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from flightmart.llm import quantile_sketch
from flightmart.llm.jobs import quality_rules, read_table
from flightmart.llm.quality import filter_quality, evaluate_quality, add_quality_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import final_plan, collect_sorted

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len({start + n for start in repeat_starts for n in range(8)})
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text_with_symbols(seed):
    """Generate synthetic text with symbols around every word, as in source code or spam."""
    return re.sub(r"\w+", r"$\g<0>&", generate_text(seed, 150))


def test_quality_metrics_match_python_reference(spark):
    passage = generate_text(9, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 19),
        generate_text(1, 20),
        f"{passage} {generate_text(2, 42)} {passage}",
        f"{passage} {generate_text(2, 41)} {passage}",
        "a " * 8,
        "a " * 9,
        "same\nsame\r\nsame\n \n \nsame\n#*$%&|<>",
        "ab c d e f g h i a bc d e f g h i",
        f"{generate_text(3, 40_000)}\n{generate_text(3, 15_000)}",
    ]
    metrics_df = add_quality_metrics(documents(spark, enumerate(texts)))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert collect_sorted(metrics_df, "doc_id", *COUNT_COLUMNS) == expected
    assert not re.search("Python|Arrow|Exchange", final_plan(metrics_df))


def test_thresholds_are_computed_per_group(scattered):
    rows = [
        *((n, generate_text(n, 150), "en", "web") for n in range(400)),
        *((n, generate_text_with_symbols(n), "en", "code") for n in range(400, 500)),
        *(
            (n, generate_text(n, 300).replace(" ", "-", 150), None, None)
            for n in range(500, 600)
        ),
        (1000, generate_text_with_symbols(0), "en", "web"),
        (1001, generate_text_with_symbols(1), "en", "a source of one"),
        (1002, generate_text(2, 150).upper(), "en", "web"),
        (1003, generate_text(3, 300).replace(" ", "-", 150), "en", "web"),
        (1004, "too short", "xx", "only failures"),
    ]
    results = evaluate_quality(documents(scattered, rows)).collect()
    rejected = {row.doc_id: row.failed_signals for row in results if not row.kept}
    assert len(results) == len(rows)
    assert sorted(rejected) == [1000, 1001, 1002, 1003, 1004]
    assert "symbols" in rejected[1000]
    assert [rejected[n] for n in (1002, 1003, 1004)] == [
        ["capitals"],
        ["word_length"],
        [],
    ]


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    valid_rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (2, generate_text(2, 50)),
        (None, generate_text(3, 50)),
    ]
    invalid_rows = [(1, "short"), (None, None), (4, "")]

    def build_df(rows):
        return with_clashing_columns(
            documents(spark, rows), "kept", "row_hash", "words", "a.b"
        )

    filtered_df = filter_quality(build_df(valid_rows + invalid_rows))
    assert (filtered_df.dtypes, collect_sorted(filtered_df)) == (
        build_df(valid_rows).dtypes,
        collect_sorted(build_df(valid_rows)),
    )
    assert filter_quality(build_df([])).collect() == []


def test_quality_rules_agree_with_held_out_labels(spark, medium_sample):
    labelled_df = quality_rules(spark, medium_sample).join(
        read_table(spark, medium_sample, "labels"), "doc_id"
    )
    # The base rules use fixed thresholds, so they also reject good documents that are just short.
    confusion_matrix = Counter(
        collect_sorted(labelled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_merged_sketches_estimate_quantiles_within_relative_error(scattered):
    values = np.r_[np.zeros(300), np.random.default_rng(1).lognormal(0, 3, 1700)]
    rows = [("all", n % 7, value) for n, value in enumerate([*values.tolist(), None])]
    df = scattered.createDataFrame(rows, "whole string, part int, value double")
    probabilities = {"low": 0.1, "median": 0.5, "high": 0.99}
    sketches_df = quantile_sketch.sketch(df, ["whole", "part"], "value")
    _, count, *estimates = quantile_sketch.estimate_quantiles(
        sketches_df, ["whole"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == len(values)
    assert estimates == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)
