"""Tests for repeated passage removal against a brute-force n-gram count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm.substrings import (
    compute_block_size,
    estimate_repeats,
    remove_repeated_passages,
)
from flightmart.llm.word_windows import WordWindows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import final_plan, sort_rows


def word_ngrams(text, width):
    words = split_words(text)
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def reference_substring_removal(rows, width):
    ngram_counts = Counter(
        ngram for _, text in rows for ngram in word_ngrams(text, width)
    )
    for doc_id, text in rows:
        repeat_starts = [
            i
            for i, ngram in enumerate(word_ngrams(text, width))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {start + n for start in repeat_starts for n in range(width)}
        remaining_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]
        yield doc_id, len(split_words(text)), len(removed_indices), sorted(
            removed_indices
        ), remaining_words


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(35, 1 << 20), (35, 3000), (2, 20_000)]
)
def test_removal_matches_brute_force_reference(scattered, width, block_bytes):
    shared_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(100 + n, n)} {shared_passage} {generate_text(200 + n, n % 3)}"
            for n in range(40)
        ),
        *(
            f"{generate_text(300 + n, 9)} {short_passage} {generate_text(400 + n, 9)}"
            for n in range(3)
        ),
        shared_passage.replace(" ", " \t\r\n"),
        shared_passage.upper(),
        f"{generate_text(3, 60)} between {generate_text(3, 60)}",
        "la " * 35,
        "le " * 36,
        f"{generate_text(4, 20_000)} {generate_text(3, 50)}",
    ]
    rows = [
        *enumerate(texts),
        *[(3, generate_text(5, 40))] * 2,
        (None, generate_text(6, 40)),
        (None, shared_passage),
    ]
    results = remove_repeated_passages(
        documents(scattered, rows), width, block_bytes
    ).collect()
    assert sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [start + n for start, length in row.removed_spans for n in range(length)],
            split_words(row.text),
        )
        for row in results
    ) == sort_rows(reference_substring_removal(rows, width))
    assert {(row.doc_id, row.text) for row in results if not row.n_removed} <= set(rows)


def test_preserves_whitespace_and_other_columns_with_single_file_scan(spark, tmp_path):
    rows = [(1, "Title\n\nsame old words\nend  here"), (2, "same old words")]
    df = with_clashing_columns(documents(spark, rows), "block", "n_words", "a.b")
    df.write.parquet(str(tmp_path / "documents"))
    result_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "documents")), 3
    )
    assert final_plan(result_df).count("FileScan") == 1
    assert sort_rows(
        (row.text, row.block, row["a.b"], row.n_words) for row in result_df.collect()
    ) == [
        ("", "block", "a.b", 3),
        ("Title\n\n\nend  here", "block", "a.b", 6),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_is_unchanged(spark, rows):
    result_df = remove_repeated_passages(documents(spark, rows))
    assert sort_rows(result_df.select("doc_id", "text").collect()) == rows


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abé \n", max_size=30), max_size=6), st.integers(1, 5)
)
def test_digests_match_if_and_only_if_windows_are_equal(texts, width):
    expected = [ngram for text in texts for ngram in word_ngrams(text, width)]
    word_windows = WordWindows(pa.array(texts, pa.string()), width)
    windows, hashes = word_windows.hashed()
    digests = word_windows.digests(windows).tolist()
    distinct_triples = set(zip(expected, hashes, digests, strict=True))
    assert len(distinct_triples) == len(set(expected)) == len(set(digests))


def test_sketch_has_no_false_negatives_and_few_false_positives():
    keys = (
        np.random.default_rng(1).choice(2**32, 60_000, replace=False).astype(np.uint32)
    )
    blocks = [keys[:31_000], keys[30_000:]]
    counts = [np.ones(len(block), np.uint8) for block in blocks]
    counts[0][:500] = 2
    sketches = {
        "slice": [0, 0],
        "block": [0, 1],
        "keys": [block.tobytes() for block in blocks],
        "counts": [count.tobytes() for count in counts],
    }
    bitmap = estimate_repeats(pa.table(sketches))["repeated"][0].as_py()
    is_candidate = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    assert is_candidate[:500].all()
    assert is_candidate[30_000:31_000].all()
    assert is_candidate[500:30_000].mean() < 0.02


def test_block_size_scales_with_square_root_of_size_for_large_corpora():
    assert compute_block_size(0) == compute_block_size(30 * 10**9) == 6 << 20
    assert [compute_block_size(size) for size in (10**12, 10**14)] == [10**7, 10**8]
