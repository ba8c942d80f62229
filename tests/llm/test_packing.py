"""Test packing plans and the Spark chunking and sequence assembly built on them."""

from array import array
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightmart.llm.pack_plan import (
    PackingPlan,
    fit_patterns,
    enumerate_full_patterns,
    solve_nonnegative_least_squares,
)
from flightmart.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from flightmart.llm.tokenizing import JsonTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, sort_rows, collect_sorted

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_valid_sequences(placements, capacity):
    """Assert that ``(sequence_id, offset, length)`` tuples have no gaps or overflow; count sequences."""
    sequence_lengths = {}
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert all(size <= capacity for size in sequence_lengths.values())
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity):
    lengths = np.sort(np.array(lengths, np.int64))
    plan = PackingPlan.of(np.bincount(lengths, minlength=capacity + 1))
    return count_valid_sequences(
        zip(*plan.place(np.arange(len(lengths))), lengths), capacity
    )


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_packs_all_chunks_for_any_histogram(lengths):
    assert count_planned_sequences(lengths, 24) <= 2 * sum(lengths) / 24 + 1


def test_enumerates_all_full_patterns():
    lengths = [1, 2, 3, 4, 6, 7, 9, 12]
    expected = [
        sizes[::-1]
        for sizes in combinations_with_replacement([0, *lengths], 3)
        if sum(sizes) == 12 and sizes[1]
    ]
    assert sort_rows(enumerate_full_patterns(np.bincount(lengths))) == sorted(expected)


def test_least_squares_recovers_pattern_counts():
    patterns = np.array([[7, 3, 0], [5, 3, 2], [5, 5, 0]])
    histogram = np.bincount([7, 3] * 40 + [5, 3, 2] * 25 + [5, 5] * 10, minlength=11)
    assert solve_nonnegative_least_squares(
        patterns, histogram, np.ones(3), 400
    ) == pytest.approx([40, 25, 10])


def test_patterns_find_optimal_packing_missed_by_best_fit():
    lengths = [51, 26, 23] * 600 + [40, 31, 29] * 300
    assert not fit_patterns(np.bincount(lengths, minlength=101))[1].any()
    assert count_planned_sequences(lengths, 100) == 900


def test_large_corpus_sequence_count_is_near_lower_bound():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1.1, 100_000).astype(int) % 2048 + 1
    )
    assert count_planned_sequences(lengths, 2048) <= 1.001 * lengths.sum() / 2048


def test_packed_sequences_preserve_document_tokens(scattered):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    capacity = 64
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 5000),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            array("I", ids[start : start + capacity]).tobytes(),
        )
        for doc_id, text in rows
        for ids in [
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ]
        for start in range(0, len(ids), capacity)
    ]
    docs = with_clashing_columns(documents(scattered, rows), "ids", "piece", "length")
    packed_df = pack_chunks(
        chunk_documents(docs, JsonTokenizer(path), 0, capacity), capacity
    )
    chunks = packed_df.collect()
    actual = [(row.doc_id, row.piece, row.start, row.ids) for row in chunks]
    assert sort_rows(actual) == sort_rows(expected)
    count_valid_sequences(
        ((row.sequence_id, row.offset, row.length) for row in chunks), capacity
    )
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(
    spark, scattered
):
    rows = [(doc_id, 0, 5 if doc_id % 3 else doc_id % 16 + 1) for doc_id in range(200)]
    input_df = with_clashing_columns(
        make_df(scattered, PIECES_SCHEMA, rows[::-1]), "row", "rank", "offset"
    )
    packed_df = pack_chunks(input_df.repartition(5), 16).filter(
        "row = 'row' AND rank = 'rank'"
    )
    expected_df = pack_chunks(make_df(spark, PIECES_SCHEMA, rows), 16)
    assert collect_sorted(packed_df, *expected_df.columns) == collect_sorted(
        expected_df
    )


def test_pack_chunks_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_chunks(make_df(spark, PIECES_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            make_df(spark, PIECES_SCHEMA, [(1, 0, 17), (2, 0, None), (3, 0, 16)]), 16
        )
