"""Tests for Elias-Fano encoding and token file round trips."""

from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightmart.llm.elias_fano import EliasFano
from flightmart.llm.token_files import TokenFile, read_token_files, write_token_files
from flightmart.llm.tokenizing import JsonTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def tokenizer():
    return JsonTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1, max_size=600)
)
def test_elias_fano_supports_random_access_after_serialization(values):
    values.sort()
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    lengths = np.random.default_rng(1).integers(1, 2000, 50_000)
    lengths[777] = 5_000_000
    offsets = np.cumsum(lengths)
    encoded = EliasFano.of(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(lengths.mean()) + 2.2
    assert np.array_equal(encoded.take(np.arange(len(offsets))), offsets)


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.of(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.of(np.array([1, 2])).take(np.array([2]))


def test_token_files_contain_all_documents_sorted_by_id(scattered, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n, n) for n in range(30)),
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "b"),
        (None, "x"),
        (-(2**63), "y"),
        (2**63 - 1, "z"),
    ]
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    doc_ids, texts = zip(*sort_rows(rows))
    token_ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]

    output_dir = tmp_path / "token files"
    df = with_clashing_columns(documents(scattered, rows[::-1]), "ids", "start")
    write_token_files(df, str(output_dir), tokenizer, end_id=2)
    offsets = accumulate(map(len, token_ids), initial=0)
    packed_ids = (array("I", ids).tobytes() for ids in token_ids)
    stored_df = read_token_files(scattered, str(output_dir))
    assert collect_sorted(stored_df) == list(
        zip(doc_ids, offsets, map(len, token_ids), packed_ids)
    )

    files = [
        TokenFile(pa.BufferReader(path.read_bytes()))
        for path in sorted(output_dir.glob("part*"))
    ]
    assert len(files) > 1
    assert [file[i].tolist() for file in files for i in range(len(file))] == token_ids
    with pytest.raises(FileExistsError):
        write_token_files(df, str(output_dir), tokenizer, end_id=2)


@pytest.mark.parametrize("doc_ids", [[], [None], [-(2**63), 2**63 - 1]])
def test_round_trip_preserves_edge_case_doc_ids_and_32_bit_tokens(
    spark, tokenizer, tmp_path, doc_ids
):
    df = documents(spark, [(doc_id, "") for doc_id in doc_ids])
    write_token_files(df, str(tmp_path), tokenizer, end_id=70_000)
    expected = [(doc_id, array("I", [70_000]).tobytes()) for doc_id in doc_ids]
    assert (
        collect_sorted(read_token_files(spark, str(tmp_path)), "doc_id", "ids")
        == expected
    )


def test_rejects_file_without_footer():
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(bytes(100)))
