"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence equals the output of rank-based merging if and only if every adjacent pair is
compatible, meaning that re-encoding the pair's bytes yields the same two tokens. The encoder
greedily picks the longest token compatible with the previous one and backtracks if there is none.
Each prefix has exactly one valid encoding, so a failed position is never retried.

Bytes are stored as Latin-1 strings (one character per byte) for the Aho-Corasick automaton.
"""

import base64
from collections.abc import Iterable, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import unpack_items, concat_by_offsets
from flightmart.llm.tokenizing import ID_TYPE, CachingEncoder, with_token_ids
from flightmart.llm.workers import prepare_workers

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add or replace the ``ids`` column, encoding each match of ``pattern`` independently.

    Each row is encoded separately and in full. A null or empty ``text`` produces no ids.
    """
    return with_token_ids(documents, BytePairEncoder(ranks, pattern))


def decode(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing the ``decoded`` column.

    Null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    prepare_workers(documents.sparkSession)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        _tokens_by_id(ranks)
    )

    @F.arrow_udf("binary")
    def decode_udf(packed_ids: pa.Array) -> pa.Array:
        return _decode_ids(packed_ids, broadcast_vocab.value)

    return documents.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add or replace ``ids`` and ``decoded``, like :func:`encode` followed by :func:`decode`.

    Uses one Python worker per task, whereas chaining the two functions requires two.
    """
    prepare_workers(documents.sparkSession)
    tokenizer = BytePairEncoder(ranks, pattern), _tokens_by_id(ranks)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("ids binary, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        encoder, tokens = broadcast_tokenizer.value
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_ids(ids, tokens)], ["ids", "decoded"]
        )

    result = round_trip_udf("text")
    return documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())


def _decode_ids(packed_ids: pa.Array, tokens_by_id: pa.Array) -> pa.Array:
    ids, offsets = unpack_items(packed_ids, ID_TYPE)
    tokens = tokens_by_id.take(ids)
    if tokens.null_count:
        raise IndexError("An id is missing from the vocabulary.")
    return concat_by_offsets(tokens, offsets)


class BytePairEncoder(CachingEncoder):
    """Byte-level BPE encoder. The rank table must include all 256 single-byte tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        super().__init__()
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)

    def encode_texts(self, texts: list[str]) -> Iterable[list[int]]:
        """Encode each text independently and yield its token ids."""
        ranks = self._ranks
        pretokenize = self._pattern.findall
        tokenize = self._search.tokens_of
        for text in texts:
            yield [
                ranks[token]
                for piece in pretokenize(text)
                for token in tokenize(piece.encode().decode("latin-1"))
            ]

    @cached_property
    def _search(self) -> "_Backtracking":
        return _Backtracking(self._ranks)


class _Backtracking:
    """Aho-Corasick automaton and token-pair compatibility cache, built locally on each worker."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self._ranks = ranks
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for token in ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self._shorter[token] = next(filter(ranks.__contains__, prefixes), None)
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._merge_back)

    def tokens_of(self, piece: str) -> list[str]:
        """Split one pre-tokenized piece into BPE tokens."""
        if piece in self._ranks:
            return [piece]
        longest_prefix = self._shorter
        is_compatible = self._compatible
        # Matches are ordered by end offset, so the longest match at each start is stored last.
        longest_match = {
            end - offset: token for end, (offset, token) in self._automaton.iter(piece)
        }
        tokens, failed_positions, position, token = [""], set(), 0, longest_match.get(0)
        while position < len(piece):
            if token is None:
                failed_positions.add(position)
                position -= len(tokens[-1])
                token = longest_prefix[tokens.pop()]
            elif position + len(token) in failed_positions or not is_compatible(
                tokens[-1], token
            ):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position += len(token)
                token = longest_match.get(position)
        return tokens[1:]

    def _merge_back(self, left: str, right: str) -> bool:
        """Return whether re-encoding a token pair yields the same pair. ``left`` may be empty."""
        parts = list(left + right)
        get_rank = self._ranks.get
        while len(parts) > 1:
            ranks = [get_rank(first + second, inf) for first, second in pairwise(parts)]
            if (min_rank := min(ranks)) == inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])
