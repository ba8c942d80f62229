"""Tokenize a text column, using a cache to avoid re-encoding repeated words."""

import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm.arrays import split_bytes, flatten_bytes, concat_by_offsets
from flightmart.llm.workers import prepare_workers

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
REMEMBERED_WORDS = 650_000
MAX_CACHED_WORD_LENGTH = 48

# Leading bytes of UTF-8 characters that may be whitespace.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_ASCII_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_MARKER = b" ^"
_JOINABLE_PATTERN = re.compile(rb" [^\x00-\x20\xc2\xe1-\xe3^][^^]*")
_PROBE_TEXT = "It's a test, isn't it.\n\n  Of   the 12 345 e.g.,a.b ÉTÉ \u0301x \t(New York).\n end. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(folder, name))


class CachingEncoder(ABC):
    """Base tokenizer with a bounded cache of token IDs per word.

    Texts are split only at boundaries that common BPE pre-tokenizers also use: before a word's
    leading space, and between a letter and a period or comma. If this splitting changes the
    encoding of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def encode_texts(self, texts: list[str]) -> Iterable[list[int]]:
        """Encode each text independently."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text. Null texts produce no tokens."""
        if self.splits_at_words:
            return self._encode_by_word(texts)
        return pa.array(self._packed(texts.fill_null("").to_pylist()), pa.binary())

    @cached_property
    def splits_at_words(self) -> bool:
        """Whether per-word encoding matches whole-text encoding on the probe text."""
        return self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ).to_pylist() == self._packed([_PROBE_TEXT])

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids = pa.array(
            self._look_up(words.dictionary.to_numpy(False).tolist()), pa.binary()
        )
        return concat_by_offsets(
            ids.take(words.indices), np.searchsorted(word_offsets, text_offsets)
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer entries.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        packed_ids = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        new_entries = self._encode_words([words[i] for i in miss_indices])
        for i in miss_indices:
            packed_ids[i] = new_entries[words[i]]
        self._known.update(
            item
            for item in new_entries.items()
            if len(item[0]) <= MAX_CACHED_WORD_LENGTH
        )
        return packed_ids

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        return dict(zip(words, self._packed([word.decode() for word in words])))

    def _packed(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.encode_texts(texts)]


class JsonTokenizer(CachingEncoder):
    """Encoder backed by a Hugging Face ``tokenizers`` JSON file.

    No special tokens are added, and special-token strings in the input are encoded as plain text.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._definition = Path(path).read_text(encoding="utf-8")

    @property
    def vocabulary_size(self) -> int:
        """The number of tokens in the vocabulary."""
        return Tokenizer.from_str(self._definition).get_vocab_size()

    def encode_texts(self, texts: list[str]) -> Iterable[list[int]]:
        """Encode each text independently, in small batches as ``Encoding`` objects are large."""
        for batch in _iter_chunks(texts, 32):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode words as long marker-delimited strings, which halves the tokenization cost."""
        joinable = list(filter(_JOINABLE_PATTERN.fullmatch, words))
        joined_texts = [
            _MARKER.join([*chunk, b""]).decode()
            for chunk in _iter_chunks(joinable, 256)
        ]
        marker, *encoded = self._packed([_MARKER.decode(), *joined_texts])
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        word_ends = np.flatnonzero(ids == int.from_bytes(marker[:ID_BYTES], "little"))
        if len(marker) != ID_BYTES or len(word_ends) != len(joinable):
            return super()._encode_words(words)
        packed_ids = split_bytes(
            np.delete(ids, word_ends), np.r_[0, word_ends - np.arange(len(word_ends))]
        )
        ids_by_word = dict(zip(joinable, packed_ids.to_numpy(False)))
        return ids_by_word | super()._encode_words(
            [word for word in words if word not in ids_by_word]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def with_token_ids(
    documents: DataFrame, encoder: CachingEncoder, end_id: int | None = None
) -> DataFrame:
    """Add or replace ``ids`` with the untruncated token IDs of ``text``, plus ``end_id`` if given.

    Null text is treated as empty. Only the vocabulary is broadcast.
    """
    prepare_workers(documents.sparkSession)
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_encoder.value.encode(texts)

    suffix = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
    return documents.withColumn("ids", F.concat(encode("text"), F.lit(suffix)))


def token_count(ids: Column | str) -> Column:
    """Return the number of tokens in a column of packed token IDs."""
    return (F.octet_length(ids) / ID_BYTES).cast("long")


def _iter_chunks(items: list, size: int) -> Iterator[list]:
    return (items[start : start + size] for start in range(0, len(items), size))


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAYBE_SPACE[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = _ASCII_LETTER[data[before_punctuation]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
