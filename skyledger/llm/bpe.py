"""Byte-level BPE with tiktoken: encode texts as token ids and decode token ids to raw bytes."""

import base64
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    segment_ids_from_sizes,
)
from skyledger.llm.columns import map_texts, with_struct_fields

# The pre-tokenisation pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 2**14
MAX_RANK_FILE_BYTES = 2**25

# SPLIT_PATTERN never matches or looks ahead across these positions: before whitespace that follows
# non-whitespace, and before punctuation that follows a letter or digit. Letters are limited to the
# Latin, kana, Han and Hangul ranges that are stable across Unicode versions.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=[ \t\r\n])" r"|(?<=[0-9A-Za-zぁ-ゖ一-龥가-힣])(?=[!-/:-@、。，])"
)
# tiktoken's regex engine overflows its stack on matches far longer than this.
_MAX_MATCHED_CHUNK_CHARS = 2**17


def default_rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(
    documents: DataFrame,
    rank_file: str | Path | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of each full text. Does not shuffle.

    The rank file is read on the driver and serialised with the tasks. Texts are encoded in chunks
    of about ``chunk_chars`` characters, split only where tokenisation is unaffected. Special tokens
    are treated as ordinary text. Null and empty texts produce no tokens, and invalid UTF-8 is
    encoded as U+FFFD. Rows are encoded independently, so null and duplicate ids have no effect.
    """
    encode = partial(_Vocabulary(rank_file).encode, chunk_chars=chunk_chars)
    return documents.withColumn("token_ids", map_texts("text", encode, "array<int>"))


def decode_tokens(
    encoded_df: DataFrame, rank_file: str | Path | None = None
) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from ``token_ids``. Does not shuffle.

    The result is binary because a slice of tokens may end inside a multi-byte character. It is null
    if the array is null or contains a null or out-of-vocabulary id.
    """
    vocabulary = _Vocabulary(rank_file)

    def decode(token_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(token_ids)

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def round_trip(documents: DataFrame, rank_file: str | Path | None = None) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens`, sharing one vocabulary per task."""
    vocabulary = _Vocabulary(rank_file)

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        ids = vocabulary.encode(texts, CHUNK_CHARS)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    result = map_texts(
        "text", encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(documents, result)


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + max(chunk_chars, 1))
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


class _Vocabulary:
    """BPE ranks from a file. Encoders cannot be serialised, so each task builds them lazily."""

    def __init__(self, rank_file: str | Path | None):
        path = Path(rank_file or default_rank_file())
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to be sent to every task")
        fields = path.read_bytes().split()
        self.ranks = dict(
            zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]))
        )
        self.ids = np.fromiter(self.ranks.values(), np.int32)
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def encode(self, texts: list[bytes], chunk_chars: int) -> pa.Array:
        encoded_chunks = [np.zeros(0, np.int32)]
        sizes = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            for chunk in split_at_safe_boundaries(
                text.decode(errors="replace"), chunk_chars
            ):
                encoded_chunks.append(np.array(self._ids(chunk), np.int32))
                sizes[i] += len(encoded_chunks[-1])
        return to_list_array(np.concatenate(encoded_chunks), sizes)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        sizes = token_ids.value_lengths().fill_null(0).to_numpy()
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_mask = token_ids.is_valid().to_numpy(zero_copy_only=False)
        valid_mask[segment_ids_from_sizes(sizes)[~np.isin(flat_ids, self.ids)]] = False
        offsets = offsets_from_sizes(sizes)
        decode_bytes = self.encoding(SPLIT_PATTERN).decode_bytes
        decoded = [
            decode_bytes(flat_ids[start:end].tolist()) if is_valid else None
            for start, end, is_valid in zip(offsets, offsets[1:], valid_mask)
        ]
        return pa.array(decoded, pa.binary())

    def _ids(self, chunk: str) -> list[int]:
        if len(chunk) <= _MAX_MATCHED_CHUNK_CHARS:
            return self.encoding(SPLIT_PATTERN).encode_ordinary(chunk)
        encode = self.encoding(r"(?s).+").encode_ordinary
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, chunk)
            for token in encode(piece)
        ]
