"""Vectorised word tokenization of UTF-8 texts, and 64-bit hashing of words and n-grams."""

from collections.abc import Sequence

import numpy as np
import xxhash

from skyledger.llm.arrays import offsets_from_sizes, segment_ids_from_sizes

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[offsets[t]]`` and has
    ``counts[t]`` words, starting at word index ``bounds[t]``. The separators must include a space.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        in_word = np.frombuffer(
            data.translate(build_byte_flag_table(separators, False)), bool
        )
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.offsets = 1 + offsets_from_sizes([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids_from_sizes(self.counts)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = mix64(lengths.astype(np.uint64) * _GOLDEN_GAMMA)
        hashes = mix64(hashes ^ pack_bytes(self.data, self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = pack_bytes(
                self.data, self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def build_byte_flag_table(members: bytes, flag: bool = True) -> bytes:
    """Build a ``bytes.translate`` table mapping members to ``flag`` and others to ``not flag``."""
    return bytes((byte in members) == flag for byte in range(256))


def pack_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to 8 bytes from each start into a uint64. ``data`` must end in 8 padding bytes."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, ignoring text boundaries."""
    ngrams = hashes.copy()
    for shift in range(1, size):
        ngrams *= _GOLDEN_GAMMA
        ngrams[:-shift] += hashes[shift:]
    return mix64(ngrams)
