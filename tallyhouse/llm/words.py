"""Vectorized tokenization of Arrow text batches, without creating a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets, from_binary_array

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, with ASCII letters lowercased."""

    ids: np.ndarray  # vocabulary index of each word
    vocabulary: pa.BinaryArray
    bounds: np.ndarray  # text boundaries, as word offsets
    data: np.ndarray  # concatenated text bytes, as returned by ``texts_to_bytes``
    text_bounds: np.ndarray  # text boundaries, as offsets into ``data``
    starts: np.ndarray  # start offset of each word in ``data``
    ends: np.ndarray

    def characters(self, text_idx: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets within the given texts."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_bounds[text_idx]
        skipped = np.searchsorted(continuation_offsets, offsets) - np.searchsorted(
            continuation_offsets, text_starts
        )
        return offsets - text_starts - skipped


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        bounds = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )
        split_points = np.linspace(
            0, bounds[-1], max(round(bounds[-1] / target_bytes), 1) + 1
        )
        for start, end in pairwise(np.unique(np.searchsorted(bounds, split_points))):
            yield batch.slice(start, end - start)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return UTF-8 bytes and offsets, appending a line feed to each text. Nulls count as empty."""
    filled = texts.cast(pa.binary()).fill_null(b"")
    return from_binary_array(pc.binary_join_element_wise(filled, b"", b"\n"), np.uint8)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return translate(data, bytes(byte in members for byte in range(256))).view(bool)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Tokenize whole texts on runs of ``separators``, which must include the line feed."""
    data, text_bounds = texts_to_bytes(texts)
    word_bounds = np.flatnonzero(
        np.diff(byte_membership_mask(data, separators), prepend=True)
    )
    starts, ends = word_bounds[::2], word_bounds[1::2]
    word_bytes = data.tobytes().translate(bytes(range(256)).lower(), separators)
    words = to_binary_array(
        np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(ends - starts)
    )
    encoded = words.dictionary_encode()
    ids = encoded.indices.to_numpy()
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        ids, encoded.dictionary, bounds, data, text_bounds, starts, ends
    )


def hash_words(vocabulary: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    hashes = map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(vocabulary))
