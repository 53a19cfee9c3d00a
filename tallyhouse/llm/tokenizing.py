"""Batch text encoding with ``tokenizers``, using a cache to avoid re-encoding repeated words."""

import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets, from_binary_array
from tallyhouse.llm.words import translate

CACHE_BYTES = 96 << 20
CACHE_BYTES_PER_ENTRY = 130
# Encoding words individually takes about twice as long as encoding them as one concatenated text.
PIECES_PER_RUN = 512

# Byte classes. Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
OTHER, TWO_BYTE_START, ALPHANUMERIC, PUNCTUATION, SPACE = range(5)
BYTE_CLASSES = {
    **dict.fromkeys(range(0xC3, 0xE0), TWO_BYTE_START),
    **dict.fromkeys((string.ascii_letters + string.digits).encode(), ALPHANUMERIC),
    **dict.fromkeys(string.punctuation.encode(), PUNCTUATION),
    **dict.fromkeys(b" \t\r\n", SPACE),
}
BYTE_CLASS_TABLE = bytes(BYTE_CLASSES.get(byte, OTHER) for byte in range(256))


class Encoder:
    """Caching encoder that matches whole-text tokenization, without adding special tokens.

    A byte-level token never spans from a visible character into whitespace, or from a letter or
    digit into punctuation. Texts are split at these boundaries and only uncached pieces are
    encoded. A text is not split if it contains an added token or the tokenizer is of another kind.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._may_cut = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._dtype = dtype
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null text is treated as empty."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        data, text_offsets = from_binary_array(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[2:-1] = _find_token_boundaries(data)
            for token in self._added:
                for i in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[text_offsets[i] : text_offsets[i + 1]] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary)
        ids, piece_offsets = from_binary_array(
            encoded.take(pieces.indices), self._dtype
        )
        return ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        encoded_pieces = list(map(self._cache.get, _to_bytes_list(pieces)))
        miss_indices = [i for i, ids in enumerate(encoded_pieces) if ids is None]
        uncached = pieces.take(pa.array(miss_indices, pa.int64()))
        ids, offsets = (
            self._encode_in_runs(uncached)
            if self._may_cut
            else self._encode_each(uncached)
        )
        for i, piece, encoded in zip(
            miss_indices,
            _to_bytes_list(uncached),
            _to_bytes_list(to_binary_array(ids, offsets)),
        ):
            encoded_pieces[i] = self._cache[piece] = encoded
        self._cached_bytes += (
            CACHE_BYTES_PER_ENTRY * len(miss_indices) + uncached.nbytes + ids.nbytes
        )
        return pa.array(encoded_pieces, pa.large_binary())

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded_texts = [
            text.decode(errors="replace") for text in _to_bytes_list(texts)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            decoded_texts, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._dtype
        )
        return ids, lengths_to_offsets(list(map(len, encodings)))

    def _encode_in_runs(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate pieces at safe token boundaries, encode them, and split by byte offset."""
        data, byte_offsets = from_binary_array(pieces, np.uint8)
        can_concat = np.zeros(len(data) + 1, bool)
        can_concat[2:-1] = _find_token_boundaries(data)
        can_concat[byte_offsets[::PIECES_PER_RUN]] = False
        for token in self._added:
            for match in re.finditer(re.escape(token.encode()), data.tobytes()):
                can_concat[match.start() : match.end() + 1] = False

        ids, _ = self._encode_each(
            to_binary_array(data, byte_offsets[~can_concat[byte_offsets]])
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        piece_offsets = np.searchsorted(token_offsets, byte_offsets)
        if token_offsets[-1] == byte_offsets[-1] and np.array_equal(
            token_offsets[piece_offsets], byte_offsets
        ):
            return ids, piece_offsets
        # Fall back when tokens do not align with the input bytes, e.g. after replacing invalid UTF-8.
        return self._encode_each(pieces)


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking where a byte-level token is guaranteed to start."""
    byte_classes = translate(data, BYTE_CLASS_TABLE)
    prev2 = byte_classes[:-2]
    prev = byte_classes[1:-1]
    current = byte_classes[2:]
    after_word = prev == ALPHANUMERIC
    after_visible = after_word | (prev == PUNCTUATION) | (prev2 == TWO_BYTE_START)
    return after_visible & (current == SPACE) | after_word & (current == PUNCTUATION)
