"""Vectorized tokenization of text batches, without creating a Python object per text or token."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.arrays import (
    as_blobs,
    counts_to_offsets,
    chain,
    from_blobs,
    mix64,
    counts_to_group_ids,
    pieces,
    concat_ranges,
    sliding,
)

# Texts are processed in batches of about this size to bound task memory and stay CPU cache friendly.
TEXT_BATCH_BYTES = 1 << 19

_SPACE = ord(" ")
_LIMB_BYTES = 8
_LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LIMB_BYTES + 1)], np.uint64
)
# Byte translation tables that map every separator to a space.
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _NOT_ALPHANUMERIC,
    string.ascii_lowercase.encode() + b" " * len(_NOT_ALPHANUMERIC),
)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches with about ``target_bytes`` of ``text``. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for row_slice in pieces(sizes, target_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The tokens of text i have indices ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the UTF-8 bytes of all texts, with separators replaced by spaces. ``origins`` holds each
    text's start offset in it, and ``starts`` and ``ends`` each token's offsets. Null texts have no tokens.
    """

    data: np.ndarray
    original: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace, without normalization."""
        raw_bytes, text_offsets = _concat_texts(texts)
        return cls._between_spaces(
            _translate_bytes(raw_bytes, _WHITESPACE_TABLE), raw_bytes, text_offsets
        )

    @classmethod
    def ascii_folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lower-casing A-Z."""
        raw_bytes, text_offsets = _concat_texts(texts)
        return cls._between_spaces(
            _translate_bytes(raw_bytes, _NORMALIZATION_TABLE), raw_bytes, text_offsets
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize with Unicode lower-casing, also splitting on typographic quotes, dashes and spaces."""
        raw_bytes, text_offsets = _concat_texts(pc.utf8_lower(texts))
        data = _translate_bytes(raw_bytes, _NORMALIZATION_TABLE).copy()
        # Match the UTF-8 sequences for Latin-1 symbols and for general and CJK punctuation.
        symbols = np.flatnonzero(data == 0xC2)
        punctuation = np.flatnonzero((data | 1) == 0xE3)
        punctuation = punctuation[data[punctuation + 1] == 0x80]
        data[
            np.concatenate(
                [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
            )
        ] = _SPACE
        return cls._between_spaces(data, raw_bytes, text_offsets)

    @classmethod
    def _between_spaces(
        cls, data: np.ndarray, raw_bytes: np.ndarray, text_offsets: np.ndarray
    ) -> TokenizedTexts:
        in_token = data != _SPACE
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data,
            raw_bytes,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def texts_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.bounds, token_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, covering its full length."""
        limbs = np.ndarray(
            len(self.data) - _LIMB_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            limbs[self.starts] & _LIMB_MASKS[np.minimum(lengths, _LIMB_BYTES)]
        )
        long_tokens = np.flatnonzero(lengths > _LIMB_BYTES)
        n_tail_limbs = (lengths[long_tokens] - 1) // _LIMB_BYTES
        token_idx = np.repeat(long_tokens, n_tail_limbs)
        limb_offsets = concat_ranges(1, n_tail_limbs) * _LIMB_BYTES
        masks = _LIMB_MASKS[np.minimum(lengths[token_idx] - limb_offsets, _LIMB_BYTES)]
        tail_hashes = chain(
            mix64(limbs[self.starts[token_idx] + limb_offsets] & masks),
            limb_offsets.view(np.uint64),
        )
        hashes[long_tokens] += np.add.reduceat(
            tail_hashes, counts_to_offsets(n_tail_limbs)[:-1]
        )
        return hashes + lengths.view(np.uint64)

    def shingles(self, size: int) -> Iterator[np.ndarray]:
        """Yield each text's hashed shingles of ``size`` tokens. A shorter text forms a single shingle."""
        hashes = self.hashes()
        bounds = self.bounds.tolist()
        shingles = sliding(hashes, size)
        for start, stop in zip(bounds, bounds[1:]):
            is_short = stop - start < size
            yield (
                sliding(hashes[start:stop], stop - start)
                if is_short
                else shingles[start : stop - size + 1]
            )

    def strings(self) -> pa.StringArray:
        return as_blobs(
            self.data[self.data != _SPACE], counts_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all tokens, each followed by one space, and the token offsets into them."""
        keep_mask = self.data != _SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask], counts_to_offsets(self.ends - self.starts + 1)

    def code_points(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end (exclusive) code point offsets of the given tokens within their texts."""
        continuations = np.flatnonzero((self.original & 0xC0) == 0x80)
        text_start, start, end = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (
                self.origins[self.texts_of(token_indices)],
                self.starts[token_indices],
                self.ends[token_indices],
            )
        )
        return start - text_start, end - text_start


def compute_document_frequencies(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and their document frequencies, given ``counts`` consecutive hashes per text."""
    _, first_indices = np.unique(
        chain(hashes, counts_to_group_ids(counts).view(np.uint64)), return_index=True
    )
    return np.unique(hashes[first_indices], return_counts=True)


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_blobs(texts.fill_null(""), np.uint8)
    return np.insert(data, offsets[:-1], _SPACE), offsets + np.arange(
        1, len(offsets) + 1
    )


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table) + b" " * _LIMB_BYTES, np.uint8)
