"""Compute 64-bit hashes of the words and word shingles in Arrow text columns."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewrank.llm.arrays import Ragged, mix64, ragged_ranges, run_bounds

# Process text in slices of about this size to keep temporary arrays small.
SLICE_BYTES = 1 << 19
ODD_MULTIPLIER = 0x9E3779B97F4A7C15
WHITE_SPACE = b" \t\n\v\f\r"
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a slice's concatenated texts. Spans ``offsets[i]`` to ``offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, limiting each slice's ``text`` to ``SLICE_BYTES`` plus its longest value."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(np.cumsum(sizes) // SLICE_BYTES).tolist()
        ):
            yield batch.slice(start, end - start)


def is_any_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``members``."""
    lookup_table = bytearray(256)
    for member in members:
        lookup_table[member] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def find_words(texts: Ragged, separators: bytes = WHITE_SPACE) -> Spans:
    """Return the span of each word, defined as a maximal run of non-separator bytes."""
    in_word = ~is_any_of(texts.values, separators)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return Spans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Hash the full contents of each span in 8-byte blocks."""
    blocks = sliding_uint64(data)
    lengths = spans.ends - spans.starts
    hashes = mix64(blocks[spans.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_indices = ragged_ranges(1, (lengths[long_spans] - 1) // 8)
    span = long_spans[tail_indices.owners()]
    offset = 8 * tail_indices.values
    tail_hashes = mix64(
        blocks[spans.starts[span] + offset]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_hashes + offset.view(np.uint64)), tail_indices.offsets[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Ragged:
    """Hash every word after ASCII lowercasing."""
    data = Ragged.from_bytes(pc.ascii_lower(texts))
    words = find_words(data, separators)
    return Ragged(hash_spans(data.values, words), words.offsets)


def shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    A text with fewer than ``size`` words has one shingle, and a text with no words has none.
    """
    words = word_hashes(texts)
    lengths = words.lengths()
    # Zero-pad each text so that a short text still produces one full shingle.
    starts = words.offsets[:-1] + size * np.arange(len(lengths))
    padded = np.zeros(len(words.values) + size * (len(lengths) + 1), np.uint64)
    padded[ragged_ranges(starts, lengths).values] = words.values
    window_hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        window_hashes *= ODD_MULTIPLIER
        window_hashes += padded[offset : offset + len(window_hashes)]

    indices = ragged_ranges(
        starts, np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    )
    shingles = Ragged(mix64(window_hashes[indices.values]), indices.offsets)
    for row in shingles.rows():
        row.sort()
    is_first = np.zeros(len(shingles.values) + 1, bool)
    is_first[run_bounds(shingles.values)] = is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])
