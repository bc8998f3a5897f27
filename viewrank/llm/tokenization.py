"""Tokenize documents with a tokenizer loaded from a ``tokenizers`` file.

The library spends most of its time on repeated words. Most tokenizers never merge across word boundaries, so
texts are split into segments at those boundaries, and only segments missing from the worker's cache are encoded.
If splitting changes the token ids of any probe text, it is disabled and every text is encoded whole.
Likewise, plain words go directly to the tokenizer's model if a probe confirms that the token ids are the same.
"""

import os
import re
import string
from dataclasses import dataclass
from itertools import chain, product
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from viewrank.llm.arrays import Ragged, ragged_ranges
from viewrank.llm.jobs import WorkerCachedBroadcast
from viewrank.llm.words import Spans, hash_spans, is_any_of

# Each worker caches segments by 64-bit hash, using 32 MB for slots and 64 MB for token ids.
CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 24
SLOT_DTYPE = np.dtype([("hash", np.uint64), ("start", np.int32), ("length", np.int32)])
# Control characters, the space, and the UTF-8 lead bytes of all other whitespace.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# Letters allowed in plain words: Latin and Cyrillic, except the dotted capital I, which lowercases to two characters.
LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]"
PROBE_WORDS = [
    "of",
    "the",
    "The",
    "it's",
    "12",
    "end.",
    "so,",
    "U.S.",
    "),",
    "été",
    "\u0301x",
    "語",
]
PROBE_SEPARATORS = [
    " ",
    "  ",
    "   ",
    "\n",
    "\n\n",
    " \n",
    "\n ",
    "\t ",
    "\r\n",
    "\u00a0 ",
]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer settings, including the end-of-text token id appended to every document.

    :param file: the JSON file on the submitting machine. Relative paths are resolved against ``$TOKENIZER_DIR``.
    :param special_as_text: encode special token strings in the input as ordinary text instead of as special tokens.
    """

    file: str
    end_id: int
    special_as_text: bool = False


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> WorkerCachedBroadcast:
    """Broadcast the tokenizer and build one :class:`Encoder` per worker. Executors do not need the tokenizer file."""
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), vocabulary.file
    ).read_text(encoding="utf-8")
    return WorkerCachedBroadcast(
        spark,
        tokenizer_json,
        lambda text: Encoder(Tokenizer.from_str(text), vocabulary),
    )


class Encoder:
    """Encodes texts without truncating, padding or adding the tokenizer's own special tokens."""

    def __init__(self, tokenizer: Tokenizer, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = vocabulary.special_as_text
        self._tokenizer = tokenizer
        self._end_id = vocabulary.end_id
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._no_word_start = WHITESPACE_LEAD_BYTES + b"".join(
            token.content.encode()[:1] for token in added_tokens
        )
        self._marks = bytes(
            mark
            for mark in b".,"
            if not any(chr(mark) in token.content for token in added_tokens)
        )
        self._forget()

        has_added_words = any(token.content[0].isalpha() for token in added_tokens)
        upper, lower = (
            [f" {letter}x" for letter in case]
            for case in (string.ascii_uppercase, string.ascii_lowercase)
        )
        self._ignores_capitals = not has_added_words and _all_arrays_equal(
            self._whole(upper), self._whole(lower)
        )
        fast_path = _FastWordEncoder(tokenizer)
        is_safe = not has_added_words and _all_arrays_equal(
            fast_path.encode(fast_path.probe), self._whole(fast_path.probe)
        )
        self._plain_words = fast_path.encode if is_safe else self._whole
        probe = [
            "".join(parts)
            for parts in product(PROBE_WORDS, PROBE_SEPARATORS, PROBE_WORDS)
        ]
        spans_whitespace = any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
        self._may_cut = not spans_whitespace and _all_arrays_equal(
            self._by_piece(pa.array(probe)), self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids followed by the end-of-text id, as little-endian uint32."""
        ids = (
            self._by_piece(texts)
            if self._may_cut
            else self._whole(texts.fill_null("").to_pylist())
        )
        return ids.ended_by(self._end_id)

    def _whole(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(map(attrgetter("ids"), encodings)), "<u4")
        return Ragged.from_lengths(ids, np.fromiter(map(len, encodings), np.int64))

    def _by_piece(self, texts: pa.Array) -> Ragged:
        if self._used > CACHE_IDS:
            self._forget()
        data = Ragged.from_bytes(texts)
        segments = self._cut(data)
        hashes = hash_spans(
            (
                _lowercase_word_initials(data.values)
                if self._ignores_capitals
                else data.values
            ),
            segments,
        )
        slots = self._slots.take(hashes.view(np.int64) & (CACHE_SLOTS - 1))
        misses = np.flatnonzero(slots["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        starts = segments.starts[misses[first_indices]]
        ends = segments.ends[misses[first_indices]]
        indices = ragged_ranges(starts, ends - starts)
        new_segments = (
            Ragged(data.values[indices.values], indices.offsets)
            .to_binary()
            .cast(pa.string())
        )
        slots[misses] = self._learn(new_hashes, new_segments)[inverse]
        indices = ragged_ranges(slots["start"], slots["length"])
        return Ragged(self._ids[indices.values], indices.offsets[segments.offsets])

    def _cut(self, texts: Ragged) -> Spans:
        """Split at the start of each text, at a space or newline before a word, and at a period or comma after one."""
        data = texts.values
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = is_any_of(data[:-1], b" \n") & ~is_any_of(
            data[1:], self._no_word_start
        )
        is_start[1:-1] |= is_any_of(
            data[:-1], string.ascii_letters.encode()
        ) & is_any_of(data[1:], self._marks)
        is_start[texts.offsets] = True
        bounds = np.flatnonzero(is_start)
        return Spans(bounds[:-1], bounds[1:], np.searchsorted(bounds, texts.offsets))

    def _learn(self, hashes: np.ndarray, segments: pa.Array) -> np.ndarray:
        """Encode and cache new segments, and return their cache slots."""
        is_plain = pc.match_substring_regex(segments, f"^ {LETTER_PATTERN}+$").to_numpy(
            zero_copy_only=False
        )
        texts = segments.to_numpy(zero_copy_only=False)
        slots = np.empty(len(hashes), SLOT_DTYPE)
        for mask, encode in ((is_plain, self._plain_words), (~is_plain, self._whole)):
            slots[mask] = self._remember(hashes[mask], encode(texts[mask].tolist()))
        return slots

    def _remember(self, hashes: np.ndarray, ids: Ragged) -> np.ndarray:
        end = self._used + len(ids.values)
        if end > len(self._ids):
            self._ids = np.pad(self._ids, (0, end - len(self._ids)))
        self._ids[self._used : end] = ids.values
        slots = np.empty(len(hashes), SLOT_DTYPE)
        slots["hash"], slots["start"], slots["length"] = (
            hashes,
            self._used + ids.offsets[:-1],
            ids.lengths(),
        )
        self._slots[hashes & (CACHE_SLOTS - 1)] = slots
        self._used = end
        return slots

    def _forget(self) -> None:
        self._slots = np.zeros(CACHE_SLOTS, SLOT_DTYPE)
        self._ids = np.zeros(CACHE_IDS, "<u4")
        self._used = 0


class _FastWordEncoder:
    """Encodes plain words (a space followed by letters) with the model alone, in a third of the full pipeline's time.

    The output of the tokenizer's normalizer and pre-tokenizer is precomputed for each letter.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def preprocess(text: str) -> str:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer is not None
                else text
            )
            return (
                tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]
                if tokenizer.pre_tokenizer is not None
                else text
            )

        letters = re.findall(LETTER_PATTERN, "".join(map(chr, range(0x500))))
        space = preprocess(" a")[:-1]
        char_map = {
            letter: preprocess(f" {letter}").removeprefix(space) for letter in letters
        }
        self._spelling = str.maketrans(char_map | {" ": space})
        self._tokenize = tokenizer.model.tokenize
        self.probe = [
            f" {word}"
            for letter in letters
            for word in (letter, 2 * letter, f"the{letter}ing")
        ]

    def encode(self, words: list[str]) -> Ragged:
        ids, offsets, get_id = [], [0], attrgetter("id")
        for word in words:
            ids += map(get_id, self._tokenize(word.translate(self._spelling)))
            offsets.append(len(ids))
        return Ragged(np.array(ids, "<u4"), np.array(offsets))


def _lowercase_word_initials(data: np.ndarray) -> np.ndarray:
    """Return a copy of the bytes with every ASCII letter that directly follows a space lowercased."""
    upper_indices = (
        np.flatnonzero(
            (data[:-1] == ord(" "))
            & is_any_of(data[1:], string.ascii_uppercase.encode())
        )
        + 1
    )
    lowercased = data.copy()
    lowercased[upper_indices] += ord("a") - ord("A")
    return lowercased


def _all_arrays_equal(one: Ragged, other: Ragged) -> bool:
    return all(map(np.array_equal, one, other))
