"""Deduplicate lines, paragraphs and passages across the corpus.

A deduplication *unit* is a line or a paragraph, and also any sequence of ``passage_words`` words, because copied
passages often begin and end mid-line. Units are normalised to lowercase words and grouped by a 128-bit digest over
the whole corpus. The first occurrence of each is kept and the words of all others are removed. Short lines can
match by chance, so they are removed only if they are frequent in the corpus.

A passage starts at every word, so there are too many to shuffle. However, identical passages have the same *anchor*
(minimizer), their word n-gram with the smallest hash, and adjacent passages usually share one. Adjacent passages
with the same anchor are therefore merged into *anchored spans*, which are grouped by anchor first. A span that
duplicates an earlier one is removed entirely. Individual passages become units only where different spans share an
anchor, such as at the boundaries of a copy. The result is equivalent to grouping all passages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, nanvl, struct
from pyspark.sql.types import StructType

from viewrank.llm.arrays import Ragged, mix64, ragged_ranges, run_bounds
from viewrank.llm.documents import select_document_texts
from viewrank.llm.occurrences import OCCURRENCE_DTYPE, REPEAT, find_repeated_spans
from viewrank.llm.words import find_words, slice_text_batches, word_hashes

# Odd multipliers of the two polynomial hashes that make up a digest.
DIGEST_BASES = {"digest": 0x9E3779B97F4A7C15, "check": 0xD6E8FEB86659FD93}
LINE_BREAKS_BETWEEN = {"line": 1, "paragraph": 2}
RESULT_SCHEMA = "doc_id long, text string, removed array<struct<start: long, end: long>>, removed_chars long"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Units and thresholds for substring deduplication.

    :param unit: ``line``, or ``paragraph`` for the text between blank lines.
    :param min_unit_bytes: lines or paragraphs below this size are *short*. Size is measured in lowercase with
        single spaces between words.
    :param passage_words: the passage length in words, or None to remove only whole lines or paragraphs.
    :param min_short_count: a short unit with at least this many occurrences is boilerplate, and only the first is
        kept. Below this threshold, matches are treated as coincidental and all are kept.
    """

    unit: str = "line"
    min_unit_bytes: int = 20
    passage_words: int | None = 50
    min_short_count: int = 5

    def __post_init__(self) -> None:
        if self.unit not in LINE_BREAKS_BETWEEN:
            raise ValueError(f"unit must be 'line' or 'paragraph', not {self.unit!r}")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("passage_words must be positive")
        if self.min_short_count < 2:
            raise ValueError("min_short_count must be at least 2")


def remove_repeats(
    docs: DataFrame,
    rule: SubstringDedupConfig = SubstringDedupConfig(),
    rank: Column | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return each document's deduplicated ``text``, ``removed`` ranges and ``removed_chars``.

    Ranges are code point offsets in the original text. Duplicates within a document are removed too. Of the
    whitespace on either side of a removed span, the side with more line breaks is kept. A null or empty text is
    returned unchanged, and a later copy of a text keeps only its infrequent short units; see :mod:`viewrank.llm`
    for other edge cases.

    :param rank: a numeric sort key per document. Occurrences are ordered by it (nulls last), ``doc_id`` and position.
    :param carry: passthrough columns, returned in a struct named ``carried``.
    """
    default_rank = lit(float("inf"))
    rank = nanvl(
        coalesce(default_rank if rank is None else rank.cast("double"), default_rank),
        default_rank,
    )
    # Both joins read the same document columns so that they reuse one shuffle of the texts.
    docs = select_document_texts(
        docs, rank.alias("rank"), *([struct(*carry).alias("carried")] if carry else [])
    )
    search_df = docs
    if rule.passage_words:
        anchored_spans_df = find_repeated_spans(
            docs.drop("carried"),
            partial(_find_anchored_spans, rule.passage_words),
            with_variants=True,
        )
        search_df = docs.join(anchored_spans_df, "doc_id", "left")
    repeats_df = find_repeated_spans(
        search_df, partial(_find_unit_occurrences, rule), with_variants=False
    )

    schema = StructType.fromDDL(RESULT_SCHEMA)
    if carry:
        schema.add(docs.schema["carried"])
    return docs.join(repeats_df, "doc_id", "left").mapInArrow(_remove_spans, schema)


class _NormalizedWords:
    """Hashes of the normalised words in a batch of documents, indexed across the whole batch."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._batch = batch
        self.hashes = word_hashes(pc.utf8_lower(batch["text"]))

    def digests(self, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
        """Compute a polynomial rolling hash of each word range using prefix sums."""
        num_words = len(self.hashes.values)
        powers, inverses = (
            np.cumprod(np.full(num_words, factor, np.uint64))
            for factor in (base, pow(base, -1, 1 << 64))
        )
        prefix_sums = np.cumulative_sum(
            self.hashes.values * powers, include_initial=True
        )
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])

    def occurrences(
        self, starts: np.ndarray, ends: np.ndarray, **digests: np.ndarray
    ) -> np.ndarray:
        doc_indices = np.searchsorted(self.hashes.offsets, starts, "right") - 1
        rows = np.zeros(len(starts), OCCURRENCE_DTYPE)
        rows["start"], rows["end"] = (
            starts - self.hashes.offsets[doc_indices],
            ends - self.hashes.offsets[doc_indices],
        )
        for name in ("rank", "doc_id"):
            rows[name] = self._batch[name].to_numpy()[doc_indices]
        for name, values in digests.items():
            rows[name] = values.view(np.int64)
        return rows


def _find_anchored_spans(passage_words: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return one occurrence per anchored span, keyed by anchor digest and covering its passages' start positions."""
    words = _NormalizedWords(batch)
    anchor_words = max(1, passage_words // 3)
    positions = np.arange(len(words.hashes.values) - anchor_words + 1)
    digests = words.digests(positions, positions + anchor_words, DIGEST_BASES["digest"])
    minimizers = _sliding_minimum(
        digests >> 32 << 32 | positions.view(np.uint64),
        passage_words - anchor_words + 1,
    )
    passage_starts = ragged_ranges(
        words.hashes.offsets[:-1],
        np.maximum(words.hashes.lengths() - passage_words + 1, 0),
    ).values
    anchor_positions = minimizers[passage_starts].astype(np.uint32)
    bounds = run_bounds(anchor_positions)
    first_starts = passage_starts[bounds[:-1]]
    last_starts = passage_starts[bounds[1:] - 1]
    span_hashes = words.digests(
        first_starts, last_starts + passage_words, DIGEST_BASES["check"]
    )
    return words.occurrences(
        first_starts,
        last_starts + 1,
        digest=digests[anchor_positions[bounds[:-1]]],
        check=span_hashes,
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _find_unit_occurrences(
    rule: SubstringDedupConfig, batch: pa.RecordBatch
) -> np.ndarray:
    """Return occurrences of lines or paragraphs, passages in ``variants``, and known duplicate spans in ``repeats``."""
    # Case can change a letter's byte length, so lowercase first to classify equal units as short consistently.
    lowercase_batch = batch.set_column(
        batch.schema.get_field_index("text"), "text", pc.utf8_lower(batch["text"])
    )
    layout = _TextLayout(lowercase_batch)
    words = _NormalizedWords(batch)
    starts, ends, sizes = layout.blocks(LINE_BREAKS_BETWEEN[rule.unit])
    short_indices = np.flatnonzero(
        (sizes < rule.min_unit_bytes) & (ends - starts != rule.passage_words)
    )
    known_repeats = np.empty(0, OCCURRENCE_DTYPE)
    if rule.passage_words:
        span_starts, span_ends = layout.spans("repeats")
        known_repeats = words.occurrences(
            span_starts, span_ends + rule.passage_words - 1
        )
        known_repeats["kind"] = REPEAT
        is_passage_start = layout.marked("variants")
        # A line that is exactly one passage long must not count as a duplicate of itself.
        is_passage_start[starts[ends - starts == rule.passage_words]] = False
        passage_starts = np.flatnonzero(is_passage_start)
        starts, ends = np.concatenate([starts, passage_starts]), np.concatenate(
            [ends, passage_starts + rule.passage_words]
        )
    digests = {
        name: words.digests(starts, ends, base) for name, base in DIGEST_BASES.items()
    }
    units = words.occurrences(starts, ends, **digests)
    units["quorum"][short_indices] = rule.min_short_count
    return np.concatenate([known_repeats, units])


class _TextLayout:
    """Positions of the words and line breaks in the raw bytes of a batch of documents."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._batch = batch
        self.texts = Ragged.from_bytes(batch["text"])
        self._words = find_words(self.texts)
        next_word_indices = np.searchsorted(
            self._words.starts, np.flatnonzero(self.texts.values == ord("\n"))
        )
        # Count the line breaks before each word and after the last. Document boundaries count as infinity.
        self._breaks = np.bincount(
            next_word_indices, minlength=len(self._words.starts) + 1
        ).astype(float)
        self._breaks[self._words.offsets] = np.inf

    def blocks(self, min_line_breaks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word ranges separated by at least ``min_line_breaks``, and their single-spaced sizes in bytes."""
        bounds = np.flatnonzero(self._breaks >= min_line_breaks)
        cumulative_bytes = np.cumulative_sum(
            self._words.ends - self._words.starts + 1, include_initial=True
        )
        return bounds[:-1], bounds[1:], np.diff(cumulative_bytes[bounds]) - 1

    def spans(self, column_name: str) -> list[np.ndarray]:
        """Return a column's span starts and ends as batch-level word indices, each sorted independently."""
        span_lists = self._batch[column_name]
        doc_offsets = np.repeat(
            self._words.offsets[:-1], span_lists.value_lengths().fill_null(0)
        )
        return [
            np.sort(positions.to_numpy() + doc_offsets)
            for positions in span_lists.flatten().flatten()
        ]

    def marked(self, column_name: str) -> np.ndarray:
        """Return a boolean mask of the words covered by any span in a column."""
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(self._breaks))
            for positions in self.spans(column_name)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte range of each run of repeated words plus the adjacent whitespace with fewer line breaks."""
        is_repeat = np.pad(self.marked("repeats"), 1)
        continues_run = is_repeat[:-1] & is_repeat[1:] & np.isfinite(self._breaks)
        run_starts = np.flatnonzero(is_repeat[1:] & ~continues_run)
        run_ends = np.flatnonzero(is_repeat[:-1] & ~continues_run)
        breaks_before = self._breaks[run_starts]
        breaks_after = self._breaks[run_ends]
        word_starts = np.append(self._words.starts, 0)
        word_ends = self._words.ends
        return (
            np.where(
                breaks_before < breaks_after,
                word_ends[run_starts - 1],
                word_starts[run_starts],
            ),
            np.where(
                (breaks_before >= breaks_after) & np.isfinite(breaks_after),
                word_starts[run_ends],
                word_ends[run_ends - 1],
            ),
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        layout = _TextLayout(batch)
        text_bytes, offsets = layout.texts
        starts, ends = layout.cuts()
        spans = Ragged(starts, np.searchsorted(starts, offsets))
        offset_shifts = np.cumulative_sum(ends - starts, include_initial=True)[
            spans.offsets
        ]
        deduped_texts = Ragged(
            np.delete(text_bytes, ragged_ranges(starts, ends - starts).values),
            offsets - offset_shifts,
        ).to_binary()

        utf8_continuations = np.flatnonzero(text_bytes >> 6 == 0b10)
        doc_starts, char_starts, char_ends = (
            pos - np.searchsorted(utf8_continuations, pos)
            for pos in (offsets[spans.owners()], starts, ends)
        )
        removed_ranges = pa.StructArray.from_arrays(
            [char_starts - doc_starts, char_ends - doc_starts], ["start", "end"]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "text": pc.if_else(batch["text"].is_valid(), deduped_texts, None).cast(
                batch["text"].type
            ),
            "removed": Ragged(removed_ranges, spans.offsets).to_lists(),
            "removed_chars": spans.row_sums(char_ends - char_starts).astype(np.int64),
        }
        yield pa.record_batch(
            columns
            | {name: batch[name] for name in batch.schema.names if name == "carried"}
        )
