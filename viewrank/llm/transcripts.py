"""Parse raw chat transcripts into canonical turns.

Speaker markers come in many formats and are sometimes missing, and a message can contain a line that only looks
like a marker. Lines are therefore labelled with a hidden Markov model. A line's *state* is its speaker's role and
whether it starts a turn. Each line emits a few *features*, which are conditionally independent given the state.
Viterbi decoding infers the roles and turn boundaries jointly.
"""

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    rtrim,
    shiftright,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from viewrank.llm.arrays import Ragged

ROLES = ["system", "user", "assistant"]
# State 2r starts a turn of role r, and state 2r + 1 continues it. The last transition row is the start state.
NUM_STATES = 2 * len(ROLES)
START_STATE = NUM_STATES

# "Name:", "**Name:**", "### Name:", "[Name]", "<Name>" or "<|role|>", optionally preceded by a time of day.
SPEAKER_NAME_PATTERN = r"\p{L}[\p{L}\p{N}_-]{0,23}"
SPEAKER_MARKER_PATTERN = (
    r"^\s*(?:\[?\d{1,2}:\d\d(?::\d\d)?\]?\s+)?"
    rf"(?:(?:#{{1,4}}\s*|\*\*)?{SPEAKER_NAME_PATTERN}(?:\*\*)?:(?:\*\*)?|\[{SPEAKER_NAME_PATTERN}\]:?|<{SPEAKER_NAME_PATTERN}>:?|<\|(?:{'|'.join(ROLES)})\|>)"
    r"(?:\s|$)"
)
ROLE_ALIASES = {
    "system": ["system", "instructions", "context"],
    "user": ["user", "human", "customer", "question", "q", "me"],
    "assistant": ["assistant", "ai", "bot", "agent", "answer", "a"],
}
# Strength of the prior, as a pseudocount of turns per role.
PRIOR_TURNS = 60
NO_NAME, OTHER_NAME = "name=", "name=*"
# Maximum number of distinct features to learn. Less frequent names are bucketed into OTHER_NAME.
MAX_FEATURES = 4096
MIN_NAME_LINES = 3


class SpeakerModel(NamedTuple):
    """HMM log probabilities: ``transitions[previous_state, state]`` and ``emissions[feature_index, state]``."""

    transitions: np.ndarray
    features: list[str]
    emissions: np.ndarray


class ChatTemplate(NamedTuple):
    """Turn delimiters. A turn renders as ``opening``, the role, a newline, the content, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"


def fit_speaker_model(examples: DataFrame | None = None) -> SpeakerModel:
    """Fit the model from priors for common transcript conventions, plus counts from all ``examples`` if given.

    :param examples: rows of ``text`` and ``openings``: the zero-based ``line`` and ``role`` of each turn, in order.
        Lines before the first turn, or in turns with a role other than system, user or assistant, are ignored.
    """
    transition_counts, emission_counts = _build_prior_counts()
    if examples is not None:
        lines = _labelled_lines(examples)
        for previous_state, state, count in (
            lines.dropna().groupBy("previous", "state").count().collect()
        ):
            transition_counts[previous_state, state] += count
        observations = lines.where("state IS NOT NULL").select(
            "state", explode("features").alias("feature")
        )
        counts_by_state = array(
            *(count_if(col("state") == state) for state in range(NUM_STATES))
        )
        name_counts = np.array(
            observations.where(col("feature").startswith(NO_NAME))
            .agg(counts_by_state)
            .first()[0]
        )
        feature_counts = observations.groupBy("feature").agg(
            counts_by_state, F.count("*").alias("lines")
        )
        frequent_features = feature_counts.where(
            col("lines") >= MIN_NAME_LINES
        ).orderBy(desc("lines"), "feature")
        for feature, counts, _ in frequent_features.take(MAX_FEATURES):
            emission_counts[feature] += counts
            name_counts -= counts if feature.startswith(NO_NAME) else 0
        emission_counts[OTHER_NAME] += name_counts

    totals = Counter()
    for feature, counts in emission_counts.items():
        totals[feature.partition("=")[0]] += counts + 0.5
    emissions = [
        (counts + 0.5) / totals[feature.partition("=")[0]]
        for feature, counts in emission_counts.items()
    ]
    with np.errstate(divide="ignore"):
        return SpeakerModel(
            np.log(transition_counts / transition_counts.sum(axis=1, keepdims=True)),
            list(emission_counts),
            np.log(emissions),
        )


def parse_transcripts(
    transcripts: DataFrame, model: SpeakerModel, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``text`` and add ``turns`` and ``rendered`` columns, replacing any existing columns with those names.

    Each turn has its first ``line``, its ``role``, the ``speaker`` from its marker, if any, and its ``content`` with
    the marker and surrounding whitespace stripped. Rows are parsed independently, so duplicates are preserved and
    other columns can be of any type. A null or blank text has no turns and renders as an empty string.
    """
    with_lines = transcripts.drop("turns", "rendered").select(
        struct("*").alias("row"), _split_lines().alias("lines")
    )
    with_states = with_lines.withColumn(
        "states", _decode_states(model, _extract_features(col("lines")))
    )
    turn_starts = transform(
        "states", lambda state, line_index: when(state % 2 == 0, line_index)
    )
    with_bounds = with_states.withColumn(
        "bounds", array_append(array_compact(turn_starts), size("lines"))
    )

    def build_turn(start_line: Column, turn_index: Column) -> Column:
        text = array_join(
            F.slice(
                "lines", start_line + 1, get("bounds", turn_index + 1) - start_line
            ),
            "\n",
        )
        return struct(
            start_line.alias("line"),
            get(lit(ROLES), shiftright(get("states", start_line), 1)).alias("role"),
            nullif(_extract_speaker(get("lines", start_line)), lit("")).alias(
                "speaker"
            ),
            btrim(regexp_replace(text, SPEAKER_MARKER_PATTERN, ""), lit(" \t\n")).alias(
                "content"
            ),
        )

    parsed = with_bounds.select(
        "row",
        transform(F.slice("bounds", 1, size("bounds") - 1), build_turn).alias("turns"),
    )
    return parsed.select(
        "row.*", "turns", render_turns(col("turns"), template).alias("rendered")
    )


def render_turns(turns: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Render (``role``, ``content``) turns as one string. Template tokens in the content are escaped with a space."""

    def render_turn(turn: Column) -> Column:
        content = coalesce(turn["content"], lit(""))
        for token in template:
            content = replace(content, lit(token), lit(f"{token[:1]} {token[1:]}"))
        return concat(
            lit(template.opening),
            turn["role"],
            lit("\n"),
            content,
            lit(f"{template.closing}\n"),
        )

    return array_join(transform(turns, render_turn), "")


def viterbi(transitions: np.ndarray, emissions: np.ndarray) -> np.ndarray:
    """Return the most likely state sequence, given one row of log emission probabilities per line."""
    path = np.zeros(len(emissions), np.int32)
    if len(emissions):
        backpointers = np.zeros(emissions.shape, np.int8)
        best_scores = transitions[START_STATE] + emissions[0]
        for step in range(1, len(emissions)):
            scores = best_scores[:, None] + transitions[:START_STATE]
            backpointers[step], best_scores = (
                scores.argmax(axis=0),
                scores.max(axis=0) + emissions[step],
            )
        path[-1] = best_scores.argmax()
        for step in range(len(emissions) - 1, 0, -1):
            path[step - 1] = backpointers[step, path[step]]
    return path


def _split_lines() -> Column:
    text = make_valid_utf8(col("text").cast("string"))
    return when(text.rlike(r"\S"), split(text, r"\r?\n")).otherwise(array())


def _extract_speaker(line: Column) -> Column:
    return regexp_extract(
        regexp_extract(line, SPEAKER_MARKER_PATTERN, 0), SPEAKER_NAME_PATTERN, 0
    )


def _extract_features(lines: Column) -> Column:
    """Extract each line's features: speaker name, log2 length bucket, and its own and the previous line's ending."""

    def classify_ending(line: Column) -> Column:
        last_char = right(rtrim(line), lit(1))
        return when(
            last_char.isin("", ".", "?", "!", ":", ",", "`"), last_char
        ).otherwise("other")

    def extract_line_features(line: Column, line_index: Column) -> Column:
        features = {
            "name": lower(_extract_speaker(line)),
            "length": floor(log2(length(line) + 1)),
            "ending": classify_ending(line),
            "after": classify_ending(get(lines, line_index - 1)),
        }
        return array(
            *(
                concat(lit(f"{kind}="), value.cast("string"))
                for kind, value in features.items()
            )
        )

    return transform(lines, extract_line_features)


def _decode_states(model: SpeakerModel, features: Column) -> Column:
    # Unseen feature values map to a zero row and have no effect, except names, which fall back to OTHER_NAME.
    emissions = np.vstack([model.emissions, np.zeros(NUM_STATES)])

    @arrow_udf("array<int>")
    def decode(transcripts: pa.Array) -> pa.Array:
        lines = transcripts.flatten()
        observed = lines.flatten()
        fallback = pc.if_else(
            pc.starts_with(observed, NO_NAME),
            model.features.index(OTHER_NAME),
            len(model.features),
        )
        indices = pc.coalesce(
            pc.index_in(observed, pa.array(model.features)), fallback
        ).to_numpy()
        scores = np.add.reduceat(
            emissions[indices],
            Ragged.from_lengths(indices, lines.value_lengths()).offsets[:-1],
        )
        transcript_scores = Ragged.from_lengths(scores, transcripts.value_lengths())
        return pa.array(
            [viterbi(model.transitions, rows) for rows in transcript_scores.rows()],
            pa.list_(pa.int32()),
        )

    return decode(features)


def _labelled_lines(examples: DataFrame) -> DataFrame:
    """Return one row per line, with its ``features``, its ``state`` and the ``previous`` state."""

    def get_state(_: Column, line_index: Column) -> Column:
        turn = try_element_at(
            F.filter("openings", lambda opening: opening["line"] <= line_index), lit(-1)
        )
        role_index = nullifzero(array_position(lit(ROLES), turn["role"])) - 1
        return 2 * role_index + (turn["line"] != line_index).cast("int")

    with_lines = examples.select("openings", _split_lines().alias("lines"))
    with_states = with_lines.select(
        transform("lines", get_state).alias("state"),
        _extract_features(col("lines")).alias("features"),
    )
    with_previous = with_states.withColumn(
        "previous", array_prepend("state", lit(START_STATE).cast("long"))
    )
    return with_previous.select(inline(arrays_zip("previous", "state", "features")))


def _build_prior_counts() -> tuple[np.ndarray, defaultdict[str, np.ndarray]]:
    """Build transition and emission pseudocounts: turns start with a marker, and user and assistant alternate."""
    system, user, assistant = opening_states = np.arange(0, NUM_STATES, 2)
    transition_counts = np.zeros((NUM_STATES + 1, NUM_STATES))
    transition_counts[:, opening_states] = 1
    transition_counts[START_STATE, [system, user]] = PRIOR_TURNS / 4, PRIOR_TURNS
    for state, reply_state in zip(opening_states, (user, assistant, user)):
        transition_counts[state : state + 2, [state + 1, reply_state]] = PRIOR_TURNS

    emission_counts = defaultdict(lambda: np.zeros(NUM_STATES))
    for state, role in zip(opening_states, ROLES):
        for name in ROLE_ALIASES[role]:
            emission_counts[NO_NAME + name][state] = PRIOR_TURNS
    emission_counts[NO_NAME][opening_states + 1] = 10 * PRIOR_TURNS
    (
        emission_counts[OTHER_NAME][opening_states],
        emission_counts[OTHER_NAME][opening_states + 1],
    ) = PRIOR_TURNS, math.sqrt(PRIOR_TURNS)
    return transition_counts, emission_counts
