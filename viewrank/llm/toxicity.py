"""Score toxicity by the per-token log-likelihood ratio (``gain``) between a toxic and a non-toxic language model."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
    zeroifnull,
)

from viewrank.llm.documents import select_document_texts, deduplicate_by_id
from viewrank.llm.jobs import WorkerCachedBroadcast
from viewrank.llm.kneser_ney import CLASSES, BigramScorer, BigramTables, fit_bigrams
from viewrank.llm.words import slice_text_batches
from viewrank.storage import materialize, scratch_scope

# Every Nth sampled document is held out to calibrate the score.
CALIBRATION_INTERVAL = 4
# Prior mean and standard deviation of the gain that scores 0.5. The mean is used unless the holdout has both classes.
PRIOR_GAIN = 0.04
PRIOR_SPREAD = 0.02
SLOPE_GRID = [100.0, 50.0, 25.0, 10.0]
# Assumed fraction of incorrect labels, so that a few mislabelled documents do not flatten the calibration curve.
LABEL_NOISE = 0.02


class ToxicityModel(NamedTuple):
    """Both language models and their calibration: the log odds are ``slope * (gain per token - even_gain)``."""

    tables: BigramTables
    slope: float = SLOPE_GRID[0]
    even_gain: float = PRIOR_GAIN


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 20_000,
    class_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Fit the models on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored, identical texts are deduplicated, and conflicting labels resolve to toxic. With no
    labels, or labels for only one class, the model classifies nothing as toxic.

    :param max_docs_per_class: maximum number of distinct training texts per class, sampled by hash.
    :param class_bytes: maximum bytes of text per class. Both limits also cap the size of the broadcast model.
    """
    with scratch_scope():
        sample = materialize(
            _sample_training_documents(
                select_document_texts(docs), labels, max_docs_per_class, class_bytes
            )
        )
        base_model = ToxicityModel(fit_bigrams(sample.where(~col("held_back"))))
        holdout = sample.where("held_back").select(
            "toxic",
            _predict_toxicity(base_model, sample).getField("gain").alias("gain"),
        )
        is_toxic, gain = (
            column.to_numpy() for column in holdout.toArrow().sort_by("gain").columns
        )
        return ToxicityModel(fit_bigrams(sample), *_calibrate(gain, is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``score`` (0 to 1) and per-token ``ordinary`` and ``toxic`` log-likelihoods and ``gain``.

    The score depends only on the text. A null or empty text is scored on its end-of-text token alone; see
    :mod:`viewrank.llm` for other edge cases.
    """
    return (
        select_document_texts(docs)
        .select("doc_id", _predict_toxicity(model, docs).alias("found"))
        .select("doc_id", "found.*")
    )


def remove_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return deduplicate_by_id(docs).where(
        _predict_toxicity(model, docs).getField("score") < threshold
    )


def _predict_toxicity(model: ToxicityModel, docs: DataFrame) -> Column:
    tables, slope, midpoint = model
    scorer = WorkerCachedBroadcast(
        docs.sparkSession,
        tuple(tables),
        lambda arrays: BigramScorer(BigramTables(*arrays)),
    )

    @arrow_udf("score double, ordinary double, toxic double, gain double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            ordinary, toxic = scorer.get().mean_log_likelihoods(batch["text"])
            columns = [
                _logistic(slope * (toxic - ordinary - midpoint)),
                ordinary,
                toxic,
                toxic - ordinary,
            ]
            yield pa.StructArray.from_arrays(columns, ["score", *CLASSES, "gain"])

    return score_batches(make_valid_utf8(col("text").cast("string")))


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_docs_per_class: int, class_bytes: int
) -> DataFrame:
    """Sample documents with their ``text``, ``toxic`` label and ``held_back`` flag, without shuffling any text."""
    valid_labels = labels.where(col("toxic").isNotNull()).select(
        "doc_id", col("toxic").cast("boolean")
    )
    metadata = docs.select(
        "doc_id",
        xxhash64("text").alias("draw"),
        zeroifnull(octet_length("text")).alias("bytes"),
    )
    candidates = (
        metadata.where(col("bytes") <= class_bytes)
        .join(valid_labels, "doc_id")
        .groupBy("draw", "bytes")
    )
    candidates = materialize(
        candidates.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )

    class_samples = []
    for is_toxic in (False, True):
        sample = (
            candidates.where(col("toxic") == is_toxic)
            .orderBy("draw", "bytes")
            .limit(max_docs_per_class)
            .toArrow()
        )
        sample = sample.filter(np.cumsum(sample["bytes"].to_numpy()) <= class_bytes)
        is_holdout = np.arange(1, len(sample) + 1) % CALIBRATION_INTERVAL == 0
        class_samples.append(
            sample.select(["doc_id", "toxic"]).append_column(
                "held_back", pa.array(is_holdout)
            )
        )
    sampled_labels = docs.sparkSession.createDataFrame(pa.concat_tables(class_samples))
    return docs.join(broadcast(sampled_labels), "doc_id")


def _calibrate(gain: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Find the maximum a posteriori slope and midpoint of the logistic calibration curve by grid search."""
    if is_toxic.all() or not is_toxic.any():
        return SLOPE_GRID[0], PRIOR_GAIN

    def log_posterior(params: tuple[float, float]) -> float:
        slope, midpoint = params
        label_probs = _logistic(np.where(is_toxic, slope, -slope) * (gain - midpoint))
        log_prior = -(((midpoint - PRIOR_GAIN) / PRIOR_SPREAD) ** 2) / 2
        return (
            log_prior + np.log(LABEL_NOISE + (1 - 2 * LABEL_NOISE) * label_probs).sum()
        )

    midpoint_grid = np.linspace(
        np.median(gain[~is_toxic]), np.median(gain[is_toxic]), 200
    ).tolist()
    return max(product(SLOPE_GRID, [PRIOR_GAIN, *midpoint_grid]), key=log_posterior)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
