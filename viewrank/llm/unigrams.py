"""A unigram baseline for evaluating other language models."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, zeroifnull

from viewrank.llm.arrays import Ragged
from viewrank.llm.counts import count_keys, sum_over_keys
from viewrank.llm.documents import select_document_texts
from viewrank.llm.jobs import materialize_result
from viewrank.llm.words import word_hashes
from viewrank.storage import materialize

END_OF_TEXT = 0


def score_by_unigrams(docs: DataFrame, training_filter: Column) -> DataFrame:
    """Return each document's log10 probability ``score`` under a unigram model with add-half smoothing.

    Tokens are the ASCII-lowercased words plus an end-of-text token. Also returns ``n_tokens``, ``n_known`` (tokens
    seen in training) and ``train_tokens``. A null or empty text has only the end-of-text token; see
    :mod:`viewrank.llm` for other edge cases.

    :param training_filter: selects the training documents, all of which are counted. Null is treated as false.
    """
    docs = select_document_texts(
        docs, coalesce(training_filter, lit(False)).alias("training")
    )

    def compute_scores() -> DataFrame:
        counts = materialize(count_keys(docs, _tokenize))
        is_known = col("count") > 0
        total_tokens, vocab_size = counts.agg(
            zeroifnull(F.sum("count")), count_if(is_known)
        ).first()
        probability = (col("count") + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
        token_scores = counts.withColumns(
            {"score": log10(probability), "n_known": is_known.cast("byte")}
        )
        return sum_over_keys(
            docs, _tokenize, token_scores, ["score", "n_known"]
        ).select(
            "doc_id",
            col("n_keys").alias("n_tokens"),
            col("n_known").cast("long"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            "score",
        )

    return materialize_result(docs.sparkSession, compute_scores)


def _tokenize(texts: pa.Array) -> Ragged:
    return word_hashes(texts).ended_by(END_OF_TEXT)
