"""Test that each pipeline stage removes only the test data it targets."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    generate_text,
    create_dirty_documents_df,
)
from tests.support import records
from viewrank.storage import materialize

PASSAGE = generate_text(-2, 60)
ITEM = generate_text(-3, 30)
# "grubnik" is a made-up word that stands in for a toxic term.
TOXIC_TEXTS = {
    doc_id: generate_text(doc_id, 80).replace(" ", " grubnik ", 4)
    for doc_id in range(100, 130)
}
CLEAN_TEXTS = (
    {doc_id: generate_text(doc_id + 10, 80) for doc_id in range(80)}
    | {200: f"{generate_text(200, 90)} {PASSAGE}"}
    | EDGE_CASE_TEXTS
)
DUPLICATE_TEXTS = {
    300: CLEAN_TEXTS[0],
    301: replace_random_words(CLEAN_TEXTS[1], 1, 1),
    -1: CLEAN_TEXTS[-2].lower(),
}
REPEATED_PASSAGE_TEXTS = {
    400: f"{generate_text(400, 50)} {PASSAGE} {generate_text(401, 50)}",
    401: PASSAGE,
}
CONTAMINATED_TEXTS = {500: f"{generate_text(500, 50)} {ITEM}"}
TEXTS = (
    TOXIC_TEXTS
    | CLEAN_TEXTS
    | DUPLICATE_TEXTS
    | REPEATED_PASSAGE_TEXTS
    | CONTAMINATED_TEXTS
)


def write_tables(data_dir, texts):
    ids = pa.array(list(texts), pa.int64())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": pa.array(list(texts.values()), pa.string()),
        },
        "labels": {
            "doc_id": ids[5:],
            "toxic": pa.array(
                [int(doc_id in TOXIC_TEXTS) for doc_id in texts][5:], pa.int32()
            ),
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir, expected_texts = write_tables(tmp_path, TEXTS), dict(TEXTS)
    docs = input_df = create_dirty_documents_df(spark, TEXTS).withColumn(
        "n_chars", length("text").cast("long")
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, (TOXIC_TEXTS, DUPLICATE_TEXTS, [401], CONTAMINATED_TEXTS), strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        }
        if name == "substring_dedup":
            expected_texts[400] = expected_texts[400].replace(f"{PASSAGE} ", "")
        expected = {
            doc_id: (text, None if text is None else len(text))
            for doc_id, text in expected_texts.items()
        }
        assert {
            doc_id: (row["text"], row["n_chars"])
            for doc_id, row in collect_by_doc_id(docs).items()
        } == expected
        assert docs.dtypes == input_df.dtypes

    chunks = records(pack(spark, docs, data_dir))
    assert {chunk["doc_id"] for chunk in chunks} == expected_texts.keys()
    assert [
        np.frombuffer(chunk["token_ids"], "<u4").tolist()
        for chunk in chunks
        if chunk["doc_id"] == -5
    ] == [[2]]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {})).isEmpty()
