"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from restitch.storage.workspace import materialize
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    create_documents_table,
    generate_text,
)

BENCHMARK_QUESTION = generate_text(999, 30)
HIGH_QUALITY_ROWS = [
    (n, generate_text(n, 100 + 5 * n, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 30)
]
# Deliberately degraded with upper case and excessive punctuation.
LOW_QUALITY_ROWS = [
    (100 + n, "!! ".join(generate_text(100 + n).split()).upper(), "ka")
    for n in range(30)
]
UNKNOWN_LANGUAGE_ROW = (
    200,
    generate_text(200, 200).translate(
        str.maketrans("aiuoktnmryKTNMRY", "αιυοκτνμρψΚΤΝΜΡΨ")
    ),
    None,
)
DUPLICATE_ROWS = [
    (300, *HIGH_QUALITY_ROWS[3][1:]),
    (301, HIGH_QUALITY_ROWS[87][1] + " ka", "ka"),
    HIGH_QUALITY_ROWS[5],
]
CONTAMINATED_ROW = (400, f"{generate_text(400, 150)} {BENCHMARK_QUESTION}", "ka")
NULL_ID_ROW = (None, generate_text(500, 200), None)
ROWS = [
    *HIGH_QUALITY_ROWS,
    *LOW_QUALITY_ROWS,
    UNKNOWN_LANGUAGE_ROW,
    *DUPLICATE_ROWS,
    CONTAMINATED_ROW,
    NULL_ID_ROW,
    (600, None, None),
    (601, "", "ka"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        {"doc_id": row[0], "quality": int(row in HIGH_QUALITY_ROWS)}
        for row in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS
    ]
    pq.write_table(create_documents_table(ROWS), corpus_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    documents_df = create_documents_df(spark, ROWS)
    columns = documents_df.columns
    remaining_ids = Counter(row[0] for row in ROWS)
    dropped_ids_by_stage = [[*range(100, 130), 600, 601], [200], [300, 301, 5], [400]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        documents_df, remaining_ids = materialize(
            stage(spark, documents_df, folder), name
        ), remaining_ids - Counter(dropped_ids)
        assert documents_df.columns == columns
        assert (
            Counter(row.doc_id for row in documents_df.collect()) == remaining_ids
        ), name
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.pack(spark, documents_df, folder).collect()
    } == set(remaining_ids)


def test_run_packs_tokens_of_clean_documents(spark, folder):
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert {chunk.doc_id for chunk in chunks} == {None, *range(len(HIGH_QUALITY_ROWS))}
    assert all(
        len(chunk.ids) == 4 * chunk.length and chunk.offset + chunk.length <= 2048
        for chunk in chunks
    )
