"""Contract tests for all corpus queries: output schemas and results for empty and all-null tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from restitch.llm import queries

SCORED_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
PACKED_CHUNKS_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Maps each query to its output schema and expected result when every input table has one all-null row.
QUERY_CONTRACTS = {
    queries.document_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
        [(None, 8, 0, "bytes", 1, 0, None)],
    ),
    queries.document_languages: (
        "doc_id bigint, held_out boolean, lang_pred string, score double",
        [(None, False, "und", 0)],
    ),
    queries.page_texts: (
        "page_id bigint, url string, text string, n_chars bigint",
        [(None, None, "", 0)],
    ),
    queries.benchmark_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
        [(None, 0, 0, 0, EMPTY_SHA256, False)],
    ),
    queries.packed_pieces: (PACKED_CHUNKS_SCHEMA, [(None, 0, 1, 2583214201, 1, 0, 0)]),
    queries.text_probabilities: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double",
        [
            (
                None,
                False,
                1,
                1,
                1,
                pytest.approx(-0.17609, abs=1e-5),
                pytest.approx(-0.17, abs=0.1),
            )
        ],
    ),
    queries.near_duplicate_texts: (
        "doc_id bigint, fingerprint string, component_id bigint",
        [(None, "0" * 16, None)],
    ),
    queries.document_toxicity: (
        SCORED_SCHEMA,
        [(None, False, pytest.approx(0.01, abs=1e-3), 0)],
    ),
    queries.document_quality: (SCORED_SCHEMA, [(None, False, 0, 0)]),
    queries.near_duplicate_embeddings: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
        [(None, 0, None, False)],
    ),
    corpus_pipeline.run: (f"{PACKED_CHUNKS_SCHEMA}, ids binary", []),
}


@pytest.mark.parametrize("rows", [0, 1], ids=["empty", "nulls"])
@pytest.mark.parametrize("query", QUERY_CONTRACTS, ids=lambda query: query.__name__)
def test_query_handles_empty_and_all_null_tables(
    spark, data_root, tmp_path, query, rows
):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}] * rows, schema), tmp_path / f"{name}.parquet"
        )
    result_df, (expected_schema, expected_rows) = (
        query(spark, str(tmp_path)),
        QUERY_CONTRACTS[query],
    )
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    assert list(map(tuple, result_df.collect())) == expected_rows * rows
