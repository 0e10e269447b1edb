import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_by_key, create_df
from tillwatch.llm import queries, queries_sql


def read_column_by_id(sample_dir, table, column):
    columns = pq.read_table(f"{sample_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_groups", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        statement = getattr(queries_sql, name.upper())
        expected = conn.sql(statement).select(*result_df.columns).fetchall()
    assert expected and sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_toxicity_recall_and_false_positive_rate_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    scores = collect_by_key("doc_id", queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in scores.items()
    )
    confusion_matrix = Counter(
        (labels[n], scores[n].predicted) for n in labels if scores[n].held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_secrets_digest_matches_base_spans(spark, sample_dir):
    rows = queries.document_secrets(spark, sample_dir).collect()
    assert any(row.n_assign for row in rows)
    for row in rows:
        base_spans = [
            s for s in row.spans.split(",") if s.startswith(("assign", "access", "hex"))
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)


def test_secret_scan_includes_null_and_duplicate_ids(spark, tmp_path):
    # These credentials are fake test data.
    secret_text = f"AKIAEXAMPLE00000 é😀 Token={'ab' * 16}"
    spans = "access:0:16,assign:26:58,hex:26:58"
    rows = [
        (1, secret_text),
        (1, "cleaned"),
        (None, secret_text),
        (2, secret_text),
        (2, secret_text),
        (3, None),
        (3, ""),
    ]
    df = create_df(spark, rows, "doc_id long, text string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    with_secrets = (1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    no_secrets = (0, 0, 0, hashlib.sha256().hexdigest(), "")
    actual = Counter(
        map(tuple, queries.document_secrets(spark, str(tmp_path)).collect())
    )
    assert actual == Counter(
        (n, *(with_secrets if text == secret_text else no_secrets)) for n, text in rows
    )


def test_all_documents_are_assigned_to_size_balanced_shards(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    assignments = collect_by_key("doc_id", queries.document_shards(spark, sample_dir))
    shards = defaultdict(list)
    assert set(assignments) == set(texts)
    for doc_id, row in assignments.items():
        content = (texts[doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 8, zlib.crc32(content))
        shards[row.shard].append(row)
    sizes = [row.size for row in assignments.values()]
    assert set(shards) <= set(range(queries.N_SHARDS))
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert abs(
            sum(row.size for row in rows) - sum(sizes) / queries.N_SHARDS
        ) <= max(sizes)


def test_packed_sequences_are_contiguous_and_nearly_full(spark, sample_dir):
    chunks = queries.packed_sequences(spark, sample_dir).orderBy("offset").collect()
    token_counts = Counter()
    for chunk in chunks:
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert {chunk.doc_id for chunk in chunks} == set(
        read_column_by_id(sample_dir, "documents", "text")
    )
    assert max(token_counts.values()) <= queries.SEQUENCE_TOKENS
    assert token_counts.total() >= 0.99 * queries.SEQUENCE_TOKENS * len(token_counts)
