import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, main, run
from tests.helpers import losing_executors, values
from tests.llm.support import collect_by_key, create_df, random_text
from tillwatch.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, TOKENIZER_FILE
from tillwatch.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = random_text(7, 15, vocabulary=500)


@pytest.fixture
def data_dir(spark, at):
    labels = [(n, int(n < 40)) for n in range(200)]
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        at("labels.parquet")
    )
    create_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(at("benchmark.parquet"))
    return at("")


def test_each_stage_affects_only_targeted_documents(spark, data_dir):
    # The toxic terms and the password are synthetic test data.
    texts = {
        n: random_text(1000 + n, 60, vocabulary=500) + " blarg snerk" * (n < 40)
        for n in range(200)
    }
    texts |= {
        200: f"{random_text(200, 60, vocabulary=500)} snerk blarg",
        201: texts[50],
        202: f"{texts[51]} w1",
        203: f"{random_text(203, 60, vocabulary=500)} {BENCHMARK_TEXT}",
        204: "w1 password=made-up-value w2",
        205: None,
        206: "",
        207: random_text(207, 30_000, vocabulary=500),
    }
    rows = [
        (n, text, None if n % 2 else "en", None, len(text or ""))
        for n, text in texts.items()
    ]
    docs = input_df = create_df(
        spark, [*rows, rows[60], (None, "w1", "en", "web", 2)], DOCUMENTS_SCHEMA
    )

    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        STAGES, [{*range(40), 200}, {201, 202}, {203}, set()]
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, data_dir)),
            expected_ids - dropped_ids,
        )
        result = collect_by_key("doc_id", docs)
        assert set(result) == expected_ids and docs.dtypes == input_df.dtypes
    assert (result[204].text, result[204].n_chars) == ("w1 password=<SECRET> w2", 23)
    assert all(result[n][:6] == (*rows[n], "clash") for n in expected_ids - {204})
    assert {
        row.doc_id for row in STAGES[-1][1](spark, docs, data_dir).collect()
    } == expected_ids


def test_exported_sequences_decode_to_clean_documents(spark, data_dir, at):
    # The password is synthetic test data.
    clean_texts = {n: random_text(n, 100) for n in range(300, 320)}
    texts = clean_texts | {
        320: clean_texts[300],
        321: BENCHMARK_TEXT,
        322: "password=made-up-value",
    }
    rows = [(n, text, "en", "web", len(text)) for n, text in texts.items()]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(at("documents.parquet"))
    main([data_dir, at("output")])

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    decoded = {}
    for sequence in spark.read.parquet(at("output/sequences.parquet")).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= SEQUENCE_TOKENS
        for doc_id, offset, length in sequence.pieces:
            *content_ids, end_id = ids[offset : offset + length]
            assert end_id == END_OF_DOCUMENT_ID
            decoded[doc_id] = tokenizer.decode(content_ids)
    exported_docs = collect_by_key(
        "doc_id", spark.read.parquet(at("output/documents.parquet"))
    )
    assert decoded == {n: row.text for n, row in exported_docs.items()}
    assert decoded == clean_texts | {322: "password=<SECRET>"}


def test_executor_loss_does_not_change_results(spark, sample_dir):
    expected = values(run(spark, sample_dir))
    with losing_executors(spark):
        assert expected and values(run(spark, sample_dir)) == expected


def test_empty_input_returns_no_rows(spark, data_dir):
    for _, stage in STAGES:
        assert stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), data_dir).isEmpty()
