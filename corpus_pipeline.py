"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage; the
data directory ``sf_dir`` provides the labels and benchmark tables. All stages except the last
preserve the input columns, regardless of their names.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``. Null and empty texts
are never flagged as duplicates, contaminated or containing secrets, and are packed as a single
end-of-document token. Texts are never truncated, and empty input produces empty output.

``spark-submit corpus_pipeline.py DATA_DIR OUTPUT`` writes the clean documents and their sequences.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.near_duplicates import group_near_duplicates
from tillwatch.llm.phrase_index import build_index
from tillwatch.llm.queries import (
    packing_manifest,
    read,
    training_labels,
    training_sequences,
)
from tillwatch.llm.relational import join_lookup, deduplicate_by_key
from tillwatch.llm.secret_scan import redact, scan_versions
from tillwatch.llm.toxicity import classify_toxicity
from tillwatch.session import start_session
from tillwatch.sources.scratch import materialize, scratch_location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    docs = deduplicate_by_key(docs, "doc_id")
    return _exclude_documents(
        docs, classify_toxicity(docs, training_labels(spark, sf_dir)).filter("rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    docs = deduplicate_by_key(docs, "doc_id")
    return _exclude_documents(docs, group_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    docs = deduplicate_by_key(docs, "doc_id")
    index = build_index(docs, scratch_location(spark, "index"))
    overlap_df = find_contamination(index, read(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, overlap_df.filter("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for the redacted documents."""
    docs = deduplicate_by_key(docs, "doc_id")
    scan_results = scan_versions(docs, ["doc_id"], scratch_location(spark, "ledger"))
    return redact(docs, scan_results, ["doc_id"], length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece to a sequence and offset."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    return _apply_stages(spark, sf_dir, STAGES)


def export(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the clean ``documents``, and their ``sequences`` with token ids, to a new folder."""
    clean_df = _apply_stages(spark, sf_dir, STAGES[:-1])
    clean_df.write.parquet(f"{output}/documents.parquet")
    training_sequences(clean_df).write.parquet(f"{output}/sequences.parquet")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=export.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="an unused folder for the result")
    args = parser.parse_args(argv)
    export(start_session("tillwatch corpus"), args.data_dir, args.output)


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    keyed_df = docs.select("doc_id", struct("*").alias("row"))
    return join_lookup(
        keyed_df, excluded_df.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")


if __name__ == "__main__":
    main()
