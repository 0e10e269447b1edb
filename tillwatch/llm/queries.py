"""Named queries that apply the corpus operators to the tables in a data directory.

Each takes ``(spark, data_dir)``. Texts and token IDs are reported as digests to keep the results
small and comparable. ``queries_sql`` has reference implementations for those expressible in SQL.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import as_flag, literal, aliased_columns
from tillwatch.llm.chat import format_conversations
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.exact_search import quantize, top_k
from tillwatch.llm.near_duplicates import group_near_duplicates
from tillwatch.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillwatch.llm.phrase_index import build_index
from tillwatch.llm.relational import deduplicate_by_key
from tillwatch.llm.secret_scan import BASE_RULES, scan_versions
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.toxicity import classify_toxicity
from tillwatch.llm.url_filter import UrlRule, filter_urls
from tillwatch.sources.scratch import materialize, scratch_location

N_SHARDS = 24
ID_BYTES = 8

# Hold out a quarter of the documents. Their labels must not be used for training.
HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
TOXIC_SCORE = 0.3

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

VECTOR_SCALE = 1024
IS_SEARCHED_FOR = "vec_id % 100 = 0"
N_NEIGHBOURS = 10

URL_RULES = (
    UrlRule("com", "/", blocks=False),
    UrlRule("example.com", "/en/", blocks=True),
    UrlRule("www.example.com", "/en/", blocks=False),
    UrlRule("net", "/es/", blocks=True),
    UrlRule("net", "/fr/", blocks=True),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    index = build_index(
        read(spark, data_dir, "documents"), scratch_location(spark, "index")
    )
    item_ids_expr = "array_join(sort_array(cast(item_ids AS array<string>)), ',')"
    return find_contamination(index, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_columns(
            n_items="bigint(size(item_ids))", items_sha256=f"sha2({item_ids_expr}, 256)"
        ),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 24 shards of roughly equal size, by length, script and checksum.

    All three dimensions are derived from the text, so duplicate texts are adjacent.
    """
    documents = read(spark, data_dir, "documents").selectExpr(
        "doc_id", "ifnull(text, '') AS text"
    )
    metadata_cols = aliased_columns(
        size=f"bigint(octet_length(text)) + {ID_BYTES}",
        text_crc32="crc32(text)",
        bytes_per_character="try_divide(octet_length(text), length(text))",
    )
    metadata = deduplicate_by_key(
        materialize(documents.select("doc_id", *metadata_cols)), "doc_id"
    )
    dimensions = ["ln(size)", "bytes_per_character", "text_crc32"]
    shards = assign_shards(metadata, "doc_id", "size", dimensions, n_shards=N_SHARDS)
    shard_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return metadata.join(shards, "doc_id").selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, counts and a digest of base-rule findings, plus all rules' spans.

    Versions are keyed by ID and content hash, so texts with duplicate or null IDs are scanned too.
    """
    version_key = aliased_columns(
        version="struct(doc_id, unhex(sha2(text, 256)) AS content)"
    )
    versions = read(spark, data_dir, "documents").select(*version_key, "text")
    scan_results = scan_versions(
        versions, ["version"], scratch_location(spark, "ledger")
    )
    doc_findings = versions.select("version").join(scan_results, "version")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> str:
        return f"filter(findings, f -> array_contains({literal(kinds)}, f.kind))"

    def format_findings(findings_expr: str) -> str:
        spans_expr = (
            f"transform({findings_expr}, f -> concat_ws(':', f.kind, f.start, f.end))"
        )
        return f"array_join({spans_expr}, ',')"

    return doc_findings.select(
        "version.doc_id",
        *aliased_columns(
            **{
                f"n_{kind}": f"bigint(size({filter_findings(kind)}))"
                for kind in base_kinds
            }
        ),
        *aliased_columns(
            base_sha256=f"sha2({format_findings(filter_findings(*base_kinds))}, 256)",
            spans=format_findings("findings"),
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to models trained on rule-labelled URLs."""
    return filter_urls(read(spark, data_dir, "pages"), URL_RULES)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML with minimum-cost role repairs, and report the edits."""
    return format_conversations(read(spark, data_dir, "conversations"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    predictions = classify_toxicity(
        read(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        *aliased_columns(
            held_out=HELD_OUT,
            score="score",
            predicted=as_flag(f"score >= {TOXIC_SCORE}D"),
        ),
        "threshold",
        "rejected",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a similarity threshold of 0.75."""
    return group_near_duplicates(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one vector in a hundred, find the ten nearest neighbours by integer inner product."""
    vectors = quantize(read(spark, data_dir, "embeddings"), VECTOR_SCALE)
    return top_k(vectors.filter(IS_SEARCHED_FOR), vectors, N_NEIGHBOURS)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and position in the packed 1,024-token sequences."""
    pieces = _tokenize_documents(documents, tokenizer_dir)
    piece_metadata = pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return pack_pieces(piece_metadata, SEQUENCE_TOKENS)


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences that ``packing_manifest`` describes, with their token IDs."""
    return assemble_sequences(
        pack_pieces(_tokenize_documents(documents, tokenizer_dir), SEQUENCE_TOKENS)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(read(spark, data_dir, "documents"))


def _tokenize_documents(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
