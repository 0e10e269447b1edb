"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths is collected to the driver. ``configuration_lp`` turns it into
a plan of how many sequences hold each combination of lengths, and the pieces of each length are
assigned to the plan's slots in id order.
"""

import os
from collections import Counter
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.functions.sql import aliased_columns
from tillwatch.llm.batches import coalesce_batches, map_texts
from tillwatch.llm.configuration_lp import Configuration, plan_bins
from tillwatch.llm.relational import deduplicate_by_key, running_total
from tillwatch.llm.tokens import TextEncoder
from tillwatch.sources.scratch import materialize

# Encode in large batches, which have a higher share of repeated words.
_ENCODE_BATCH_BYTES = 32 << 20
_PIECES_PER_BATCH = 2048
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_seats",
    "first_sequence",
    "per_sequence",
    "offset",
)


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``doc_id``, ``text`` rows, append ``end_id`` and split into ``capacity``-sized pieces.

    Only a document's first piece can be shorter. Returns one row per piece: ``doc_id``, 0-based
    ``piece``, ``start`` (token offset in the document), ``length`` and ``ids`` as little-endian
    uint32 values. Null or empty text yields only ``end_id``, and invalid UTF-8 is replaced with
    U+FFFD. Document ids are deduplicated with ``deduplicate_by_key``.
    """
    texts = deduplicate_by_key(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"), "doc_id"
    )
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_definition)
        for batch in coalesce_batches(batches, _ENCODE_BATCH_BYTES):
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                token_ids = np.append(encoded, end_id).astype("<u4")
                boundaries = [
                    0,
                    *range(
                        len(token_ids) % capacity or capacity,
                        len(token_ids) + 1,
                        capacity,
                    ),
                ]
                for piece, (start, end) in enumerate(pairwise(boundaries)):
                    yield doc_id, piece, start, end - start, token_ids[
                        start:end
                    ].tobytes()

    def iter_piece_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pieces in batched(iter_pieces(batches), _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*pieces)), _PIECES_SCHEMA)

    return map_texts(texts, iter_piece_batches, from_arrow_schema(_PIECES_SCHEMA))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add contiguous, 0-based ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Requires ``doc_id``, ``piece`` and ``length`` columns; other columns are passed through.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    demand = np.zeros(capacity + 1, np.int64)
    length_bucket = aliased_columns(
        length=f"if(length BETWEEN 1 AND {capacity}, length, 0)"
    )
    for length, count in pieces.groupBy(*length_bucket).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces do not have 1 to {capacity} tokens")

    slots = pieces.sparkSession.createDataFrame(_build_slot_table(plan_bins(demand)))
    keyed_pieces = pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
    ranked = running_total(keyed_pieces, ["length"], ["doc_id", "piece"], "1", "rank")
    return (
        ranked.join(broadcast(slots), "length")
        .withColumn("seat", expr("rank - first_rank"))
        .where("seat >= 0 AND seat < n_seats")
        .select(
            "row.*",
            *aliased_columns(
                sequence_id="first_sequence + seat DIV per_sequence",
                offset="`offset` + seat % per_sequence * length",
            ),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return token ``ids`` per ``sequence_id``, with the ``pieces`` layout for attention masking."""
    content_agg = aliased_columns(
        content="sort_array(collect_list(struct(`offset`, length, doc_id, ids)))"
    )
    layout_expr = (
        "p -> struct(p.doc_id AS doc_id, p.offset AS `offset`, p.length AS length)"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(*content_agg)
        .select(
            "sequence_id",
            *aliased_columns(
                ids="aggregate(content.ids, binary(''), (done, ids) -> concat(done, ids))",
                pieces=f"transform(content, {layout_expr})",
            ),
        )
    )


def _build_slot_table(bins: Counter[Configuration]) -> pa.Table:
    """Build one row per configuration and distinct length. The capacity bounds the row count."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for configuration, n_sequences in sorted(bins.items()):
        offset = 0
        for length, copies in Counter(configuration).items():
            slot_range = (
                length,
                next_rank[length],
                copies * n_sequences,
                first_sequence,
                copies,
                offset,
            )
            rows.append(dict(zip(_SLOT_COLUMNS, slot_range)))
            next_rank[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
