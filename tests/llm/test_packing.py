import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text
from tillwatch.llm.configuration_lp import plan_bins, solve_relaxation
from tillwatch.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillwatch.llm.tokens import TextEncoder


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    fragments = [*"ab Z.,!?:;'1 \n\t\r\x00\x1f\x7f\x85é×€😀中\u00a0\u2003\u3000\ufeff"]
    fragments += ["'s", "<|endoftext|>"]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    for batch in (
        pa.array(texts),
        pa.array(texts)[7:20],
        pa.array(texts)[:2],
        pa.array(texts)[:0],
    ):
        batch_texts = batch.fill_null("").to_pylist()
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch_texts
        ]
        assert [ids.tolist() for ids in encoder.encode(batch)] == expected


def test_lp_outperforms_best_fit_decreasing():
    demand = np.bincount([514, 258, 257, 253, 253], minlength=1025) * 6 * 10**9
    assert plan_bins(demand).total() == pytest.approx(9 * 10**9, rel=1e-4)


@pytest.mark.parametrize(
    "low, high, count", [(1, 257, 50), (1, 257, 20_000), (50, 130, 5000)]
)
def test_plan_packs_all_items_and_is_near_lower_bound(low, high, count):
    lengths = np.random.default_rng(0).integers(low, high, count)
    demand = np.bincount(lengths, minlength=257)
    plan = plan_bins(demand)
    assert Counter(n for bin_ in plan.elements() for n in bin_) == Counter(
        lengths.tolist()
    )
    assert max(map(sum, plan)) <= 256
    lower_bound = solve_relaxation(demand).lower_bound
    assert lower_bound - 1e-6 <= plan.total() <= 1.005 * lower_bound + 2


def test_documents_round_trip_through_packed_sequences(spark):
    texts = {n: random_text(n, n % 37) for n in range(200)}
    texts |= {
        200: None,
        201: random_text(0, 20_000),
        202: " a" * 63,
        203: " a" * 64,
        204: " a" * 63,
    }
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, texts), get_tokenizer_path(), 64, end_id=2),
        64,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    restored = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert restored == {
        n: [*tokenizer.encode(text or "").ids, 2] for n, text in texts.items()
    }
    n_tokens = sum(map(len, restored.values()))
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= n_tokens / 64 + 5


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_and_split(documents(spark, {}), get_tokenizer_path(), 64, end_id=2), 64
    ).isEmpty()
