import re
from itertools import combinations

import pytest

from tests.llm.support import (
    collect_by_key,
    documents,
    create_df,
    random_words,
    random_text,
)
from tillwatch import settings
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.phrase_index import build_index, find_phrases

ITEMS = "item_id long, text string"
PHRASES = "phrase_id long, words array<string>"


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_expected_overlap(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_ids)


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_contamination_matches_brute_force(spark, at, configure, may_broadcast):
    if not may_broadcast:
        configure({settings.SMALL_INPUT_BYTES: 0, settings.BROADCAST_BYTES: 0})
    item = random_words(1, 25)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (20, " ".join(item[5:17])),
        (3, "Élan, Vital!"),
        (4, "solo"),
        (5, "la " * 12),
        (6, "?!"),
        (7, None),
        (8, "words that no document has"),
    ]
    texts = {
        1: f"{random_text(2, 30)} {' '.join(item).upper()} {random_text(3, 5)}",
        2: ", ".join(item[:10]) + " gap " + "\n".join(item[12:]),
        3: " ".join(item[:9]),
        4: "Élan_VITAL élan vital solo",
        5: "la " * 9 + "x " + "la " * 40,
        6: None,
        7: "",
        8: f"{random_text(4, 60_000)} {' '.join(item[-10:])}",
        9: " ".join(reversed(item)),
    }
    index = build_index(documents(spark, texts), at("index"))
    result = collect_by_key(
        "doc_id", find_contamination(index, create_df(spark, items, ITEMS))
    )

    assert set(result) == set(texts)
    for doc_id, row in result.items():
        n_words, matched_positions, matched_ids = compute_expected_overlap(
            texts[doc_id], items
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            matched_ids,
        )
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            matched_positions
        )
        assert row.contaminated == bool(matched_positions)


def test_proximity_search_matches_ordered_words_within_slop(spark, at):
    texts = {n: random_text(n, 14, vocabulary=5) for n in range(30)}
    phrases = [(n, random_words(100 + n, 1 + n % 4, vocabulary=5)) for n in range(12)]
    index = build_index(documents(spark, texts), at("index"))
    matches = find_phrases(index, create_df(spark, phrases, PHRASES), slop=2)
    matches = {tuple(match) for match in matches.collect()}

    valid_matches = {
        (doc_id, phrase_id, positions[0], positions[-1] + 1, gaps)
        for doc_id, text in texts.items()
        for phrase_id, phrase in phrases
        for positions in combinations(range(14), len(phrase))
        if (gaps := positions[-1] + 1 - positions[0] - len(phrase)) <= 2
        and [text.split()[pos] for pos in positions] == phrase
    }
    assert (
        {match for match in valid_matches if match[-1] == 0} <= matches <= valid_matches
    )
    assert {match[:2] for match in matches} == {match[:2] for match in valid_matches}


@pytest.mark.parametrize("slop", [0, 3])
def test_finds_phrase_at_any_offset(spark, at, slop):
    texts = {
        n: "a " * n + "b a " + "x " * slop + "rare a b" + " b" * 3 for n in range(140)
    }
    phrase = ["b", "a", "rare", "a", "b"]
    phrases = [
        (1, phrase),
        (2, phrase),
        (None, phrase),
        (3, []),
        (4, None),
        (5, ["rare", None]),
    ]
    index = build_index(documents(spark, texts | {200: None, 201: ""}), at("index"))
    matches_df = find_phrases(index, create_df(spark, phrases, PHRASES), slop)
    assert sorted(map(tuple, matches_df.collect())) == [
        (n, phrase_id, n, n + 5 + slop, slop) for n in texts for phrase_id in (1, 2)
    ]


def count_shuffled_rows(plan):
    """Return the total shuffle records written by the exchanges of an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_candidates_are_not_shuffled_once_per_word(spark, at, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    item = random_words(1, 40)
    phrases = [(n, item[n : n + 20]) for n in range(21)]
    index = build_index(
        documents(spark, dict.fromkeys(range(30), " ".join(item))), at("index")
    )
    matches_df = find_phrases(index, create_df(spark, phrases, PHRASES))
    assert len(matches_df.collect()) == 30 * 21
    assert (
        0
        < count_shuffled_rows(matches_df._jdf.queryExecution().executedPlan())
        < 30 * 21 * 10
    )


def test_empty_input_returns_no_rows(spark, at):
    index = build_index(documents(spark, {}), at("index"))
    assert find_contamination(index, create_df(spark, [], ITEMS)).isEmpty()
