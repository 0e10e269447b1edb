import random
from itertools import combinations

from tests.llm.support import collect_by_key, documents, random_words, random_text
from tillwatch.llm import near_duplicates
from tillwatch.llm.near_duplicates import SimilarityConfig, group_near_duplicates


def brute_force_components(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and group_ids[a] != group_ids[b]
            and 4 * overlap >= 3 * (len(left) + len(right) - overlap)
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return {
        n: (n, len(shingles[n]), group_id, group_id == n)
        for n, group_id in group_ids.items()
    }


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_across_tiles(spark):
    original = random_words(1, 300)
    passage = random_text(2, 60)
    chain_words = random_words(3, 900)
    long_doc = random_words(4, 50_000)
    texts = [
        *(apply_random_edits(original, n, n % 14) for n in range(150)),
        *(f"{passage} {random_text(100 + n, n % 40)}" for n in range(80)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 700, 20)),
        *[random_text(5, 40)] * 50,
        *(" ".join(random_words(6, size)) for size in (79, 104)),
        *(" ".join(random_words(7, size)) for size in (78, 104)),
        *(
            " ".join(long_doc),
            apply_random_edits(long_doc, 0, 500),
            " ".join(long_doc[:20_000]),
        ),
        *("Two Words", "two\twords\n", "two words more", "É", "é", "a\u00a0b", "a b"),
        *("la " * 5, "la " * 500, None, None, "", "", " \n"),
    ]
    random.Random(0).shuffle(texts)
    texts = {3 * n - 50: text for n, text in enumerate(texts)}
    result = collect_by_key(
        "doc_id", group_near_duplicates(documents(spark, texts), block_shingles=30_000)
    )
    assert {
        doc_id: tuple(row) for doc_id, row in result.items()
    } == brute_force_components(texts)


def test_prunes_templated_pages_that_cannot_be_near_duplicates(spark, monkeypatch):
    compared_ids = []
    original_compare = near_duplicates._compare_in_tiles

    def compare_spy(members_df, *args):
        compared_ids.append({row.doc_id for row in members_df.collect()})
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare_in_tiles", compare_spy)
    # The template has 300 shingles, so two pages match if they add at most 100 words in total.
    template = random_text(1, 304)
    body_words = random_words(2, 150)
    suffix_lengths = [*range(60, 180), *range(47, 57)]
    texts = {
        n: f"{template} {random_text(100 + n, size)}"
        for n, size in enumerate(suffix_lengths)
    }
    texts |= {
        200 + n: f"{template} {apply_random_edits(body_words, n, 2)}" for n in range(3)
    }
    result = collect_by_key(
        "doc_id", group_near_duplicates(documents(spark, texts), block_shingles=10_000)
    )

    assert {
        doc_id: tuple(row) for doc_id, row in result.items()
    } == brute_force_components(texts)
    assert {n for n, row in result.items() if not row.kept} == {
        *range(121, 127),
        201,
        202,
    }
    pivot_pass_ids, pairwise_pass_ids = compared_ids
    assert len(pivot_pass_ids) > 120 and len(pairwise_pass_ids) < 30


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, {})).isEmpty()


def test_lower_miss_rate_reduces_minimum_overlap():
    assert (
        1
        <= SimilarityConfig(miss_rate=1e-12).least_overlap
        < SimilarityConfig().least_overlap
        < 96
    )
