import math
from collections import Counter, defaultdict

import pytest

from tests.llm.support import collect_by_key, create_df
from tillwatch.llm.queries import URL_RULES
from tillwatch.llm.url_filter import UrlRule, apply_rules, filter_urls, fit_url_models

PAGES_SCHEMA = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.com/en/A?x#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None),
        "x://É.net/fr/\n#/": ("É.net", "/fr/\n", "net/fr/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    matches = collect_by_key(
        "page_id",
        apply_rules(create_df(spark, enumerate(expected), PAGES_SCHEMA), URL_RULES),
    )
    assert [(r.host, r.path, r.rule) for _, r in sorted(matches.items())] == list(
        expected.values()
    )


def test_scores_match_reference_witten_bell_model(spark):
    examples = [(f"http://shop{n}.example/é😀{n * n}", n % 3 == 0) for n in range(40)]
    counts = {False: defaultdict(Counter), True: defaultdict(Counter)}

    def extract_ngrams(url):
        padded = f"\x02\x02\x02{url}\x03"
        return [
            ([padded[i - k : i] for k in range(4)], padded[i])
            for i in range(3, len(padded))
        ]

    for url, rejected in examples:
        for contexts, character in extract_ngrams(url):
            for context in contexts:
                counts[rejected][context][character] += 1

    def log_likelihood(label, contexts, character):
        prob = 1 / 256
        for context in contexts:
            char_counts = counts[label][context]
            if (
                char_counts
                and sum(
                    class_counts[context].total() for class_counts in counts.values()
                )
                >= 3
            ):
                prob = (char_counts[character] + len(char_counts) * prob) / (
                    char_counts.total() + len(char_counts)
                )
        return math.log(prob)

    urls = ["http://shop3.example/é😀9", "ftp://unseen", ""]
    models = fit_url_models(
        create_df(spark, examples, "url string, rejected boolean"), max_order=3
    )
    scores = collect_by_key(
        "url_id",
        models.score(create_df(spark, enumerate(urls), "url_id long, url string")),
    )
    for url_id, url in enumerate(urls):
        log_ratios = [
            log_likelihood(True, *ngram) - log_likelihood(False, *ngram)
            for ngram in extract_ngrams(url)
        ]
        assert scores[url_id].score == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )


def test_models_generalize_rules_to_unseen_hosts(spark):
    rules = [
        UrlRule("good.example", "/", blocks=False),
        UrlRule("bad.example", "/", blocks=True),
    ]
    urls = {f"http://good.example/library/essay-{n}": "allow" for n in range(100)}
    urls |= {f"http://bad.example/casino/jackpot-{n}": "block" for n in range(60)}
    urls |= {f"http://other.test/library/essay-{n}": "allow" for n in range(20)}
    urls |= {f"http://other.test/casino/jackpot-{n}": "block" for n in range(20)}
    urls |= {
        "http://good.example/casino/jackpot": "allow",
        "/casino/jackpot" * 5000: "block",
    }
    rows = [*enumerate(urls), (-1, None), (-1, None), (None, "")]
    result = filter_urls(create_df(spark, rows, PAGES_SCHEMA), rules).collect()

    verdicts = {row.page_id: row.verdict for row in result}
    assert len(result) == len(rows) and set(verdicts.values()) == {"allow", "block"}
    assert [verdicts[n] for n in range(len(urls))] == list(urls.values())


@pytest.mark.parametrize(
    "urls", [[], [*(f"http://a.net/es/{n}" for n in range(20)), "http://a.org"]]
)
def test_falls_back_to_rules_when_a_training_class_is_missing(spark, urls):
    result = filter_urls(
        create_df(spark, enumerate(urls), PAGES_SCHEMA), URL_RULES
    ).collect()
    assert len(result) == len(urls)
    assert all((row.verdict == "block") == (row.rule is not None) for row in result)
