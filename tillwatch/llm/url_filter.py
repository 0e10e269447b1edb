"""Classify URLs by rules, falling back to two character-level language models.

One model is trained on accepted URLs and the other on rejected URLs. Both are variable-order Markov
models: contexts below a minimum support are pruned, and Witten-Bell smoothing interpolates with
lower orders. A URL's score is its log-likelihood ratio per character. The models are stored as
tables that grow with the data, and all steps use the DataFrame API.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct, when

from tillwatch.functions.sql import aliased_columns, parse_expressions
from tillwatch.llm.relational import ascii_lower, join_lookup
from tillwatch.operators.sizing import materialize_compacted
from tillwatch.operators.windows import over
from tillwatch.sources.scratch import materialize

_CLASS_PREDICATES = {"accepted": "NOT rejected", "rejected": "rejected"}
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# Sum log-likelihoods as fixed-point integers so that summation order cannot change a verdict.
_FIXED_POINT_SCALE = 1_000_000
_THRESHOLD_STEP = 0.001


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    host: str
    path: str
    blocks: bool

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModels:
    """Language models for accepted and rejected URLs.

    P(character | context) = share + escape * P(character | shorter context). ``shares`` has one
    row per context and next character; ``escapes`` has one row per context.
    """

    shares: DataFrame
    escapes: DataFrame
    max_order: int

    def score(self, urls: DataFrame) -> DataFrame:
        """Return ``url_id`` and ``score`` for distinct URLs. Positive scores favour rejection.

        Each distinct n-gram is evaluated once, regardless of how many URLs contain it.
        """
        ngrams = urls.select("url_id", _char_ngrams(self.max_order))
        scored = join_lookup(
            ngrams,
            self._log_ratios(ngrams.select("gram").distinct()),
            ["gram"],
            "inner",
        )
        return scored.groupBy("url_id").agg(
            *aliased_columns(score=f"sum(log_ratio) / count(*) / {_FIXED_POINT_SCALE}")
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        suffixes = _with_suffixes(ngrams, self.max_order)
        suffixes = join_lookup(
            join_lookup(suffixes, self.shares, ["suffix"]), self.escapes, ["context"]
        )
        step_struct = "(n_context, accepted_share, accepted_escape, rejected_share, rejected_escape)"

        def build_likelihood_sql(model: str) -> str:
            smoothed = f"coalesce(step.{model}_share, 0) + coalesce(step.{model}_escape, 1) * shorter"
            return f"aggregate(steps, {_UNSEEN_CHAR_PROBABILITY}D, (shorter, step) -> {smoothed})"

        log_ratio = f"ln({build_likelihood_sql('rejected')} / {build_likelihood_sql('accepted')})"
        ngram_steps = suffixes.groupBy("gram").agg(
            *aliased_columns(steps=f"sort_array(collect_list({step_struct}))")
        )
        return ngram_steps.select(
            "gram",
            *aliased_columns(
                log_ratio=f"bigint(rint({_FIXED_POINT_SCALE} * {log_ratio}))"
            ),
        )


def fit_url_models(
    examples: DataFrame, max_order: int = 4, min_support: int = 3
) -> UrlModels:
    """Fit both models from n-gram counts over all ``examples`` (``url``, boolean ``rejected``).

    Contexts have up to ``max_order`` characters and must occur at least ``min_support`` times.
    """
    ngram_counts = (
        examples.select("rejected", _char_ngrams(max_order))
        .groupBy("gram")
        .agg(
            *aliased_columns(
                **{
                    f"n_{model}": f"count_if({predicate})"
                    for model, predicate in _CLASS_PREDICATES.items()
                }
            )
        )
    )
    suffix_counts = (
        _with_suffixes(ngram_counts, max_order)
        .groupBy("context", "suffix")
        .agg(
            *aliased_columns(
                **{f"n_{model}": f"sum(n_{model})" for model in _CLASS_PREDICATES}
            )
        )
    )
    # Each context has one row per next character, so these window partitions stay small.
    context_window = over(["context"])
    estimates = {"support": f"sum(n_accepted + n_rejected) {context_window}"}
    for model in _CLASS_PREDICATES:
        n_distinct_chars = f"count_if(n_{model} > 0) {context_window}"
        denominator = f"sum(n_{model}) {context_window} + {n_distinct_chars}"
        estimates[f"{model}_share"] = f"try_divide(n_{model}, {denominator})"
        estimates[f"{model}_escape"] = f"try_divide({n_distinct_chars}, {denominator})"
    probabilities = materialize_compacted(
        suffix_counts.withColumns(parse_expressions(**estimates)).filter(
            f"support >= {min_support}"
        )
    )
    return UrlModels(
        probabilities.select("suffix", "accepted_share", "rejected_share"),
        probabilities.select(
            "context", "accepted_escape", "rejected_escape"
        ).distinct(),
        max_order,
    )


def calibrate_threshold(holdout: DataFrame) -> float:
    """Return the ``score`` threshold that maximizes balanced accuracy for ``rejected``.

    The threshold lies midway between adjacent scores, and ties go to the highest threshold.
    Returns 0 if a class is missing or no threshold beats chance. The search uses a histogram of
    all scores, whose size depends only on the score range.
    """
    histogram = holdout.groupBy(
        *aliased_columns(bin=f"floor(score / {_THRESHOLD_STEP}D)")
    ).agg(
        *aliased_columns(
            **{
                f"n_{model}": f"count_if({predicate})"
                for model, predicate in _CLASS_PREDICATES.items()
            }
        )
    )
    bin_window = over([], ["bin"])
    accepted_cdf, rejected_cdf = (
        f"try_divide(sum(n_{model}) {bin_window}, sum(n_{model}) {over([])})"
        for model in _CLASS_PREDICATES
    )
    candidates = histogram.select(
        *aliased_columns(
            gain=f"{accepted_cdf} - {rejected_cdf}",
            threshold=f"(bin + 1 + lead(bin) {bin_window}) / 2 * {_THRESHOLD_STEP}D",
        )
    )
    best = (
        candidates.filter("gain > 0")
        .selectExpr("max(struct(gain, threshold)).threshold")
        .first()[0]
    )
    return best or 0.0


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Apply the longest matching rule to each URL.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``rejected``. The host runs from
    the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path runs
    from there to ``?`` or ``#``. Both are empty for a null URL (treated as an empty string) or a
    URL without ``://``. Blocking rules take precedence among rules of equal length. If no rule
    matches, ``rule`` and ``rejected`` are null.
    """
    host, path = (
        f"regexp_extract(url, '{_HOST_AND_PATH_PATTERN}', {group})" for group in (1, 2)
    )
    urls = pages.select("page_id", *aliased_columns(url="coalesce(url, '')"))
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.blocks).alias("rejected")),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.blocks), reverse=True
        )
    ]
    no_match = lit(None).cast("struct<rule: string, rejected: boolean>")
    return (
        urls.withColumns(parse_expressions(host=ascii_lower(host), path=path))
        .withColumn("ruling", coalesce(*rule_matches, no_match))
        .select("page_id", "url", "host", "path", "ruling.*")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_order: int = 4,
    calibration_folds: int = 5,
) -> DataFrame:
    """Classify every row of ``pages`` (``page_id``, ``url``), including duplicates.

    Distinct URLs that match a rule serve as labelled examples. One in ``calibration_folds`` is
    held out to calibrate the threshold, and the rest train the models. An unmatched URL is blocked
    if it scores above the threshold; it is always allowed if either model has no training data.

    Returns ``page_id``, then ``host``, ``path`` and ``rule`` as in ``apply_rules``, ``verdict``
    (``allow`` or ``block``), ``score`` and ``threshold`` (null unless both models were trained).
    """
    rule_results = materialize(
        apply_rules(pages, rules).withColumn("url_id", expr("unhex(md5(url))"))
    )
    is_holdout = expr(f"pmod(xxhash64(url), {calibration_folds}) = 0")
    urls = materialize_compacted(
        rule_results.select("url_id", "url", "rejected").distinct()
    )
    examples = urls.filter("rejected IS NOT NULL")

    training = examples.filter(~is_holdout)
    scores = materialize_compacted(fit_url_models(training, max_order).score(urls))
    threshold = None
    if training.selectExpr("bool_or(rejected) AND NOT bool_and(rejected)").first()[0]:
        threshold = calibrate_threshold(
            examples.filter(is_holdout).join(scores, "url_id")
        )

    verdict = "if(coalesce(rejected, score > threshold, false), 'block', 'allow')"
    return (
        join_lookup(rule_results, scores, ["url_id"])
        .withColumn("threshold", lit(threshold).cast("double"))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            *aliased_columns(verdict=verdict),
            "score",
            "threshold",
        )
    )


def _char_ngrams(max_order: int) -> Column:
    """Explode ``url``, padded with start and end markers, into ``max_order + 1``-grams."""
    padded = f"concat(repeat(char(2), {max_order}), url, char(3))"
    ngram_pattern = f"(?s)(?=(.{{{max_order + 1}}}))."
    return expr(f"explode(regexp_extract_all({padded}, '{ngram_pattern}', 1)) AS gram")


def _with_suffixes(ngrams: DataFrame, max_order: int) -> DataFrame:
    """Emit a row per ``context`` length; ``suffix`` appends the n-gram's last character to it."""
    exploded = ngrams.withColumn(
        "n_context", expr(f"explode(sequence(0, {max_order}))")
    )
    suffix = "right(gram, n_context + 1)"
    return exploded.withColumns(
        parse_expressions(suffix=suffix, context=f"left({suffix}, n_context)")
    )
