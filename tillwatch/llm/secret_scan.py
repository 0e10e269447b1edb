"""Incremental secret scanning over versioned texts, without rescanning identical content.

Each version of a text maps to a blob, addressed by the SHA-256 of its content. A ledger stores one
entry per scanned blob and rule version, with its findings. A run scans only the pairs missing from
the ledger, so a new version costs one scan and a changed rule costs one pass of that rule alone.
The ledger stores offsets, never the secrets themselves. This module uses only the DataFrame API.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from tillwatch.functions.sql import comma_separated, aliased_columns
from tillwatch.llm.relational import (
    PRECEDING_ROWS_FRAME,
    join_lookup,
    deduplicate_by_key,
)
from tillwatch.operators.sizing import materialize_compacted
from tillwatch.operators.windows import over
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Table


@dataclass(frozen=True)
class Rule:
    """A detection rule defined by a Java regex, matched left to right without overlap.

    Capture group ``group`` holds the secret and must end the match; use a lookahead for trailing
    context. Matches whose secret is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so an edited rule cannot reuse stale ledger entries."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Standard credential formats: PEM keys, JSON Web Tokens, bearer headers, passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        1,
        32,
    ),
    Rule("web_token", r"eyJh(?<![\w-]eyJh)[\w-]++\.eyJ[\w-]++\.[\w-]+"),
    Rule("bearer", r"Authorization: Bearer ([\w.~+/-]+=*)", group=1, min_length=16),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=4),
)

RULES = BASE_RULES + FORMAT_RULES

_BLOCK_CHARACTERS = 256


def scan_versions(
    versions: DataFrame,
    keys: Sequence[str],
    ledger_location: str,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger from ``versions`` and return the findings for each version.

    A version is a ``text`` identified by ``keys``, such as a path and a revision. Keys are
    deduplicated by ``deduplicate_by_key``, and null text is treated as empty. The result has one
    row per version: the keys, ``blob_id`` and ``findings``, an array of ``kind``, ``start`` and
    ``end`` (exclusive) with offsets in code points. Findings are sorted by start and then in the
    order of ``rules``; different kinds may overlap.

    The ledger append is atomic, so a failed run is safe to retry.
    """
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("a scan needs at least one rule")
    texts = deduplicate_by_key(versions.select(*keys, "text"), *keys).select(
        *aliased_columns(
            name=f"struct({comma_separated(keys)})", text="coalesce(text, '')"
        )
    )
    blob_refs = materialize(
        texts.select("name", *aliased_columns(blob_id="unhex(sha2(text, 256))"))
    )

    ledger = Table(versions.sparkSession, ledger_location)
    unscanned = materialize_compacted(_find_unscanned_blobs(blob_refs, ledger, rules))
    if not ledger.exists or not unscanned.isEmpty():
        ledger.append(
            _scan_blobs(join_lookup(texts, unscanned, ["name"], "inner"), rules)
        )

    scan_results = join_lookup(
        blob_refs, _get_current_findings(ledger.read(), rules), ["blob_id"]
    )
    return scan_results.select(
        "name.*",
        *aliased_columns(
            blob_id="lower(hex(blob_id))", findings="coalesce(findings, array())"
        ),
    )


def redact(
    versions: DataFrame,
    scan_results: DataFrame,
    keys: Sequence[str],
    placeholder: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the ``scan_versions`` findings in ``text`` with ``placeholder``, merging overlaps.

    ``versions`` must have unique keys. For redacted rows, ``length_column`` is set to the new
    character count. Everything else passes through unchanged.
    """
    findings = scan_results.select(
        *aliased_columns(name=f"struct({comma_separated(keys)})"), inline("findings")
    )
    max_prior_end_expr = (
        f"max(end) {over(['name'], ['start', 'end'], PRECEDING_ROWS_FRAME)}"
    )
    gap_expr = "struct(coalesce(reach, 0) AS start, start AS end)"
    gaps_expr = f"sort_array(collect_list({gap_expr}) FILTER (WHERE reach IS NULL OR start > reach))"
    clean_spans = findings.withColumn("reach", expr(max_prior_end_expr)).groupBy("name")
    clean_spans = clean_spans.agg(*aliased_columns(gaps=gaps_expr, tail="max(end) + 1"))

    clean_parts_expr = _extract_spans_expr("row.text", "gaps")
    redacted_text = array_join(
        expr(f"array_append({clean_parts_expr}, substring(row.text, tail))"),
        placeholder,
    )
    redacted_row = col("row").withField("text", col("redacted"))
    if length_column in versions.columns:
        length = F.length("redacted").cast(versions.schema[length_column].dataType)
        redacted_row = redacted_row.withField(length_column, length)
    keyed_rows = versions.select(
        *aliased_columns(name=f"struct({comma_separated(keys)})", row="struct(*)")
    )
    return (
        join_lookup(keyed_rows, clean_spans, ["name"])
        .withColumn("redacted", redacted_text)
        .select(
            inline(array(when(isnull("redacted"), col("row")).otherwise(redacted_row)))
        )
    )


def _extract_spans_expr(text_expr: str, spans_expr: str) -> str:
    """Return SQL that extracts an array of spans from a text, in time linear in both.

    ``substring`` scans from the start of its string, so each call is given only the blocks that
    its span overlaps. The outer ``transform`` ensures the text is split once for all spans.
    """
    block_size = _BLOCK_CHARACTERS
    blocks_expr = f"regexp_extract_all({text_expr}, '(?s).{{1,{block_size}}}+', 0)"
    indices_expr = (
        f"sequence(int(span.start DIV {block_size}), int(span.end DIV {block_size}))"
    )
    block_text_expr = f"array_join(transform({indices_expr}, n -> get(blocks, n)), '')"
    substring_expr = f"substring({block_text_expr}, span.start % {block_size} + 1, span.end - span.start)"
    return f"transform(array({blocks_expr}), blocks -> transform({spans_expr}, span -> {substring_expr}))[0]"


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: Table, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob's pending rule versions (``due``) and the key of one text with its content."""
    blobs = blob_refs.groupBy("blob_id").agg(*aliased_columns(name="min(name)"))
    rule_versions = lit([rule.version for rule in rules])
    if not ledger.exists:
        return blobs.withColumn("due", rule_versions)
    scanned = (
        ledger.read()
        .groupBy("blob_id")
        .agg(*aliased_columns(seen="collect_set(rule_version)"))
    )
    pending_versions = coalesce(array_except(rule_versions, "seen"), rule_versions)
    scan_status = blobs.join(scanned, "blob_id", "left").select(
        "blob_id", "name", pending_versions.alias("due")
    )
    return scan_status.filter("size(due) > 0")


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs and return ledger entries: ``blob_id``, ``rule_version``, ``spans`` (often empty)."""
    rule_results = [
        when(
            array_contains("due", rule.version),
            struct(
                lit(rule.version).alias("rule_version"),
                lit(rule.min_length).alias("min_length"),
                _match_lengths(rule).alias("matches"),
            ),
        )
        for rule in rules
    ]
    entry_keys = ["blob_id", "rule_version"]
    span_expr = "struct(end - hit.secret AS start, end)"
    return (
        blobs.select("blob_id", inline(array(*rule_results)))
        .filter("rule_version IS NOT NULL")
        .selectExpr(
            *entry_keys, "min_length", "posexplode_outer(matches) AS (match_no, hit)"
        )
        .withColumn(
            "end", expr(f"int(sum(hit.advance) {over(entry_keys, ['match_no'])})")
        )
        .groupBy(*entry_keys)
        .agg(
            *aliased_columns(
                spans=f"collect_list({span_expr}) FILTER (WHERE hit.secret >= min_length)"
            )
        )
    )


def _match_lengths(rule: Rule) -> Column:
    """Return each match's end offset relative to the previous match's end, and its secret length.

    Spark does not expose match offsets, so they are derived from the match and gap lengths.
    """
    matches, secrets = (
        regexp_extract_all("text", lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    gaps = split("text", rule.pattern)
    parts = arrays_zip(
        gaps.alias("gap"), matches.alias("whole"), secrets.alias("secret")
    )
    lengths = transform(
        parts,
        lambda part: struct(
            (F.length(part.gap) + F.length(part.whole)).alias("advance"),
            F.length(part.secret).alias("secret"),
        ),
    )
    return when(col("text").rlike(rule.pattern), lengths)


def _get_current_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the current rules' findings per blob, omitting blobs that have none."""
    rule_no = array_position(lit([rule.version for rule in rules]), col("rule_version"))
    kind = get(lit([rule.kind for rule in rules]), expr("int(rule_no) - 1"))
    sorted_expr = "sort_array(collect_list(struct(start, rule_no, kind, end)))"
    findings_expr = f"transform({sorted_expr}, f -> struct(f.kind AS kind, f.start AS start, f.end AS end))"
    return (
        entries.select("blob_id", rule_no.alias("rule_no"), inline("spans"))
        .filter("rule_no > 0")
        .withColumn("kind", kind)
        .groupBy("blob_id")
        .agg(*aliased_columns(findings=findings_expr))
    )
