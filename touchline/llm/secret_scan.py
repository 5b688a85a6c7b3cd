"""Detect and redact credentials, including multi-part credentials, using only Spark SQL."""

from collections import defaultdict
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from touchline.llm.rows import (
    to_internal_columns,
    restore_original_columns,
    with_row_key,
)
from touchline.operators.groups import join_group_summary
from touchline.session import materialize_step

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200


class SecretRule(NamedTuple):
    """A regex rule that detects one part of a credential.

    A match is valid if its capture ``group`` has at least ``least`` characters. Strong matches are
    always reported, weak matches only near a complementary part. ``hint`` is a cheaper prefilter
    regex that must match every text the rule matches.
    """

    kind: str
    role: str | None
    strong: bool
    pattern: str
    group: int = 0
    least: int = 0
    hint: str | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_STRONG_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_NAMES = "pwd|passphrase|pass|pin|auth|key"
# A URL may contain all three parts, as in scheme://user:password@host.
_URL_SCHEME = r"[a-z][a-z0-9+]{1,15}://"
_URL_USER = r"[\w.%+-]{0,64}"
_URL_PASSWORD = r"""[^\s@/?#"]{1,256}"""
_URL_CREDENTIALS = f"{_URL_USER}:{_URL_PASSWORD}@"
_PLAIN_HOST_PREFIX = rf"(?:{_URL_SCHEME}|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})(?!(?:{_URL_SCHEME})?{_URL_CREDENTIALS})"
# ":" and "=" are far rarer than letters, so match them first, then look behind for a key name (or spaces that may
# follow one) or ahead for URL credentials.
_SECRET_PREFILTER = rf"""[:=](?:(?<=(?:(?i:{_STRONG_NAMES}|{_WEAK_NAMES})["']?\x20?|\x20\x20)[:=])|//{_URL_CREDENTIALS})"""
# Skip to the last separator in the next 20 characters until there is none, instead of retrying at every position.
_LONG_TOKEN_PREFILTER = r"\A(?s:.{0,19}[^\w+/])*+[\w+/]{20}"
RULES = (
    SecretRule(
        "assign",
        SECRET,
        True,
        rf"(?i)({_STRONG_NAMES}){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
        _SECRET_PREFILTER,
    ),
    SecretRule(
        "access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}", hint=_LONG_TOKEN_PREFILTER
    ),
    SecretRule("hex", SECRET, True, r"[0-9a-f]{24,}", hint=_LONG_TOKEN_PREFILTER),
    SecretRule(
        "linked_id",
        IDENTIFIER,
        False,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}[\w@.-]{{3,}}",
    ),
    SecretRule(
        "linked_secret",
        SECRET,
        False,
        rf"""(?i)(?<![a-z])(?:{_WEAK_NAMES}){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        hint=_SECRET_PREFILTER,
    ),
    SecretRule(
        "linked_user", IDENTIFIER, False, rf"(?<=://)(?={_URL_CREDENTIALS})[^:]+"
    ),
    SecretRule(
        "linked_password",
        SECRET,
        False,
        rf"(?<=:)(?<=://{_URL_USER}:){_URL_PASSWORD}(?=@)",
        hint=_SECRET_PREFILTER,
    ),
    # A long run of base64 characters with a digit, an uppercase letter and a lowercase letter.
    SecretRule(
        "linked_key",
        SECRET,
        False,
        r"(?<![\w+/])(?=[\w+/]{20})(?=[\w+/]*\d)(?=[\w+/]*[A-Z])(?=[\w+/]*[a-z])[\w+/]+={0,2}",
        hint=_LONG_TOKEN_PREFILTER,
    ),
    SecretRule(
        "linked_endpoint",
        ENDPOINT,
        False,
        rf"(?i)(?<![a-z0-9])(?:{_PLAIN_HOST_PREFIX}|(?<=@)(?<=://{_URL_CREDENTIALS}))[\w.:@/%-]*\w",
    ),
)
# A blank line or a section header such as [staging] starts a new scope.
_SCOPE_BOUNDARY_RULE = SecretRule(
    "scope", None, False, r"\n[\x20\t\r]*(?:\n|\[[^\]\n]{1,80}\])"
)
_ROW_KEY_COLUMNS = ["doc_id", "row_key"]
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, strong: boolean>>"


def scan_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` (kind, start, end, strong) of its credentials.

    Each rule yields its leftmost non-overlapping matches. A weak match is reported if there is a
    non-overlapping complementary match within ``max_distance`` characters in the same paragraph or
    section: a secret complements an identifier or an endpoint, and vice versa. Spans are measured
    in code points, are end-exclusive, and are sorted by start and then by order in ``RULES``.

    Null or empty text has no spans, and long text is never truncated. Rows with a null or
    duplicate id each get the spans of their own text. Other columns are ignored regardless of
    name, and empty input returns no rows.
    """
    keyed_df = with_row_key(docs.select("doc_id", "text"))
    joined_df = join_group_summary(
        keyed_df.select(*_ROW_KEY_COLUMNS),
        _collect_spans_by_row(keyed_df, max_distance),
        _ROW_KEY_COLUMNS,
        "left",
    )
    return joined_df.select(
        "doc_id", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each contiguous range of characters reported by ``scan_secrets`` with ``mask``.

    No rows are dropped. Texts without findings, including nulls, and all other columns are unchanged.
    """
    keyed_df = with_row_key(to_internal_columns(docs))
    spans_df = materialize_step(_collect_spans_by_row(keyed_df, max_distance))
    redacted_text = when(col("spans").isNull(), col("text")).otherwise(
        _mask_spans(col("text"), col("spans"), mask)
    )
    return restore_original_columns(
        join_group_summary(keyed_df, spans_df, _ROW_KEY_COLUMNS, "left").withColumn(
            "text", redacted_text
        ),
        docs,
    )


def _collect_spans_by_row(keyed_df: DataFrame, max_distance: int) -> DataFrame:
    matches_df = materialize_step(_extract_rule_matches(keyed_df))
    findings_df = matches_df.filter("strong").unionByName(
        _find_linked_weak_matches(matches_df, max_distance)
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "rule", "kind", "end", "strong"))
    )
    fields = ("kind", "start", "end", "strong")
    spans = transform(
        sorted_spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )
    return findings_df.groupBy(*_ROW_KEY_COLUMNS).agg(
        spans.cast(_SPANS_TYPE).alias("spans")
    )


def _may_contain_secret(text: Column) -> Column:
    """Check whether the text matches a strong or secret-role rule, a precondition for any finding."""
    patterns_by_prefilter = defaultdict(list)
    for rule in RULES:
        if rule.strong or rule.role == SECRET:
            patterns_by_prefilter[rule.hint or ""].append(f"(?:{rule.pattern})")
    return reduce(
        or_,
        (
            text.rlike(prefilter) & text.rlike("|".join(patterns))
            for prefilter, patterns in patterns_by_prefilter.items()
        ),
    )


def _extract_rule_matches(keyed_df: DataFrame) -> DataFrame:
    """Return one row per rule match, with its span and scope."""
    candidates_df = (
        keyed_df.filter(_may_contain_secret(col("text")))
        .select(*_ROW_KEY_COLUMNS, "text")
        .distinct()
    )
    matches_by_rule = array(
        *(
            _matches(rule_index, rule)
            for rule_index, rule in enumerate((*RULES, _SCOPE_BOUNDARY_RULE))
        )
    )
    matches_df = candidates_df.select(
        *_ROW_KEY_COLUMNS, inline(matches_by_rule)
    ).selectExpr(
        *_ROW_KEY_COLUMNS,
        "rule",
        "kind",
        "role",
        "strong",
        "posexplode(matches) AS (place, found)",
    )
    cumulative_window = (
        Window.partitionBy(*_ROW_KEY_COLUMNS, "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans_df = (
        matches_df.repartition(*_ROW_KEY_COLUMNS)
        .withColumn(
            "end", F.sum(col("found.gap") + col("found.size")).over(cumulative_window)
        )
        .withColumn("start", col("end") - col("found.size"))
        .filter("found.size IS NOT NULL AND found.short IS NOT TRUE")
    )
    scope_id = count_if(col("role").isNull()).over(
        Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("start")
    )
    return (
        spans_df.withColumn("scope", scope_id)
        .filter("role IS NOT NULL")
        .drop("place", "found")
    )


def _matches(rule_index: int, rule: SecretRule) -> Column:
    """Build a struct of rule metadata with each match's length and preceding gap, as SQL gives no match offsets."""

    def get_match_lengths(group: int) -> Column:
        return transform(
            regexp_extract_all("text", lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    gap_lengths = transform(split("text", rule.pattern, -1), lambda gap: F.length(gap))
    group_lengths = (
        get_match_lengths(rule.group) if rule.least else array().cast("array<int>")
    )
    is_too_short = transform(group_lengths, lambda length: length < rule.least)
    return struct(
        lit(rule_index).alias("rule"),
        lit(rule.kind).alias("kind"),
        lit(rule.role).cast("string").alias("role"),
        lit(rule.strong).alias("strong"),
        arrays_zip(
            gap_lengths.alias("gap"),
            get_match_lengths(0).alias("size"),
            is_too_short.alias("short"),
        ).alias("matches"),
    )


def _find_linked_weak_matches(matches_df: DataFrame, max_distance: int) -> DataFrame:
    """Return weak matches near a complementary match, using a range join run as an equi-join on offset bins."""
    bin_size = max(max_distance, 1)

    def explode_into_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_expr = f"sequence(greatest(start - {margin}, 0) DIV {bin_size}, (end + {margin}) DIV {bin_size})"
        return df.withColumn("stretch", explode(expr(bins_expr)))

    weak_df = explode_into_bins(matches_df.filter("NOT strong"), max_distance).alias(
        "weak"
    )
    other_df = explode_into_bins(matches_df, 0).alias("other")
    join_condition = expr(f"""
        weak.doc_id <=> other.doc_id AND weak.row_key = other.row_key
        AND weak.scope = other.scope AND weak.stretch = other.stretch
        AND (weak.role = '{SECRET}') != (other.role = '{SECRET}')
        AND greatest(weak.start - other.end, other.start - weak.end) BETWEEN 0 AND {max_distance}
    """)
    return (
        weak_df.join(other_df, join_condition, "left_semi").drop("stretch").distinct()
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping or adjacent spans with a single mask.

    With starts and ends sorted independently, a range is unmasked if and only if it lies between
    end n and start n + 1.
    """
    ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    starts = array_append(spans["start"], F.length(text).cast("long") + 1)
    gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("start"), (start - end).alias("size")),
    )
    unmasked_ranges = F.filter(
        gaps, lambda gap, index: (gap["size"] > 0) | (index == 0)
    )

    def extract_unmasked_segments(characters: Column) -> Column:
        return transform(
            unmasked_ranges,
            lambda gap: array_join(
                F.slice(
                    characters, gap["start"].cast("int") + 1, gap["size"].cast("int")
                ),
                "",
            ),
        )

    # Splitting into characters once and slicing takes linear time; ``substring`` would rescan the text for each gap.
    return array_join(
        flatten(transform(array(split(text, "")), extract_unmasked_segments)), mask
    )
