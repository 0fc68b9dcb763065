"""Parse and normalize URLs, and match them against allow and block rules."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.errors import InvalidArgumentError
from candlemill.llm.frames import let, sanitize_text
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize_as_table

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

# Query parameters used only to track the traffic source.
_TRACKING_PARAMETER_PATTERN = r"\A(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Parts that can be stripped without changing the host: credentials, a trailing dot and a default port.
_HOST_CLEANUP_PATTERN = r"(?s)\A.*@|\.?(:(80|443)?)?\z"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Characters that are equivalent to their percent-encoded form (RFC 3986).
_UNRESERVED_CHAR_PATTERN = "[A-Za-z0-9._~-]"


def extract_host(url: str) -> Column:
    """Return the ASCII-lowercased text after the first ``://``, up to ``/``, ``?`` or ``#``; empty if no ``://``."""
    return _ascii_lower(F.regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: str) -> Column:
    """Return the path: the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 2)


def normalize_url(url: str) -> Column:
    """Map URLs that differ only in scheme, credentials, default port, tracking parameters or fragment to one form.

    Unnecessary percent-encoding and ``.`` and ``..`` segments are also resolved, so that ``/%65n/`` and ``/a/../en/``
    cannot bypass a rule for ``/en/``. Returns null for a URL without a host.
    """
    host = F.regexp_replace(extract_host(url), _HOST_CLEANUP_PATTERN, "")
    path = let(
        let(extract_path(url), _normalize_percent_encoding), _remove_dot_segments
    )
    query_params = F.split(
        let(
            F.regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, 3),
            _normalize_percent_encoding,
        ),
        "&",
    )
    query = F.array_join(
        F.filter(
            query_params,
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
        ),
        "&",
    )
    base_url = F.concat(
        F.lit("https://"), host, F.when(path == "", "/").otherwise(path)
    )
    return F.when(host != "", F.concat_ws("?", base_url, F.nullif(query, F.lit(""))))


def find_longest_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``action`` for each URL that matches at least one rule.

    A rule has a ``host``, a ``path`` and an ``action`` ('allow' or 'block'). It matches URLs on its host or any
    subdomain whose path starts with the rule's path. The rule with the longest combined host and path takes
    precedence; ties go to the longer host, then to 'allow'. A null path is treated as empty and matches every path.
    A rule without a host matches nothing.

    This scales to any number of rules, even for a single host: each URL looks up only its own host suffixes, and its
    path prefixes at the lengths that occur in those hosts' rules.
    """
    rules, max_host_labels = _deduplicate_rules(rules)
    path_lengths_df = materialize_as_table(
        rules.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths"))
    )
    host_suffixes = f"array_distinct(transform(sequence(1, {max_host_labels}), n -> substring_index(host, '.', -n)))"
    parsed_df = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    host_matches_df = join_lookup(
        parsed_df.selectExpr("url", "path", f"explode({host_suffixes}) AS host"),
        path_lengths_df,
        ["host"],
    )
    path_prefixes = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    rule_matches_df = join_lookup(
        host_matches_df.selectExpr("url", "host", f"explode({path_prefixes}) AS path"),
        rules,
        ["host", "path"],
    )
    longest_match = F.expr(
        "max(struct(length(host || path), length(host), host || path AS rule, action)) AS longest"
    )
    return (
        rule_matches_df.groupBy("url")
        .agg(longest_match)
        .select("url", "longest.rule", "longest.action")
    )


def _deduplicate_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Return the rules deduplicated by host and path, and the maximum number of DNS labels in any host."""
    normalized_df = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "action",
    )
    all_actions_valid = F.expr(
        f"bool_and((action IN ('{ALLOW}', '{BLOCK}')) IS TRUE) AS is_known"
    )
    action = F.expr(f"if(bool_or(action = '{ALLOW}'), '{ALLOW}', '{BLOCK}') AS action")
    deduplicated_df = materialize_as_table(
        normalized_df.filter("host != ''")
        .groupBy("host", "path")
        .agg(action, all_actions_valid)
    )
    invalid_count, max_host_labels = deduplicated_df.selectExpr(
        "count_if(NOT is_known)", "max(size(split(host, '[.]')))"
    ).first()
    if invalid_count:
        raise InvalidArgumentError(
            f"{invalid_count} rules have an action other than '{ALLOW}' or '{BLOCK}'"
        )
    return deduplicated_df.drop("is_known"), max_host_labels or 1


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes, without double-decoding."""

    def normalize_escape(part: Column) -> Column:
        decoded_char = F.char(F.conv(part.substr(2, 2), 16, 10).cast("int"))
        replacement = F.when(
            decoded_char.rlike(_UNRESERVED_CHAR_PATTERN), decoded_char
        ).otherwise(F.upper(part.substr(1, 3)))
        return F.when(
            part.rlike(rf"\A{_PERCENT_ESCAPE_PATTERN}"),
            F.overlay(part, replacement, 1, 3),
        ).otherwise(part)

    parts = F.transform(
        F.split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape
    )
    return F.when(text.contains("%"), F.array_join(parts, "")).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments. The path is scanned right to left; each ``..`` drops one earlier segment."""

    def prepend_segment(acc: Column, segment: Column) -> Column:
        skip_count = acc["owed"] + F.when(segment == "..", 1).when(
            segment == ".", 0
        ).otherwise(-1)
        suffix = F.when(
            skip_count < 0, F.concat(F.lit("/"), segment, acc["rest"])
        ).otherwise(acc["rest"])
        return F.struct(
            F.greatest(skip_count, F.lit(0)).alias("owed"), suffix.alias("rest")
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    resolved = F.aggregate(
        F.reverse(segments), F.expr("struct(0 AS owed, '' AS rest)"), prepend_segment
    )["rest"]
    return F.when(path.rlike(r"/\.\.?(/|\z)"), resolved).otherwise(path)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
