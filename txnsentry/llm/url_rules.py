"""Allow or block URLs by host and path rules, using hash prefix lookups.

Each URL is expanded into the (host suffix, path prefix) expressions that a rule could match. These are equi-joined
to the rules on a short SHA-256 prefix, matches are verified against the full digest, and the longest verified rule
takes precedence. The rules table can be any size. Everything runs as built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sha2,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    translate,
    trim,
    url_decode,
    when,
)

from txnsentry.errors import InputError, require_columns
from txnsentry.llm.rows import let, lookup_join, select_aliased, unused_column_name
from txnsentry.workspace import materialize

RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lowercasing A-Z. Empty if absent."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the text after the host up to ``?``, ``#`` or the end. Empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def canonical_host(url: Column) -> Column:
    """Return the percent-decoded ``url_host`` without userinfo, port, or repeated, leading and trailing dots."""
    hostname = regexp_replace(
        substring_index(url_host(_normalize_url(url)), "@", -1), r":[0-9]*+\z", ""
    )
    normalized_host = regexp_replace(_percent_decode(hostname), r"\.++", ".")
    return translate(
        btrim(normalized_host, lit(".")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def canonical_path(url: Column) -> Column:
    """Return the percent-decoded ``url_path`` with slashes collapsed and '.' and '..' resolved, or '/' if empty."""

    def prepend_segment(acc: Column, segment: Column) -> Column:
        levels_up, path = acc["n_up"], acc["path"]
        next_path = when((segment == "..") | (levels_up > 0), path).otherwise(
            concat(lit("/"), segment, path)
        )
        next_levels_up = when(segment == "..", levels_up + 1).otherwise(
            greatest(levels_up - 1, lit(0))
        )
        return struct(next_levels_up.alias("n_up"), next_path.alias("path"))

    def resolve_dot_segments(segments: Column) -> Column:
        reversed_segments = reverse(
            F.filter(segments, lambda segment: ~segment.isin("", "."))
        )
        path = aggregate(
            reversed_segments,
            struct(lit(0).alias("n_up"), lit("").alias("path")),
            prepend_segment,
        )["path"]
        return concat(
            path, when(element_at(segments, -1).isin("", ".", ".."), "/").otherwise("")
        )

    return let(
        split(_percent_decode(url_path(_normalize_url(url))), "/"), resolve_dot_segments
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    canonical: bool = False,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule`` and its ``verdict``.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's. Precedence
    goes to the longest rule, then the longer host, then block over allow. If no rule matches, as for a null or
    malformed URL, ``rule`` is null and the verdict is ``default``. Rules without a host or verdict are ignored, and a
    null path is treated as empty. Duplicate rows are preserved, and the four columns overwrite any with the same name.
    Empty input returns an empty result.

    URLs are matched as written. With ``canonical``, their ``canonical_host`` and ``canonical_path`` are matched
    instead, so a port or percent-encoded letter cannot bypass a rule; the rules must then be in canonical form too.
    """
    require_columns(pages.columns, ["url"])
    if not 1 <= prefix_bytes <= 7:
        raise InputError("prefix_bytes must lie between 1 and 7")
    rule_index = materialize(_index_rules(rules, prefix_bytes))
    host_depths, path_lengths, n_invalid_verdicts = rule_index.agg(
        collect_set("depth"),
        collect_set("path_length"),
        count_if(~col("verdict").isin(ALLOW, BLOCK)),
    ).first()
    if n_invalid_verdicts:
        raise InputError(f"a rule's verdict must be '{ALLOW}' or '{BLOCK}'")

    extract_host, extract_path = (
        (canonical_host, canonical_path) if canonical else (url_host, url_path)
    )
    parsed_pages = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    # Rules depend only on this host suffix and path prefix, so URLs sharing them are evaluated once, even on hot hosts.
    join_keys = {
        "host_end": substring_index("host", ".", -max(host_depths, default=1)),
        "path_start": substring("path", 1, max(path_lengths, default=0)),
    }
    expressions = _expand_url_expressions(
        select_aliased(parsed_pages, join_keys).distinct(),
        host_depths,
        path_lengths,
        prefix_bytes,
    )
    matches = expressions.join(rule_index, "hash_prefix").filter(
        startswith("digest", "rule_digest")
    )
    precedence = struct(
        length("rule"), "depth", col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = matches.groupBy(*join_keys).agg(F.max(precedence).alias("best"))

    match_column = unused_column_name(parsed_pages, "winner")
    joined = lookup_join(
        parsed_pages,
        join_keys,
        materialize(best_matches.select(*join_keys, "best.rule", "best.verdict")),
        match_column,
    )
    result_columns = {
        "rule": col(match_column)["rule"],
        "verdict": coalesce(col(match_column)["verdict"], lit(default)),
    }
    return joined.withColumns(result_columns).drop(match_column)


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    path = coalesce("path", lit(""))
    valid_rules = rules.filter((col("host") != "") & col("verdict").isNotNull())
    hashed_rules = valid_rules.select(
        "verdict",
        concat(host, path).alias("rule"),
        _host_depth(host).alias("depth"),
        length(path).alias("path_length"),
        _digest(host, path).alias("rule_digest"),
    )
    return hashed_rules.distinct().withColumn(
        "hash_prefix", _hash_prefix("rule_digest", prefix_bytes)
    )


def _expand_url_expressions(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int], prefix_bytes: int
) -> DataFrame:
    """Explode each URL into one row per expression, limited to the host depths and path lengths used by the rules."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return let(
            max_size,
            lambda limit: F.filter(
                lit(sorted(sizes)).cast("array<int>"), lambda size: size <= limit
            ),
        )

    suffixes = urls.withColumn(
        "n_labels", explode(filter_sizes(host_depths, _host_depth(col("host_end"))))
    )
    expressions = suffixes.withColumn(
        "n_chars", explode(filter_sizes(path_lengths, length("path_start")))
    )
    digest = _digest(
        expr("substring_index(host_end, '.', -n_labels)"), left("path_start", "n_chars")
    )
    hashed_expressions = expressions.select(*urls.columns, digest.alias("digest"))
    return hashed_expressions.withColumn(
        "hash_prefix", _hash_prefix("digest", prefix_bytes)
    )


def _normalize_url(url: Column) -> Column:
    """Convert backslashes to slashes, remove tabs and line breaks, and trim surrounding spaces, as browsers do."""
    return trim(translate(url, "\\\t\n\r", "/"))


def _percent_decode(component: Column) -> Column:
    """Decode percent escapes once, preserving '+' and any '%' that does not start a valid escape."""
    well_formed = regexp_replace(component, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(well_formed, lit("+"), lit("%2B")))


def _host_depth(host: Column) -> Column:
    return F.size(split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    # Neither the host nor the path of a URL can contain '#', so it is an unambiguous delimiter.
    return sha2(concat(host, lit("#"), path), 256)


def _hash_prefix(digest_column: str, n_bytes: int) -> Column:
    return conv(substring(digest_column, 1, 2 * n_bytes), 16, 10).cast("bigint")
