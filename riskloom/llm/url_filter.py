"""Allow or block URLs by host and path rules, using an equi-join that scales to rule lists of any size.

Each URL is expanded into the (host suffix, path prefix) candidates that a rule could match. Candidates are joined to
the rules on a four-byte digest prefix. Matches are verified against the full digest, and the longest match wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import as_column
from riskloom.llm.frames import left_join_as_struct
from riskloom.runtime import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`, overwriting columns with those names.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path continues from
    there to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest rule wins, with ties broken by longer host, then block over allow. If no rule
    matches, `rule` is null and the verdict is `default`. A null rule path matches every path. Rules with no host, or
    with a verdict other than allow or block, are ignored. All pages are returned, including duplicates.
    """
    hashed_rules = materialize(_hash_rules(rules))
    host_depths, path_lengths = hashed_rules.agg(
        F.collect_set("host_labels"), F.collect_set("path_length")
    ).first()
    host, path = (
        F.coalesce(
            F.regexp_extract(as_column(url), _HOST_AND_PATH_PATTERN, group), F.lit("")
        )
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})

    # Truncate URLs to the longest host and path any rule can match, so a large site reduces to a few join keys.
    join_key = F.struct(
        F.substring_index("host", ".", -max(host_depths, default=1)).alias("host"),
        F.substring("path", 1, max(path_lengths, default=0)).alias("path"),
    )
    candidates = _build_candidate_digests(
        parsed.select(join_key.alias("key")).distinct(), host_depths, path_lengths
    )
    same_prefix = F.substring("digest", 1, prefix_bytes) == F.substring(
        "rule_digest", 1, prefix_bytes
    )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    best_matches = (
        candidates.join(hashed_rules, same_prefix)
        .groupBy("key")
        .agg(F.max(match_precedence).alias("winner"))
    )

    joined, match_column = left_join_as_struct(
        parsed,
        join_key,
        materialize(best_matches.select("key", "winner.rule", "winner.verdict")),
    )
    output_columns = {
        "rule": F.col(match_column)["rule"],
        "verdict": F.coalesce(F.col(match_column)["verdict"], F.lit(default)),
    }
    return joined.withColumns(output_columns).drop(match_column)


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    # The largest struct takes precedence. "block" sorts after "allow", so it wins ties.
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host"),
        "verdict",
        rule.alias("rule"),
    )
    return (
        rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _hash_host_and_path(host, path).alias("rule_digest"),
            precedence.alias("precedence"),
            F.size(F.split(host, r"\.")).alias("host_labels"),
            F.length(path).alias("path_length"),
        )
        .distinct()
    )


def _build_candidate_digests(
    url_keys: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return the `digest` of every (host suffix, path prefix) pair, at the depths and lengths used by the rules."""
    host, path = F.col("key.host"), F.col("key.path")
    suffixes = F.transform(
        _sorted_int_array(host_depths),
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    prefixes = F.transform(
        _sorted_int_array(path_lengths), lambda length: F.left(path, length)
    )
    return (
        url_keys.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("prefix", F.explode(F.array_distinct(prefixes)))
        .select(
            "key", _hash_host_and_path(F.col("suffix"), F.col("prefix")).alias("digest")
        )
    )


def _hash_host_and_path(host: Column, path: Column) -> Column:
    """Return the SHA-256 of `host#path`. The `#` delimiter is safe because a URL's host and path cannot contain it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _sorted_int_array(values: list[int]) -> Column:
    return F.lit(sorted(values)).cast("array<int>")
