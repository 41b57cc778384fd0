"""Allow or block pages using host and path rules and a URL blocklist.

Rules and blocklisted URLs become keys in a single lookup table. Each page generates a few candidate
keys: its canonical URL, and its host suffixes combined with its path prefixes. A Bloom filter drops
nearly all non-matching keys before the shuffle, and a hash join removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.bloom import build_filter
from aerotally.llm.frames import unique_column_name
from aerotally.workspace import materialize_with_metrics

URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# URL components that do not affect page identity: credentials, a www or mobile prefix, a default
# port; a trailing slash or index file; and tracking parameters.
HOST_STRIP_PATTERN = r"^(.*@)?((www|m)\.)?|\.?(:(80|443))?\z"
PATH_STRIP_PATTERN = r"/(index\.(html?|php))?\z"
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|ref|fbclid|gclid|msclkid)?(=|\z)"

MAX_BROADCAST_BYTES = 16 << 20


def extract_host(url: Column) -> Column:
    """Extract the text from after the first ``://`` to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Strip the scheme, fragment and redundant components, and sort the query parameters.

    Returns null if the URL has no host.
    """
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: ~p.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    host_and_path = F.concat(
        F.regexp_replace(extract_host(url), HOST_STRIP_PATTERN, ""),
        F.regexp_replace(extract_path(url), PATH_STRIP_PATTERN, ""),
    )
    return F.when(extract_host(url) != "", F.concat_ws("?", host_and_path, query))


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame, bits_per_key: float = 16
) -> DataFrame:
    """Add each row's ``host``, ``path``, matched ``rule``, ``verdict`` and ``listed`` flag.

    A rule (host, path, verdict) matches URLs on its host or any subdomain by path prefix. The
    longest matching rule takes precedence, and ties resolve to ``block``. If no rule matches, a
    page is blocked if its canonical URL equals that of a blocklist ``url``, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate pages
    get the same verdict. Rules and blocklist entries are deduplicated, and those containing a null
    never match.
    """
    entries, metrics = materialize_with_metrics(
        _build_lookup_entries(rules, blocklist),
        keys="count(*)",
        size="coalesce(sum(64 + 2 * octet_length(key)), 0)",
        depth="coalesce(max(depth), 0)",
        path_lengths="collect_set(path_length)",
    )
    keys = _lookup_keys(metrics["depth"], sorted(metrics["path_lengths"]))
    url = F.col("url")
    probes = pages.select(
        "url", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    probes = probes.where("host <> ''").select("url", F.explode(keys).alias("key"))

    bloom = build_filter(entries, "key", metrics["keys"], bits_per_key)
    join_hint = (
        "broadcast" if metrics["size"] <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )
    matches = bloom.possible_hits(probes, "key").join(entries.hint(join_hint), "key")

    temp_col = unique_column_name(pages, "decision")
    longest_match = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias(
        "longest"
    )
    is_listed = F.bool_or(F.col("rule").isNull()).alias("listed")
    decisions = (
        matches.groupBy("url")
        .agg(longest_match, is_listed)
        .select(F.struct("*").alias(temp_col))
    )
    decision = F.col(temp_col)
    output_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": decision["longest"]["rule"],
        "verdict": F.coalesce(decision["longest"]["verdict"], F.lit("allow")),
        "listed": F.coalesce(decision["listed"], F.lit(False)),
    }
    return (
        pages.join(decisions, url == decision["url"], "left")
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, group_index)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's lookup key. Canonical URLs never contain ``#``, so they cannot collide."""
    return F.concat(host, F.lit("#"), path)


def _build_lookup_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.col("path")
    rule_entries = rules.select(
        _rule_key(host, path).alias("key"),
        "verdict",
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
    )
    blocklist_entries = blocklist.select(
        canonicalize_url(F.col("url")).alias("key"), F.lit("block").alias("verdict")
    )
    entries = rule_entries.unionByName(blocklist_entries, allowMissingColumns=True)
    return entries.dropna(subset=["key", "verdict"]).distinct()


def _lookup_keys(depth: int, path_lengths: list[int]) -> Column:
    """Build a URL's candidate keys, limited to the host depth and path lengths the rules use."""
    host, path = F.col("host"), F.col("path")
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length(path)
    )

    def build_suffix_keys(suffix: Column) -> Column:
        return F.transform(lengths, lambda n: _rule_key(suffix, F.left(path, n)))

    suffixes = (
        F.substring_index(host, ".", -num_labels) for num_labels in range(1, depth + 1)
    )
    canonical_key = F.array(canonicalize_url(F.col("url")))
    return F.array_distinct(F.concat(canonical_key, *map(build_suffix_keys, suffixes)))
