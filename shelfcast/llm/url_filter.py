"""Apply host and path allowlists and blocklists to pages without joining pages to the rules.

Each URL expands to a few lookup keys: every host suffix combined with every path prefix. Bloom
filter cascades are built over all keys in the corpus, so lookups are exact and each task can
classify its pages locally. Pages are never shuffled by host, which avoids skew from hot hosts, and
millions of rules fit in a few megabytes.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring,
    substring_index,
    translate,
    when,
)

from shelfcast.cluster import BROADCAST_LIMIT_BYTES
from shelfcast.llm.bloom_cascade import BloomFilterLevel, build_cascade, contains
from shelfcast.llm.columnar import (
    changes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from shelfcast.llm.runtime import cache_per_worker, stage_to_parquet

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    max_filter_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add each page's `host`, `path`, matching `rule` and `verdict`.

    The host runs from the first `://` to the next `/`, `?`, `#` or the end of the URL, with ASCII
    letters lower-cased. The path runs from there to the next `?`, `#` or the end. Both are empty
    if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains
    when its path is a prefix of the page's path, and its key is the host and path concatenated. A
    null path matches every path, a missing leading slash is added, and rules without a host or
    verdict are ignored.

    The longest matching rule wins, with ties broken by the longer host. A rule with conflicting
    verdicts blocks. Unmatched pages get a null `rule` and the `default` verdict. All rows and other
    columns are preserved. Existing columns with the four output names are overwritten.

    The filters are exact only for the pages they were built on, so `pages` must not change between
    this call and the evaluation of its result.
    """
    rule_keys = stage_to_parquet(_build_rule_keys(rules), "url-rules")
    # One value per distinct length, so these scale with the longest rule, not the number of rules.
    depths, lengths = rule_keys.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    url = coalesce(col(url_col), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    host_suffixes = _distinct_string_array(
        substring_index("host", ".", -depth) for depth in sorted(depths)
    )
    path_prefixes = _distinct_string_array(
        substring("path", 1, length) for length in sorted(lengths)
    )

    key_parts = pages.select(
        explode(host_suffixes).alias("suffix"), explode(path_prefixes).alias("prefix")
    )
    page_keys = key_parts.select(concat("suffix", "prefix").alias("key")).distinct()
    rule_cascade = build_cascade(
        rule_keys, page_keys.join(rule_keys, "key", "left_anti"), max_filter_bytes
    )
    block_cascade = build_cascade(
        rule_keys.filter("blocks"), rule_keys.filter("NOT blocks"), max_filter_bytes
    )
    get_cascades = cache_per_worker(
        pages.sparkSession, lambda: (rule_cascade, block_cascade)
    )

    @arrow_udf("key string, blocks boolean")
    def match_rule(suffixes: pa.Array, prefixes: pa.Array) -> pa.Array:
        return _find_longest_match(suffixes, prefixes, *get_cascades())

    is_blocked = col("rule.blocks")
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    with_rule = pages.withColumn("rule", match_rule(host_suffixes, path_prefixes))
    return with_rule.withColumns({"rule": col("rule.key"), "verdict": verdict})


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per rule `key`, with `blocks`, `labels` (host depth) and `path_length`."""
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    path = regexp_replace(coalesce("path", lit("")), r"^(?=[^/])", "/")
    return valid_rules.groupBy(
        concat(_lower_ascii(col("host")), path).alias("key"),
        size(split("host", r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    ).agg(bool_or(col("verdict") == BLOCK).alias("blocks"))


def _find_longest_match(
    suffixes: pa.Array,
    prefixes: pa.Array,
    rule_cascade: list[BloomFilterLevel],
    block_cascade: list[BloomFilterLevel],
) -> pa.Array:
    """Return each page's longest matching rule key and whether it blocks, or null if none."""
    (hosts, host_offsets), (paths, path_offsets) = flatten_lists(
        suffixes
    ), flatten_lists(prefixes)
    page_indices = offsets_to_row_indices(host_offsets)
    path_counts = np.diff(path_offsets)[page_indices]
    host_indices = offsets_to_row_indices(lengths_to_offsets(path_counts))
    hosts, paths = hosts.take(host_indices), paths.take(
        concat_ranges(path_offsets[page_indices], path_counts)
    )
    page_indices = page_indices[host_indices]
    keys = pc.binary_join_element_wise(hosts, paths, "")

    matches = np.flatnonzero(contains(rule_cascade, keys))
    sort_keys = (
        -pc.utf8_length(strings.take(matches)).to_numpy() for strings in (hosts, keys)
    )
    matches = matches[np.lexsort((*sort_keys, page_indices[matches]))]
    best_matches = matches[changes(page_indices[matches])]
    fields = [keys.take(best_matches), contains(block_cascade, keys.take(best_matches))]
    rule_indices = pc.index_in(
        np.arange(len(suffixes)), pa.array(page_indices[best_matches])
    )
    return pa.StructArray.from_arrays(fields, ["key", "blocks"]).take(rule_indices)


def _distinct_string_array(columns: Iterable[Column]) -> Column:
    return array_distinct(array(*columns).cast("array<string>"))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
