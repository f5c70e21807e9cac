"""URL filtering with allow and block rules on host and path, matched by hashed lookup expressions.

Each URL is expanded into combinations of a host suffix and a path prefix. An equi-join on the first
bytes of their SHA-256 digests discards nearly all that match no rule; these hash prefixes are small
enough to broadcast for millions of rules. The remaining candidates are verified against the full
digest, and the longest matching rule determines each URL's verdict.
"""

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    every,
    explode,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from footfall.llm.rows import pack_row, unpack_rows
from footfall.scaling.hot_keys import join_lookup
from footfall.sources.scratch import save_and_measure, stage

ALLOW = "allow"
BLOCK = "block"
PREFIX_BYTES = 4

_LOCATION = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path(url: str) -> list[Column]:
    host, path = (coalesce(regexp_extract(url, _LOCATION, n), lit("")) for n in (1, 2))
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _digest(host: Column | str, path: Column | str) -> Column:
    # "?" is a safe delimiter because it cannot appear in the host or path of a URL.
    return unhex(sha2(concat(host, lit("?"), path), 256)).alias("digest")


def _digest_prefix() -> Column:
    hex_prefix = F.hex(substring("digest", 1, PREFIX_BYTES))
    return conv(hex_prefix, 16, 10).cast("bigint").alias("prefix")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path and add their digest. Conflicts resolve to `block`."""
    path = coalesce("path", lit("")).alias("path")
    is_valid = col("verdict").isin(ALLOW, BLOCK)
    return (
        rules.filter((col("host") != "") & col("verdict").isNotNull())
        .groupBy(_ascii_lower("host").alias("host"), path)
        .agg(
            bool_or(col("verdict") == BLOCK).alias("blocks"),
            every(is_valid).alias("known"),
        )
        .select("*", _digest("host", "path"))
    )


def _build_lookup_expressions(
    parsed_urls: DataFrame,
    label_counts: Collection[int],
    folder_lengths: Collection[int],
    other_lengths: Collection[int],
) -> DataFrame:
    """Compute the `digest` of each host suffix and path prefix pair, for lengths used by rules."""
    host, path = col("host"), col("path")

    def to_int_array(values: Collection[int]) -> Column:
        return lit(sorted(values)).cast("array<int>")

    n_labels = size(split(host, r"\."))
    depths = F.filter(to_int_array(label_counts), lambda count: count <= n_labels)
    lengths = array_union(
        F.filter(to_int_array(folder_lengths), lambda n: substring(path, n, 1) == "/"),
        F.filter(to_int_array(other_lengths), lambda n: n <= length(path)),
    )
    suffix = call_function("substring_index", host, lit("."), -col("depth"))
    return (
        parsed_urls.select(host, path, explode(depths).alias("depth"))
        .withColumn("length", explode(lengths))
        # Wrap the digest in explode() so that pushed-down join filters do not recompute it.
        .select(host, path, explode(array(_digest(suffix, left(path, col("length"))))))
        .toDF("host", "path", "digest")
    )


def _apply_rules(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    host, path = col("host"), col("path")
    is_folder = path.endswith("/")
    compiled_rules, metrics = save_and_measure(
        stage,
        _compile_rules(rules),
        unknown=count_if(~col("known")),
        bytes=F.sum(octet_length(concat(host, path)) + 96),
        label_counts=collect_set(size(split(host, r"\."))),
        folder_lengths=collect_set(when(is_folder, length(path))),
        other_lengths=collect_set(when(~is_folder, length(path))),
    )
    if metrics["unknown"] or default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict must be {ALLOW!r} or {BLOCK!r}")

    parsed = pages.select(pack_row(), "page_id", *_parse_host_and_path("url"))
    expressions = _build_lookup_expressions(
        parsed,
        metrics["label_counts"],
        metrics["folder_lengths"],
        metrics["other_lengths"],
    )
    candidates = join_lookup(
        expressions.select("*", _digest_prefix()),
        compiled_rules.select(_digest_prefix()),
        ["prefix"],
        "left_semi",
        lookup_bytes=16 * metrics["count"],
    )
    rule = concat(host, path)
    precedence = struct(length(rule), length(host), rule.alias("rule"), "blocks")
    ranked_rules = compiled_rules.select("digest", precedence.alias("best"))
    best_matches = (
        join_lookup(
            candidates, ranked_rules, ["digest"], lookup_bytes=metrics["bytes"] or 0
        )
        .groupBy(host, path)
        .agg(F.max("best").alias("best"))
    )
    is_blocked = coalesce("best.blocks", lit(default == BLOCK))
    return join_lookup(
        parsed, best_matches, ["host", "path"], "left", spread_by=["page_id"]
    ).select(
        "row",
        host,
        path,
        "best.rule",
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and `verdict` to rows with `page_id` and `url`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased. The path runs
    from there to `?` or `#`. Both are empty for a null URL or one without `://`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence, then the longer host,
    then `block`. If no rule matches, `rule` is null and the verdict is `default`. A null rule path
    is treated as empty, and rules without a host or verdict are ignored. Long URLs are matched in
    full, duplicate pages and null ids are preserved, and either input may be empty. Existing
    columns with the same names as the added ones are overwritten.
    """
    return unpack_rows(
        _apply_rules(pages, rules, default), ["host", "path", "rule", "verdict"]
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that `evaluate_urls` allows, with only their original columns."""
    return unpack_rows(
        _apply_rules(pages, rules, default).filter(col("verdict") == ALLOW)
    )
