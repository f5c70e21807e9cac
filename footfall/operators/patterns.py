"""Pattern mining on free text: route templates and malformed line patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    unhex,
    when,
    xxhash64,
)

from footfall.functions import http, urls
from footfall.functions.log_format import WHITE_SPACE
from footfall.scaling.hot_keys import join_lookup
from footfall.scaling.ranking import most_frequent
from footfall.sources.scratch import save_and_measure, stage

# Masks for variable path components that can be recognised by format alone. Applied in order.
_PATH_MASKS = (
    (r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}", "{uuid}"),
    (r"(?<![\p{Alnum}%])\d++(?!\p{Alnum})", "{n}"),
    (r"(?<![\p{Alnum}%])(?=[A-Fa-f]*+\d)\p{XDigit}{8,}+(?!\p{Alnum})", "{hex}"),
)
_EXTENSION = r"\.\p{Alnum}{1,5}\z"
_TEMPLATE_SUM_COLUMNS = ("paths", "requests", "errors", "total_bytes")

# Masks that replace log line tokens with a placeholder for their type. Applied in order.
_LINE_MASKS = (
    (r"[<>]", "?"),
    (rf"{WHITE_SPACE}++", " "),
    (r"[\p{Cc}\p{Cf}]++", "<control>"),
    (r"\A ?(?:[^ \[]++ ){3}(?=\[)", "<client> "),
    (r'(?<=" )\d{3}(?![^ ])', "<status>"),
    (r"(?<=<status> )(?:-|\d{1,18})(?![^ ])", "<size>"),
    (r"(?<![^ \[])\d{1,2}/\p{Alpha}++/\d++(?::\d++){3}(?: [+-][\d:]++| Z)?", "<time>"),
    (r"\b\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:Z| ?[+-][\d:]++)?", "<iso-time>"),
    (r"(?<=\[)\d[\w/:]*+\z", "<part-of-time>"),
    (r"\bHTTP/[\d.]*+", "<protocol>"),
    (r'(?<=")[A-Z]{3,7}(?= )', "<method>"),
    (r'(?<![^ "])(?:https?:)?/[^ "]*+', "<path>"),
    (r"\A ?[\w-]++[.:][\w.:-]*+", "<host>"),
    (r'(?<=")[^"<\- ][^"<]*+(?=")', "<text>"),
    (r'(?<![^ "\[])[+-]?\d++(?![^ "\]])', "<n>"),
    (r'(?<![^ "\[])(?=[^ "\[\]<\p{L}\p{N}]*+[\p{L}\p{N}])[^ "\[\]<]++', "<word>"),
    (r"(?:<word>|<path>)(?: (?:<word>|<path>|<n>)){3,}+", "<words>"),
)


def _apply_masks(text: Column, masks: tuple[tuple[str, str], ...]) -> Column:
    for pattern, replacement in masks:
        text = regexp_replace(text, pattern, replacement)
    return text


def _aggregate_by_template(path_stats: DataFrame, template: Column) -> DataFrame:
    """Sum path metrics by template, keeping the most requested path as the example."""
    return path_stats.groupBy(template.alias("template")).agg(
        *(F.sum(name).alias(name) for name in _TEMPLATE_SUM_COLUMNS),
        most_frequent("example_path", "example_requests").alias("example_path"),
        F.max("example_requests").alias("example_requests"),
    )


def _explode_segments(templates: DataFrame) -> DataFrame:
    """Explode templates into `segment` rows, with a `slot` hash of depth and top-level section."""
    depth = col("depth")
    section = when(depth > 1, substring_index("template", "/", 2))
    segments = templates.select(
        "*", posexplode(split("template", "/")).alias("depth", "segment")
    )
    slot = xxhash64(depth, section).alias("slot")
    return segments.select("id", "requests", depth, "segment", slot)


def _infer_wildcards(
    segments: DataFrame, min_distinct: int, popular_threshold: float
) -> DataFrame:
    """Assign a `wildcard` to each low-traffic segment in a high-cardinality slot."""
    segment, requests = col("segment"), col("own")
    segment_counts = stage(
        segments.groupBy("slot", segment).agg(F.sum("requests").alias("own"))
    )
    high_cardinality_slots = (
        segment_counts.groupBy("slot")
        .agg(count("*").alias("choices"), F.sum(requests).alias("total"))
        .filter(col("choices") >= min_distinct)
    )
    is_popular = (requests >= popular_threshold) | (
        requests / col("total") > 2 / min_distinct
    )
    wildcard = concat(lit("{name}"), regexp_extract(segment, _EXTENSION, 0))
    return (
        join_lookup(segment_counts, high_cardinality_slots, ["slot"])
        .filter((segment != "") & ~segment.rlike(r"\A\{\w++\}") & ~is_popular)
        .select("slot", segment, wildcard.alias("wildcard"))
    )


def infer_path_templates(
    records: DataFrame,
    min_distinct: int = 8,
    popular_share: float = 0.002,
    min_requests: int = 20,
) -> DataFrame:
    """Infer route templates from request paths, with traffic metrics and an example for each.

    Numbers, hex IDs and UUIDs are masked by regex first. Where a site section has at least
    `min_distinct` distinct segments at one depth, they are then replaced with `{name}` plus their
    extension. A segment stays literal if it has a large share of the traffic at that position, or
    at least `popular_share` of the site's traffic and at least `min_requests` requests. Query
    strings are ignored, and each record is counted once.
    """
    path_stats = records.groupBy(urls.strip_query("path").alias("example_path")).agg(
        lit(1).alias("paths"),
        http.request_count(),
        count_if(http.is_error()).alias("errors"),
        http.total_bytes(),
        count("*").alias("example_requests"),
    )
    masked = _aggregate_by_template(
        path_stats, _apply_masks(col("example_path"), _PATH_MASKS)
    )
    staged, site_metrics = save_and_measure(
        stage,
        masked.withColumn("id", unhex(sha2("template", 256))),
        requests=http.sum_or_zero("requests"),
    )
    segments = _explode_segments(staged)
    popular_threshold = max(popular_share * site_metrics["requests"], min_requests)
    wildcards = _infer_wildcards(segments, min_distinct, popular_threshold)
    label = struct("depth", coalesce("wildcard", "segment").alias("text"))
    labels = (
        join_lookup(segments, wildcards, ["slot", "segment"], "left")
        .groupBy("id")
        .agg(sort_array(collect_list(label)).alias("labels"))
    )
    templates = _aggregate_by_template(
        staged.join(labels, "id"), array_join("labels.text", "/")
    )
    return templates.drop("example_requests")


def find_malformed_line_patterns(malformed: DataFrame) -> DataFrame:
    """Group malformed lines by `reason` and by the `pattern` produced by masking their values.

    An unsupported log format or a writer that truncates lines shows up as one large group. Each
    group has its line count, its distinct delivery count and its first line as an example.
    """
    first_line = F.min(struct("line_id", "line"))
    pattern = trim(_apply_masks(col("line"), _LINE_MASKS)).alias("pattern")
    return malformed.groupBy("reason", pattern).agg(
        count("*").alias("lines"),
        count_distinct("delivery_id").alias("deliveries"),
        first_line["line_id"].alias("example_line_id"),
        first_line["line"].alias("example_line"),
    )
