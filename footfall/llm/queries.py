"""Named queries for the corpus operators, each a function of `(spark, data_dir)`.

The input tables are `documents`, `benchmark`, `labels`, `pages` and `conversations`, each stored as
`<name>.parquet`. Constants ending in `_SQL` hold the equivalent DuckDB queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    explode,
    inline,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
)

from footfall.llm import (
    chat,
    decontamination,
    mixing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
    warc_reader,
    warc_writer,
)
from footfall.llm.words import WORD
from footfall.sources.scratch import make_scratch_folder
from footfall.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
MIN_REPEAT_WORDS = 35
HELD_OUT_ONE_IN = 5
SHARDS = 16
ARCHIVE_LAYOUT = warc_writer.Layout(chunk_bytes=4 * 1024, segment_bytes=12 * 1024)

# Each rule is a (host, path, verdict) tuple.
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and the amount of overlap."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).drop("document")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each page's payload metadata."""
    warc_dir = make_scratch_folder(spark, "warc")
    warc_writer.write_warc(
        read_table(spark, data_dir, "pages"), warc_dir, ARCHIVE_LAYOUT
    )
    columns = ["payload_bytes", "payload_digest"]
    records = (
        warc_reader.read_warc(spark, warc_dir)
        .withColumn("payload_bytes", length("payload").cast("bigint"))
        .select(
            "record_id",
            "record_type",
            "refers_to",
            "page_id",
            "segments",
            "problem",
            *columns,
        )
    )
    refers_to = col("original_page_id").alias("refers_to")
    return warc_reader.resolve_revisits(records, columns).select(
        "page_id", *columns, "record_type", refers_to, "segments", "problem"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources.

    Duplicate rows are reported once per occurrence, so `size` and `taken` sum correctly per source.
    """
    docs = read_table(spark, data_dir, "documents")
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(docs, weights, MIX_BUDGET, MAX_EPOCHS)
    return plan.withColumn("repeat", explode(sequence(lit(1), "repeats"))).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and remaining-text hash."""
    df = substring_dedup.remove_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    text = array_join(regexp_extract_all("text", lit(WORD), 0), " ")
    return df.select(
        "doc_id", "n_words", "n_removed", sha2(text, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = {MIN_REPEAT_WORDS}
                   THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                     ROWS BETWEEN CURRENT ROW AND {MIN_REPEAT_WORDS - 1} FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place
                                      ROWS {MIN_REPEAT_WORDS - 1} PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule."""
    values = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(values))
        .toDF("host", "path", "verdict")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.evaluate_urls(pages, rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, ruling) AS (VALUES {", ".join(map(repr, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant reply, with the preceding turns as context."""
    return chat.expand_prefixes(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    is_toxic = col("toxic") == 1
    # Smooth the prior with pseudocounts (one toxic, two non-toxic) in case there are few labels.
    (prior,) = labels.agg((count_if(is_toxic) + 1) / (count("toxic") + 3)).first()
    model = toxicity.fit_toxicity(
        docs.filter(~held_out), labels.filter(is_toxic), prior
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against others with the same language and source."""
    evaluated = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.drop("n_lines", "outliers")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return their assignments."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    content = coalesce("text", lit("")).cast("binary")
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
