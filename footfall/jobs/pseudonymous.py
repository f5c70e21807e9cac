"""A pseudonymised copy of the archive that hides client identities from external analysts."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    octet_length,
    sha2,
    unhex,
    when,
)

from footfall.errors import require_positive
from footfall.functions import clock, http, urls
from footfall.scaling.hot_keys import join_lookup
from footfall.sources import outputs
from footfall.sources.scratch import save_and_measure, stage

# The block size of SHA-256, and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def _hmac(spark: SparkSession, secret: bytes, column: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column.

    The keys are passed as data because literals would be exposed in query plans and event logs.
    """
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    padded_keys = (
        [bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))]
        for pad in _HMAC_PADS
    )
    inner_key, outer_key = (
        spark.createDataFrame(pa.table({"key": row})).scalar() for row in padded_keys
    )
    inner_hash = unhex(sha2(concat(inner_key, col(column).cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def publish_pseudonymous(
    records: DataFrame, output: str, secret: str, min_hosts: int = 5
) -> None:
    """Publish records with a keyed pseudonym for each host and timestamps truncated to the minute.

    Query strings and fragments are stripped, and paths requested by fewer than `min_hosts` distinct
    hosts are suppressed. The same `secret` always maps a host to the same `client`; without the
    secret, the mapping cannot be computed or reversed. Existing output is replaced on success.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    require_positive("min_hosts", min_hosts)
    requests = records.withColumn("path", urls.strip_query(urls.strip_fragment("path")))
    public_paths, metrics = save_and_measure(
        stage,
        requests.groupBy("path")
        .agg(http.distinct_host_count())
        .filter(col("hosts") >= min_hosts),
        bytes=F.sum(octet_length("path") + 16),
    )
    joined = join_lookup(
        requests, public_paths, ["path"], "left", lookup_bytes=metrics["bytes"] or 0
    )
    minute = clock.period_start(clock.period_number("ts", clock.MINUTE), clock.MINUTE)
    columns = [
        "record_id",
        _hmac(records.sparkSession, secret.encode(), "host").alias("client"),
        minute.alias("minute_start"),
        "request_date",
        "method",
        when(isnotnull("hosts"), col("path")).alias("public_path"),
        "status",
        "size",
    ]
    outputs.publish_table(joined.select(*columns), output)
