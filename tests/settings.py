"""Context managers that temporarily override Spark and library settings."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from footfall.scaling import hot_keys, ordering


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value and restore it on exit."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


@contextmanager
def large_data_routes(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: many slices, salted keys and no broadcasts."""
    with (
        patch.object(ordering, "ROWS_PER_SLICE", 7),
        patch.multiple(hot_keys, HOT_KEY_ROWS=4, BROADCAST_BYTES=0),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
