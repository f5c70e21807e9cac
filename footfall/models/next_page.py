"""Next-page prediction for prefetching, using a first-order Markov model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from footfall.functions.clock import WEEK
from footfall.operators.navigation import extract_page_transitions
from footfall.scaling.hot_keys import join_lookup
from footfall.scaling.ranking import most_frequent
from footfall.sources.scratch import stage


def fit_next_page_model(transitions: DataFrame) -> DataFrame:
    """Return the most frequent next page for each `from_page` as `predicted_page`."""
    prediction = most_frequent("to_page", "count").alias("predicted_page")
    return (
        transitions.groupBy("from_page", "to_page")
        .count()
        .groupBy("from_page")
        .agg(prediction)
    )


def next_page_prediction(records: DataFrame, held_out: int = WEEK) -> DataFrame:
    """Return the actual and predicted page for transitions in the log's last `held_out` seconds.

    The model trains on earlier transitions and predicts null for a `from_page` unseen in training.
    """
    age = records.agg(unix_seconds(F.max("ts"))).scalar() - unix_seconds("ts")
    is_test = (age < held_out).alias("test")
    transitions = stage(
        extract_page_transitions(records).select(
            "record_id", "from_page", "to_page", is_test
        )
    )
    model = fit_next_page_model(transitions.filter(~col("test")))
    return join_lookup(transitions.filter("test"), model, ["from_page"], "left").select(
        "record_id", "from_page", col("to_page").alias("actual_page"), "predicted_page"
    )
