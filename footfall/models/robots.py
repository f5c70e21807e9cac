"""Behaviour-based robot detection using logistic regression trained on labelled hosts."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log, max_by, when

from footfall.models.features import COUNT_FEATURES, SHARE_FEATURES, host_features
from footfall.sources.scratch import checkpoint, save_and_measure

TEST_SPLIT_MODULUS = 5
_FEATURES = [*COUNT_FEATURES, *SHARE_FEATURES]


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each host's latest 0/1 label and its `data_split`; every fifth label id is `test`."""
    is_test = F.max("label_id") % TEST_SPLIT_MODULUS == 0
    return (
        labels.filter(col("is_robot").isin(0, 1))
        .groupBy("host")
        .agg(
            when(is_test, "test").otherwise("train").alias("data_split"),
            max_by("is_robot", "label_id").alias("is_robot"),
        )
    )


def _fit_probability_expr(train_df: DataFrame, penalty: float) -> Column:
    """Fit the model and return it as a column expression, so that scoring is a plain projection.

    With so few features, Newton's method needs several times fewer passes than gradient methods.
    """
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="is_robot", regParam=penalty, tol=1e-3
    )
    model = estimator.fit(checkpoint(examples.select("features", "is_robot")))
    terms = (
        float(weight) * col(name) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_robot_scores(
    records: DataFrame, labels: DataFrame, penalty: float = 0.1
) -> DataFrame:
    """Return each host's `data_split`, `is_robot` label and `robot_score` between 0 and 1.

    The model is fitted on the `train` split only. If that split is missing either class, no
    classifier can be fitted and every host gets the same smoothed base rate.
    """
    is_training = col("data_split") == "train"
    hosts, stats = save_and_measure(
        checkpoint,
        host_features(records)
        .withColumns({name: log(name) for name in COUNT_FEATURES})
        .join(get_latest_labels(labels), "host", "left")
        .fillna({"data_split": "unlabelled"}),
        examples=count_if(is_training),
        robots=count_if(is_training & (col("is_robot") == 1)),
    )
    if 0 < stats["robots"] < stats["examples"]:
        score = _fit_probability_expr(hosts.filter(is_training), penalty)
    else:
        score = lit((stats["robots"] + 1) / (stats["examples"] + 2))
    return hosts.select("host", "data_split", "is_robot", score.alias("robot_score"))
