"""Tests for sketch and sampling error bounds, and for model quality on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, lit, when

from footfall import schemas
from footfall.models import forecast, outliers, robots, segments
from footfall.operators import clients, sketches, timeline
from footfall.plans import clients as client_queries
from footfall.plans import estimates
from footfall.sources.tables import access_records, host_labels
from tests.brute_force import area_under_roc
from tests.builders import make_records, request, make_dataframe
from tests.tables import assert_same_rows, load, collect_objects, rows, sample_dir

HOUR = 3600


def group_records(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[getattr(record, key)].append(record)
    return groups


def create_client_requests(spark, start_id, end_id, request_date):
    """Create one home page request for each client ID in [start_id, end_id)."""
    return spark.range(start_id, end_id, numPartitions=3).select(
        col("id").cast("string").alias("host"),
        lit(request_date).cast("date").alias("request_date"),
        lit("GET").alias("method"),
        lit("/").alias("path"),
    )


def test_size_quantiles_are_within_rank_error(spark, data_dir):
    sized_records = [
        record for record in load(data_dir, "access_records") if record.size is not None
    ]
    records_by_date = group_records(sized_records, "request_date")

    quantiles = collect_objects(estimates.approx_size_quantiles(spark, data_dir))

    assert len(quantiles) == 4 * len(records_by_date)
    for row in quantiles:
        sizes = sorted(record.size for record in records_by_date[row.request_date])
        min_rank = bisect_left(sizes, row.size_estimate) + 1
        max_rank = bisect_right(sizes, row.size_estimate)
        tolerance = 0.001 * len(sizes) + 1
        assert row.known_sizes == len(sizes)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sizes) * row.percent / 100
            <= max_rank + tolerance
        )


def test_host_estimates_are_exact_at_low_cardinality(spark, data_dir):
    hits_by_path = group_records(
        [r for r in load(data_dir, "access_records") if r.method == "GET"], "path"
    )

    assert_same_rows(
        estimates.approx_hosts_per_path(spark, data_dir),
        [
            (path, len(hits), len({hit.host for hit in hits}))
            for path, hits in hits_by_path.items()
        ],
    )


@pytest.mark.parametrize("hosts", [20_000, 300_000])
def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(
    spark, hosts
):
    requests_df = create_client_requests(spark, 0, hosts, "2021-03-10")

    estimate = (
        sketches.approx_hosts_per_path(requests_df.coalesce(1)).first().hosts_estimate
    )
    with_duplicates = sketches.approx_hosts_per_path(
        requests_df.union(requests_df).repartition(5)
    ).first()

    assert estimate == pytest.approx(hosts, rel=0.03)
    assert (with_duplicates.requests, with_duplicates.hosts_estimate) == (
        2 * hosts,
        estimate,
    )


def test_rolling_host_estimates_match_exact_counts(spark, data_dir):
    by_date = group_records(load(data_dir, "access_records"), "request_date")

    def count_hosts(end_date, window_days):
        return len(
            {
                r.host
                for day in by_date
                if 0 <= (end_date - day).days < window_days
                for r in by_date[day]
            }
        )

    assert_same_rows(
        estimates.approx_rolling_hosts(spark, data_dir),
        [
            (day, count_hosts(day, 1), count_hosts(day, 7), count_hosts(day, 28))
            for day in by_date
        ],
    )


def test_sample_keeps_all_records_for_ten_percent_of_hosts(spark, data_dir):
    records_by_host = group_records(load(data_dir, "access_records"), "host")

    sample = group_records(
        collect_objects(client_queries.sample_whole_hosts(spark, data_dir)), "host"
    )

    assert (
        abs(len(sample) - 0.1 * len(records_by_host))
        <= 1.2 * len(records_by_host) ** 0.5 + 1
    )
    assert all(
        len(records) == len(records_by_host[host]) for host, records in sample.items()
    )
    other_sample_df = clients.sample_by_host(
        make_records(spark, [request(host=h) for h in records_by_host])
    )
    assert {row.host for row in collect_objects(other_sample_df)} == set(sample)


def test_robot_labels_and_splits(spark, data_dir):
    expected = {
        record.host: ("unlabelled", None) for record in load(data_dir, "access_records")
    }
    for label in sorted(
        load(data_dir, "host_labels"), key=lambda label: label.label_id
    ):
        if label.is_robot is not None and label.host in expected:
            expected[label.host] = (
                "train" if label.label_id % 5 else "test",
                label.is_robot,
            )

    predictions = collect_objects(estimates.robot_host_classifier(spark, data_dir))

    assert {row.host: (row.data_split, row.is_robot) for row in predictions} == expected
    assert all(0 <= row.robot_score <= 1 for row in predictions)


def test_robot_classifier_generalises_without_label_leakage(spark):
    records_df, labels_df = (
        read(spark, sample_dir("sf0.1")) for read in (access_records, host_labels)
    )
    predictions = collect_objects(robots.predict_robot_scores(records_df, labels_df))
    held_out = [row for row in predictions if row.data_split == "test"]
    flipped_label = when(col("label_id") % 5 == 0, 1 - col("is_robot")).otherwise(
        col("is_robot")
    )

    flipped_predictions = collect_objects(
        robots.predict_robot_scores(
            records_df, labels_df.withColumn("is_robot", flipped_label)
        )
    )

    scores = [
        [row.robot_score for row in held_out if row.is_robot == label]
        for label in (1, 0)
    ]
    assert area_under_roc(*scores) > 0.8
    assert {row.host: row.robot_score for row in flipped_predictions} == pytest.approx(
        {row.host: row.robot_score for row in predictions}, abs=1e-9
    )


@pytest.mark.parametrize("verdicts", [[1, 1], [1, 0]])
def test_robot_scores_are_constant_with_too_few_labels(spark, verdicts):
    records_df = make_records(spark, [request(host=host) for host in "abc"])
    labels_df = make_dataframe(spark, schemas.HOST_LABELS, zip([1, 2], "ab", verdicts))

    scores = {
        row.robot_score
        for row in collect_objects(robots.predict_robot_scores(records_df, labels_df))
    }

    assert len(scores) == 1
    assert 0.4 < scores.pop() < 0.8


def test_host_clusters_are_compact_and_converged(spark, data_dir):
    records_by_host = group_records(load(data_dir, "access_records"), "host")

    hosts = collect_objects(estimates.host_segments(spark, data_dir))

    assert len(hosts) == len(records_by_host)
    for row in hosts:
        records = records_by_host[row.host]
        assert row.requests == len(records)
        assert row.distinct_paths == len({record.path for record in records})
        assert row.active_days == len({record.request_date for record in records})
        assert row.non_200_share == sum(
            record.status != 200 for record in records
        ) / len(records)
    features = np.array(
        [
            [*np.log([r.requests, r.distinct_paths, r.active_days]), r.non_200_share]
            for r in hosts
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in hosts])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(hosts)), labels].sum()
        <= 0.5 * (features**2).sum()
    )


@pytest.mark.parametrize("points", [1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, points):
    requests = [
        request(host=f"{n}{suffix}") for n in range(points) for suffix in "ab" * (n + 1)
    ]

    hosts = collect_objects(segments.cluster_hosts(make_records(spark, requests)))

    assert {row.segment for row in hosts} == set(range(min(points, 5)))
    assert len({(row.requests, row.segment) for row in hosts}) == points


def test_empty_kmeans_clusters_are_repopulated(spark, monkeypatch):
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda model: [np.zeros(4)] * 5)
    requests = [request(host=f"h{n}") for n in range(9) for _ in range(n + 1)]

    hosts = collect_objects(segments.cluster_hosts(make_records(spark, requests)))

    assert {row.segment for row in hosts} == set(range(5))


def test_brute_force_client_is_top_outlier(spark, as_if_large):
    requests = [
        request(n * 70, host=f"h{h}", path=f"/{n}.html")
        for h in range(60)
        for n in range(4)
    ]
    # Simulate a client brute-forcing passwords.
    requests += [
        request(n, host="guesser", method="POST", status=401) for n in range(200)
    ]

    ranked_hosts = sorted(
        collect_objects(outliers.rank_outlier_hosts(make_records(spark, requests))),
        key=lambda r: r.rank,
    )

    assert [row.rank for row in ranked_hosts] == list(range(1, 62))
    assert ranked_hosts[0].host == "guesser"
    assert ranked_hosts[0].score > 10 * ranked_hosts[1].score


def test_outlier_scores_correlate_with_robot_labels(spark):
    data_dir = sample_dir("sf0.01")
    score_by_host = {
        row.host: row.score
        for row in collect_objects(estimates.unusual_hosts(spark, data_dir))
    }
    labels = [
        label for label in load(data_dir, "host_labels") if label.host in score_by_host
    ]

    scores = [
        [score_by_host[label.host] for label in labels if label.is_robot == is_robot]
        for is_robot in (1, 0)
    ]

    assert area_under_roc(*scores) > 0.7


def test_forecast_outperforms_training_mean_baseline(spark):
    data_dir = sample_dir("sf0.1")
    counts = [
        n
        for _, n in sorted(
            rows(timeline.build_hourly_series(access_records(spark, data_dir)))
        )
    ]

    _, actual, predicted = zip(
        *sorted(rows(estimates.hourly_traffic_forecast(spark, data_dir)))
    )

    assert list(actual) == counts[-168:]
    baseline_mae = np.abs(np.subtract(actual, np.mean(counts[:-168]))).mean()
    assert np.abs(np.subtract(actual, predicted)).mean() <= 0.75 * baseline_mae


def test_held_out_hours_do_not_leak_into_forecast(spark):
    history = [request(hour * HOUR) for hour in range(200) for _ in range(hour % 5 + 1)]

    def predict(requests):
        forecast_df = forecast.forecast_hourly_traffic(make_records(spark, requests))
        return sorted(rows(forecast_df.drop("requests")))

    assert len(predict(history)) == 168
    assert predict(history) == predict(history + [request(32 * HOUR)] * 500)
    assert predict([request(0), request(167 * HOUR)]) == []
