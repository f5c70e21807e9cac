"""Test reports on small synthetic inputs against hand-computed results at each rule's boundary."""

from datetime import date, timedelta

import pytest

from footfall import schemas
from footfall.graph.components import scanner_groups
from footfall.models import forecast, next_page
from footfall.operators import (
    audit,
    clients,
    deliveries,
    navigation,
    popularity,
    resources,
    sessions,
    sizes,
    sketches,
    timeline,
    traffic,
)
from tests.builders import timestamp_at, line, make_records, request, make_dataframe
from tests.tables import assert_same_rows

HOUR = 3_600
DAY = 86_400


def date_at_offset(days):
    """Return the date `days` days after Wednesday, 10 March 2021."""
    return date(2021, 3, 10) + timedelta(days=days)


@pytest.fixture
def check(spark):
    """Return a helper that runs an operator on requests and asserts the expected rows."""

    def assert_report(operator, requests, expected):
        assert_same_rows(operator(make_records(spark, requests)), expected)

    return assert_report


def test_only_status_200_is_a_success(check):
    check(
        traffic.success_split,
        [request(status=s) for s in (199, 200, 200, 201, 304)],
        [(2, 3)],
    )


def test_size_stats_ignore_only_null_sizes(check):
    check(
        sizes.size_stats, [request(size=s) for s in (None, 0, -4, 10)], [(-4, 10, 2.0)]
    )


def test_daily_summary_groups_by_local_date_and_breaks_ties_by_date(check):
    requests = [
        request(0, size=0),
        request(DAY, host="H1", status=206, size=-6, utc_offset_seconds=-60),
        *[request(DAY, size=None)] * 2,
    ]
    expected = [
        (date_at_offset(0), 2, 2, 1, 1, 0.5, -6, 0, -3.0, 1),
        (date_at_offset(1), 2, 1, 2, 0, 1.0, *[None] * 3, 2),
    ]

    check(traffic.daily_summary, requests, expected)


def test_traffic_breakdown_includes_all_grouping_sets(check):
    metrics = {"GET": (3, 0.75, 1, 30), "get": (1, 0.25, 1, 0), None: (4, 1.0, 2, 30)}
    expected = [
        (local_date, method, status, *metrics[method])
        for local_date in (date_at_offset(0), None)
        for method in metrics
        for status in (200, None)
    ]
    requests = [request(size=10)] * 3 + [request(method="get", host="h2", size=None)]

    check(traffic.traffic_breakdown, requests, expected)


def test_file_types_have_at_most_five_characters(check):
    path_sizes = {
        "/a.XHTML?b.css": 100,
        "/b.xhtml#c": 300,
        "/c.xhtml": None,
        "/d.sixsix": None,
    }
    expected = [
        ("xhtml", 3, 2, 400, 200.0, 298.0, 300),
        ("(none)", 1, 0, 0, None, None, None),
    ]

    check(
        sizes.size_profile_by_file_type,
        [request(path=p, size=s) for p, s in path_sizes.items()],
        expected,
    )


def test_server_summary_uses_latest_uploads(spark):
    uploads = [
        (1, "a", "old", timestamp_at(5)),
        (2, "a", None, timestamp_at(5)),
        (3, "a", "old", timestamp_at(4)),
    ]
    raw_lines = [
        line(DAY, path="/b", size=10),
        line(0, path="/a", status=404, size=None),
        "junk",
        " ",
    ]
    line_rows = [
        (0, 1, line()),
        (1, 9, line()),
        *((n, 2, text) for n, text in enumerate(raw_lines, 2)),
    ]

    summary_df = deliveries.summarise_by_server(
        make_dataframe(spark, schemas.ACCESS_LINES, line_rows),
        make_dataframe(
            spark, schemas.LOG_DELIVERIES, [*uploads, (4, "b", "idle", timestamp_at(0))]
        ),
    )

    assert_same_rows(
        summary_df,
        [
            ("unknown", 2, 1, 1, "/a", date_at_offset(1), 10.0),
            ("idle", 0, 0, 0, *[None] * 3),
        ],
    )


def test_audit_reports_every_violation_per_record(check):
    requests = [
        request(status=100, size=0, protocol="HTTP/2"),
        request(status=599, size=None),
        request(status=599, size=None),
        request(status=99, size=-1, method="get"),
        request(status=600, path="", protocol="HTTP/1.10"),
        request(path="/x y", protocol="z"),
        request(path="/x", protocol="y z"),
    ]
    violations = {3: "repeat", 4: "status size method", 5: "status path protocol"}
    violations |= {6: "protocol", 7: "protocol"}

    check(
        audit.audit_records,
        requests,
        [(n, rule) for n in violations for rule in violations[n].split()],
    )


def test_daily_trend_requires_seven_days_for_rolling_mean_and_eight_for_weekly_change(
    check,
):
    requests = [request(0)] * 7 + [request(7 * DAY), request(7 * DAY, host="h2")]
    empty_days = [(date_at_offset(n), 0, 0, 1, None, None) for n in range(1, 6)]
    last_days = [
        (date_at_offset(6), 0, 0, 1, 1.0, None),
        (date_at_offset(7), 2, 1, 2, 2 / 7, -5),
    ]

    check(
        timeline.daily_trend,
        requests,
        [(date_at_offset(0), 7, 1, 1, None, None), *empty_days, *last_days],
    )


def test_hourly_window_end_is_exclusive(check):
    requests = [
        request(0, status=499),
        request(HOUR - 1, status=500, host="h2", size=None),
    ]
    expected = [
        (timestamp_at(0), 2, 2, 1, 512),
        (timestamp_at(HOUR), 0, 0, 0, 0),
        (timestamp_at(2 * HOUR), 1, 1, 0, 512),
    ]

    check(timeline.hourly_traffic, [*requests, request(2 * HOUR, status=600)], expected)


def test_weekday_hour_profile_uses_local_time(check):
    requests = [request(0, utc_offset_seconds=-60), *[request(4 * DAY, size=None)] * 3]
    metrics = {(2, 23): (1, 0.25, 512.0), (7, 0): (3, 0.75, None)}
    hours = [(weekday, hour) for weekday in range(1, 8) for hour in range(24)]

    check(
        timeline.weekday_hour_profile,
        requests,
        [(*h, *metrics.get(h, (0, 0.0, None))) for h in hours],
    )


def test_daily_peak_load_bills_the_95th_percentile_slot(check):
    fifteen_slots = [request(300 * n, size=n + 1) for n in range(15)]
    fourteen_slots = [request(DAY + 300 * n, size=9) for n in range(14)]
    requests = (
        fifteen_slots + fourteen_slots + [request(DAY + n, size=1) for n in (359, 360)]
    )

    check(
        timeline.daily_peak_load,
        requests,
        [
            (date_at_offset(0), 1, timestamp_at(0), 1, 1, 15),
            (date_at_offset(1), 1, timestamp_at(DAY + 300), 2, 0, 11),
        ],
    )


def test_traffic_gap_must_exceed_1800_seconds(check):
    check(
        timeline.traffic_gaps,
        map(request, [3601, 0, 1800, 1800]),
        [(timestamp_at(1800), timestamp_at(3601), 1801)],
    )


def test_incident_requires_three_errors_and_20_percent_error_rate(check):
    def make_window(index, errors, successes, **fields):
        statuses = [503] * errors + [200] * successes
        return [request(900 * index, status=status, **fields) for status in statuses]

    requests = make_window(-1, 3, 12, path="/b") + make_window(
        0, 3, 0, path="/a", host="h2"
    )
    requests += (
        make_window(1, 3, 13)
        + make_window(2, 2, 0)
        + make_window(3, 3, 0)
        + make_window(5, 3, 0)
    )
    isolated_incidents = [
        (timestamp_at(900 * n), timestamp_at(900 * (n + 1)), 3, 3, 1, "/x")
        for n in (3, 5)
    ]

    check(
        timeline.error_incidents,
        requests,
        [(timestamp_at(-900), timestamp_at(900), 18, 6, 2, "/a"), *isolated_incidents],
    )


def test_anomaly_requires_absolute_robust_z_score_above_3_5(check):
    midnight_counts = {0: 10, 1: 15, 2: 10, 3: 50, 4: 50, 5: 4, 6: 10}
    requests = [
        request(n * DAY) for n, count in midnight_counts.items() for _ in range(count)
    ]

    check(
        timeline.traffic_anomalies,
        requests,
        [(timestamp_at(5 * DAY), 4, 10.0, -6 / 1.4826)],
    )


def test_forecast_trains_on_empty_hours_but_omits_them_from_output(check):
    def run_forecast(records_df):
        return forecast.forecast_hourly_traffic(records_df, horizon=1)

    weekday_counts = {0: 9, 1: 4, 2: 4, 5: 0, 6: 0, 7: 1}
    requests = [
        request(n * DAY) for n, count in weekday_counts.items() for _ in range(count)
    ]

    check(run_forecast, requests, [(timestamp_at(7 * DAY), 1, (9 + 4 * 4) / 5)])
    check(
        run_forecast,
        [*requests, request(-2_000 * 365 * DAY)],
        [(timestamp_at(7 * DAY), 1, 0.0)],
    )


def test_daily_top_paths_include_previous_day_rank_outside_top_ten(check):
    requests = [request(path=f"/{letter}") for letter in "abcdefghijk"]
    requests += [
        request(DAY, path="/k"),
        request(DAY, method="HEAD"),
        request(3 * DAY, path="/k"),
    ]
    first_day = [
        (date_at_offset(0), n, f"/{letter}", 1, 1 / 11, None)
        for n, letter in enumerate("abcdefghij", 1)
    ]
    later_days = [
        (date_at_offset(1), 1, "/k", 1, 1.0, 11),
        (date_at_offset(3), 1, "/k", 1, 1.0, None),
    ]

    check(popularity.top_get_paths_by_day, requests, first_day + later_days)


def test_trending_paths_compare_two_weeks_ending_on_latest_date(check):
    days_by_path = {
        "/up": [8, 8, 7],
        "/also": [13],
        "/down": [1],
        "/old": [0],
        "/flat": [7, 8],
    }
    requests = [
        request(n * DAY, path=path) for path in days_by_path for n in days_by_path[path]
    ]
    expected = [
        ("up", 1, "/also", 1, 0, 1),
        ("up", 2, "/up", 2, 1, 1),
        ("down", 1, "/down", 0, 1, -1),
    ]

    check(
        popularity.trending_paths,
        [*requests, request(14 * DAY, method="POST")],
        expected,
    )


def test_popularity_curve_accumulates_max_size_per_path(check):
    responses = [("/c", 5), ("/c", 7), ("/b", 1), ("/a", None)]
    requests = [request(path=path, size=size) for path, size in responses] + [
        request(status=304)
    ]
    expected = [
        ("/c", 1, 2, 7, 0.5, 7),
        ("/a", 2, 1, 0, 0.75, 7),
        ("/b", 3, 1, 1, 1.0, 8),
    ]

    check(popularity.path_popularity_curve, requests, expected)


def test_directory_rollup_includes_every_slash_terminated_prefix(check):
    requests = [request(path=path, size=1) for path in ("/a/b/", "/a/c?d/", "//", "a/")]
    expected = [
        ("/", 0, 3, 1, 3),
        ("/a/", 1, 2, 1, 2),
        ("/a/b/", 2, 1, 1, 1),
        ("//", 1, 1, 1, 1),
    ]

    check(popularity.directory_rollup, requests, expected)


def test_broken_paths_count_404s_after_last_success(check):
    responses = [(0, 404), (5, 404), (5, 304), (5, 404), (6, 500), (7, 404)]
    requests = [request(second, status=status) for second, status in responses]
    requests += [request(path="/ok", status=404, record_id=-(2**63))]
    requests += [
        request(path="/ok", record_id=2**63 - 1),
        request(path="/never", status=404),
    ]

    check(
        resources.broken_paths,
        requests,
        [
            ("/x", timestamp_at(5), 2, 1, timestamp_at(5)),
            ("/never", timestamp_at(0), 1, 1, None),
        ],
    )


def test_reverting_to_a_previous_size_creates_a_new_version(check):
    requests = [
        request(t, size=size) for t, size in [(0, 1), (1, None), (2, 1), (3, 2), (3, 1)]
    ]
    requests += [request(1, size=9, status=206), request(1, size=9, path="/x?")]
    versions = [
        (1, 1, 2, timestamp_at(0), timestamp_at(3)),
        (2, 2, 1, timestamp_at(3), timestamp_at(3)),
        (3, 1, 1, timestamp_at(3), None),
    ]

    check(
        resources.resource_size_history,
        requests,
        [("/x", *version) for version in versions],
    )


def test_304_savings_use_latest_size_as_of_request_time(check):
    requests = [request(second, status=304) for second in (4, 5, DAY)]
    requests += [request(5, size=10), request(5, size=30), request(6, size=None)]

    check(
        resources.not_modified_savings,
        requests,
        [(date_at_offset(0), 2, 1, 30), (date_at_offset(1), 1, 1, 30)],
    )


def test_host_profiles_are_case_sensitive_and_count_400_to_599_as_errors(check):
    responses = [(0, "/b", 399), (1, "/b", 400), (2, "/a", 599), (DAY, "/a", 600)]
    requests = [
        request(t, path=path, status=status, size=1) for t, path, status in responses
    ]
    expected = [
        ("h1", 4, 2, 2, timestamp_at(0), timestamp_at(DAY), 4, 0.5, "/a"),
        ("H1", 1, 1, 1, timestamp_at(0), timestamp_at(0), 0, 0.0, "/x"),
    ]

    check(clients.host_profiles, [*requests, request(host="H1", size=None)], expected)


def test_network_grouping_depends_on_host_type(check):
    hosts = [
        "999.0.07.1",
        "999.0.07.2",
        "1.2.3.4567",
        "::1",
        "A.B.Test",
        "a.b.test",
        "x.y",
    ]
    networks = [
        ("ipv4", "999.0.07", 2, 2, 2),
        ("ipv6", "ipv6", 1, 1, 1),
        ("name", "b.test", 2, 1, 2),
    ]
    networks += [("name", "3.4567", 1, 1, 1), ("name", "x.y", 1, 1, 1)]

    check(
        clients.traffic_by_network,
        [request(host=host, size=1) for host in hosts],
        networks,
    )


def test_peak_rate_counts_requests_less_than_60_seconds_apart(check):
    bursts = [request(30, host=host) for host in ("near", "far")] * 29
    at_boundary = [request(89, host="near"), request(90, host="far")] * 2
    at_limit = [request(host="thirty")] * 30

    check(
        clients.host_peak_rates,
        bursts + at_boundary + at_limit,
        [("near", 31, timestamp_at(89), 2)],
    )


def test_cohorts_start_on_mondays_and_include_empty_weeks(check):
    days_by_host = {"a": [4, 12], "b": [-2], "c": [5]}
    requests = [
        request(n * DAY, host=host) for host in days_by_host for n in days_by_host[host]
    ]
    first_cohort = [
        (date_at_offset(-2), 0, 2, 2, 1.0),
        (date_at_offset(-2), 1, 2, 0, 0.0),
        (date_at_offset(-2), 2, 2, 1, 0.5),
    ]
    second_cohort = [
        (date_at_offset(5), 0, 1, 1, 1.0),
        (date_at_offset(5), 1, 1, 0, 0.0),
    ]

    check(clients.host_retention_cohorts, requests, first_cohort + second_cohort)


def test_session_continues_after_exactly_1800_seconds_of_inactivity(check):
    visits = [(0, "/z"), (0, "/a"), (1800, "/y"), (1800, "/b"), (3601, "/c")]
    expected = [
        ("h1", 1, timestamp_at(0), timestamp_at(1800), "/z", "/b", 4, 4),
        ("h1", 2, *[timestamp_at(3601)] * 2, "/c", "/c", 1, 1),
    ]

    check(
        sessions.host_sessions,
        [request(t, path=path, size=1) for t, path in visits],
        expected,
    )


def test_shared_probe_path_connects_20_scanners_but_not_21(check):
    def make_scan(host, shared_path, unique_paths=4, successes=4):
        probe_paths = [shared_path, *(f"/{host}/{n}" for n in range(unique_paths))]
        failed_requests = [
            request(host=host, path=path, status=404) for path in probe_paths
        ]
        return failed_requests + [request(host=host)] * successes

    linked_hosts = [f"a{n:02}" for n in range(20)]
    isolated_hosts = [f"b{n:02}" for n in range(21)]
    requests = [
        req
        for host in linked_hosts + isolated_hosts
        for req in make_scan(host, f"/{host[0]}")
    ]
    requests += make_scan("half", "/a", successes=5) + make_scan(
        "four", "/a", unique_paths=3, successes=0
    )
    expected = [(host, 5, "a00", 20) for host in linked_hosts] + [
        (host, 5, host, 1) for host in isolated_hosts
    ]

    check(scanner_groups, requests, expected)


PAGE_VIEWS = [
    (0, "/?q"),
    (0, "/a.html"),
    (9, "/x.css"),
    (1800, "/"),
    (1810, "/"),
    (1810, "/b/"),
    (3611, "/"),
]


def test_transitions_link_distinct_pages_up_to_1800_seconds_apart(check):
    expected = [
        ("/", "/a.html", 1, 1, 0.5),
        ("/", "/b/", 1, 1, 0.5),
        ("/a.html", "/", 1, 1, 1.0),
    ]

    check(
        navigation.page_transitions,
        [request(t, path=path) for t, path in PAGE_VIEWS],
        expected,
    )


@pytest.mark.parametrize("rows_per_slice", [1, 50_000])
def test_entries_exits_and_bounces(check, monkeypatch, rows_per_slice):
    monkeypatch.setattr("footfall.scaling.ordering.ROWS_PER_SLICE", rows_per_slice)
    expected = [
        ("/", 4, 2, 1, 1, 10 / 3),
        ("/a.html", 1, 0, 0, 0, 1800.0),
        ("/b/", 1, 0, 1, 0, None),
    ]

    check(
        navigation.entry_exit_pages,
        [request(t, path=path) for t, path in PAGE_VIEWS],
        expected,
    )


def test_heavy_hitters_require_half_a_percent_of_requests(check):
    paths = ["/heavy"] * 5 + ["/light"] * 3 + [f"/{n}" for n in range(992)]
    expected = [("path", "/heavy", 5, 1000), ("host", "h1", 1000, 1000)]

    check(sketches.heavy_hitters, [request(path=path) for path in paths], expected)


def test_predictions_train_only_on_transitions_at_least_a_week_old(check):
    def make_transition(host, second, from_page, to_page):
        return [
            request(second, host=host, path=from_page),
            request(second, host=host, path=to_page),
        ]

    requests = make_transition("a", 0, "/", "/c/") + make_transition("b", 5, "/", "/b/")
    requests += make_transition("c", 6, "/", "/c/") + make_transition(
        "d", 7 * DAY + 5, "/new/", "/"
    )

    check(
        next_page.next_page_prediction,
        requests,
        [(6, "/", "/c/", "/b/"), (8, "/new/", "/", None)],
    )
