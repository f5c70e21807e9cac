"""Tests for path and malformed-line analysis. Edge-case paths and malformed lines are synthetic."""

import random
import time
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, transform

from footfall.functions import urls
from footfall.operators import parsing, patterns
from footfall.operators.resources import suggest_redirects
from footfall.plans import lines as line_queries
from footfall.plans import resources
from tests import brute_force
from tests.builders import line, lines, make_records, request, make_dataframe
from tests.tables import assert_same_rows, load, collect_objects, rows


def create_random_paths_df(spark, tokens, prefix):
    rng = random.Random(0)
    paths = {
        prefix + "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(5000)
    }
    return make_dataframe(spark, {"path": "string"}, [(path,) for path in paths])


def test_canonicalises_random_paths(spark):
    tokens = [
        *"////..a+%?#é",
        "..",
        "%2e",
        "%2F",
        "%41",
        "%7e",
        "%25",
        "%5B",
        "index.html",
        "\n",
    ]
    result_df = create_random_paths_df(spark, tokens, "/").select(
        "path", urls.canonical_path("path")
    )

    for path, canonical in rows(result_df):
        assert canonical == brute_force.canonicalise_path(path), repr(path)


def test_parses_random_query_strings(spark):
    tokens = [
        *"&&==+%?aé",
        "%20",
        "%2b",
        "%C3",
        "%a9",
        "%ED",
        "%A0",
        "%F0",
        "%9F",
        "%80",
        "%-1",
    ]

    def parse_parameter(parameter):
        return array(urls.parameter_name(parameter), urls.parameter_value(parameter))

    pairs_col = transform(urls.split_query_parameters("path"), parse_parameter)
    for path, actual in rows(
        create_random_paths_df(spark, tokens, "/s?").select("path", pairs_col)
    ):
        assert list(map(tuple, actual)) == brute_force.parse_query_parameters(
            path
        ), repr(path)


def test_canonical_path_counts(spark, data_dir):
    raw_paths_by_canonical = defaultdict(list)
    for record in load(data_dir, "access_records"):
        if record.method == "GET" and record.path.startswith("/"):
            raw_paths_by_canonical[brute_force.canonicalise_path(record.path)].append(
                record.path
            )

    assert_same_rows(
        resources.canonical_path_counts(spark, data_dir),
        [
            (path, len(raw_paths), len(set(raw_paths)))
            for path, raw_paths in raw_paths_by_canonical.items()
        ],
    )


def test_query_parameter_values(spark, data_dir):
    values = defaultdict(list)
    hosts = defaultdict(set)
    for record in load(data_dir, "access_records"):
        for name, value in brute_force.parse_query_parameters(record.path):
            values[name].append(value)
            hosts[name, value].add(record.host)

    assert_same_rows(
        resources.query_parameter_values(spark, data_dir),
        [
            (name, rank, value, count, len(hosts[name, value]))
            for name in values
            for rank, (value, count) in enumerate(
                brute_force.most_common(values[name]), 1
            )
        ],
    )


def test_missing_path_suggestions(spark, data_dir):
    expected = list(brute_force.suggestions(load(data_dir, "access_records")))

    assert expected
    assert_same_rows(resources.missing_path_suggestions(spark, data_dir), expected)


@pytest.mark.parametrize("seed", [0, 1])
def test_suggest_redirects_matches_brute_force_on_similar_paths(
    spark, as_if_large, seed
):
    rng = random.Random(seed)
    requests = [
        request(
            path="".join(rng.choices("ab\U0001f600", k=rng.randrange(11))),
            status=status,
        )
        for status in [200] * 120 + [404] * 900
    ]
    expected = brute_force.suggestions(SimpleNamespace(**fields) for fields in requests)

    assert_same_rows(suggest_redirects(make_records(spark, requests)), expected)


@pytest.mark.parametrize("paths", [64, 65])
def test_suggest_redirects_is_fast_on_long_similar_paths(spark, paths):
    rng = random.Random(0)
    base_path = "".join(rng.choices("abcdefgh", k=7_000))
    variants = [
        f"{base_path[:n]}X{base_path[n + 1 :]}"
        for n in rng.sample(range(2_800), 2 * paths)
    ]
    served_paths = variants[:paths]
    missing_paths = variants[paths:]
    requests = [
        request(path=path, status=200 if path in served_paths else 404)
        for path in variants
    ]
    start_time = time.monotonic()

    result_df = suggest_redirects(make_records(spark, requests))

    assert_same_rows(
        result_df, [(path, min(served_paths), 2, 1) for path in missing_paths]
    )
    assert time.monotonic() - start_time < 30


def test_templates_recover_known_routes(spark):
    names = [first + second for first in "abcdefghij" for second in "klmnopqr"]
    paths = ["/", "/about.html", "/users/me/avatar.png"] * 30
    paths += [f"/orders/{n}/items/{n * 7}?page=2" for n in range(40)]
    paths += [f"/users/{name}/avatar.png" for name in names]
    paths += [f"/blog/{name}.html" for name in names]
    paths += [f"/files/{n:08x}-aaaa-4bbb-8ccc-0123456789ab" for n in range(20)]

    result_df = patterns.infer_path_templates(
        make_records(spark, [request(path=path) for path in paths])
    )

    assert_same_rows(
        result_df.select("template", "paths", "requests"),
        [
            ("/", 1, 30),
            ("/about.html", 1, 30),
            ("/users/me/avatar.png", 1, 30),
            ("/orders/{n}/items/{n}", 40, 40),
            ("/users/{name}/avatar.png", 80, 80),
            ("/blog/{name}.html", 80, 80),
            ("/files/{uuid}", 20, 20),
        ],
    )


def test_templates_cover_every_request_once(spark, data_dir):
    records = load(data_dir, "access_records")
    paths = {record.path.partition("?")[0] for record in records}

    result_rows = collect_objects(resources.path_templates(spark, data_dir))

    assert sum(row.requests for row in result_rows) == len(records)
    assert sum(row.paths for row in result_rows) == len(paths) > len(result_rows)
    assert {row.example_path for row in result_rows} <= paths


def test_patterns_distinguish_malformed_line_types(spark):
    log_lines = []
    for n in range(5):
        valid_line = line(
            n * 4000, host=f"pc{n}.example.test", path=f"/p/{n}.html", size=n * 900
        )
        log_lines += [
            valid_line,
            f'{valid_line} "-" "Agent/{n}.0 (made up)"',
            valid_line.replace(" HTTP/1.0", ""),
        ]
        log_lines += [
            f"[notice] worker {n * 77} stopped",
            valid_line.replace("10/Mar", "31/Feb"),
        ]

    malformed_df = parsing.malformed_lines(
        parsing.parse_access_log(lines(spark, log_lines))
    )
    result_df = patterns.find_malformed_line_patterns(malformed_df)

    prefix = '<client> [<time>] "<method> <path>'
    assert_same_rows(
        result_df.select("reason", "pattern", "lines", "example_line"),
        [
            (
                "layout",
                f'{prefix} <protocol>" <status> <size> "-" "<text>"',
                5,
                log_lines[1],
            ),
            ("layout", f'{prefix}" <status> <size>', 5, log_lines[2]),
            ("layout", "[<word>] <word> <n> <word>", 5, log_lines[3]),
            ("time", f'{prefix} <protocol>" <status> <size>', 5, log_lines[4]),
        ],
    )


def test_patterns_cover_every_malformed_line_once(spark, data_dir):
    outcomes = [
        brute_force.parse_line(row.line)[0] for row in load(data_dir, "access_lines")
    ]
    malformed_count = sum(outcome not in ("valid", "blank") for outcome in outcomes)

    result_rows = collect_objects(line_queries.malformed_line_patterns(spark, data_dir))

    assert (
        sum(row.lines for row in result_rows) == malformed_count > 2 * len(result_rows)
    )
