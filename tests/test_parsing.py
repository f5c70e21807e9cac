"""Tests for log line parsing. All lines here, including the malformed ones, are synthetic."""

import random
import time
from datetime import date, datetime

import pytest

from footfall import schemas
from footfall.operators import parsing
from tests import brute_force
from tests.builders import lines, make_records, request
from tests.tables import collect_objects, rows, sample_dir

DEFAULT_TIMESTAMP = "10/Mar/2021:09:30:00 -0400"


def make_log_line(
    time=DEFAULT_TIMESTAMP, request="GET /x HTTP/1.0", status="200", size="512"
):
    return f'h1 - - [{time}] "{request}" {status} {size}'


VALID_CASES = {
    make_log_line(): {
        "host": "h1",
        "ts": datetime(2021, 3, 10, 13, 30),
        "request_date": date(2021, 3, 10),
        "utc_offset_seconds": -14_400,
        "method": "GET",
        "path": "/x",
        "protocol": "HTTP/1.0",
        "status": 200,
        "size": 512,
    },
    make_log_line(status="404", size="-"): {"status": 404, "size": None},
    f"\n\t{make_log_line()}\xa0\n": {"host": "h1", "size": 512},
    make_log_line().replace(" ", "\t"): {"path": "/x"},
    f"{make_log_line()} {make_log_line(status='301', size='7')}": {
        "status": 301,
        "size": 7,
    },
    make_log_line(request="GET  /x"): {"path": "", "protocol": "/x"},
    make_log_line(request="GET /x  "): {"path": "/x", "protocol": " "},
    make_log_line(request="GET /x y HTTP/1.0"): {
        "path": "/x",
        "protocol": "y HTTP/1.0",
    },
    make_log_line(request='GET /x y"z HTTP/1.0'): {
        "path": '/x y"z',
        "protocol": "HTTP/1.0",
    },
    make_log_line(request="get /x?q=%20 HTTP/1.0"): {
        "method": "get",
        "path": "/x?q=%20",
    },
    make_log_line(request="GET /\x00\u200b HTTP/1.0"): {"path": "/\x00\u200b"},
    make_log_line(status="099"): {"status": 99},
    make_log_line(size="-5"): {"size": -5},
    make_log_line(size="+007"): {"size": 7},
    make_log_line(size="1_000"): {"size": 1000},
    make_log_line(size=str(-(2**63))): {"size": -(2**63)},
    make_log_line(size="0" * 40 + str(2**63 - 1)): {"size": 2**63 - 1},
    make_log_line("5/mar/2021:9:3:0 -0400"): {"ts": datetime(2021, 3, 5, 13, 3)},
    make_log_line(" 5/MAR/2021:09:30:00 \u2003-00:30"): {"utc_offset_seconds": -1800},
    make_log_line("29/Feb/2020:00:00:00 Z"): {
        "ts": datetime(2020, 2, 29),
        "utc_offset_seconds": 0,
    },
    make_log_line("10/Oct/1582:18:00:00 +1800"): {"ts": datetime(1582, 10, 10)},
    make_log_line("14/Mar/2021:02:30:00 +0000"): {"ts": datetime(2021, 3, 14, 2, 30)},
    make_log_line("10/Mar/2021:23:30:00 -0400"): {
        "ts": datetime(2021, 3, 11, 3, 30),
        "request_date": date(2021, 3, 10),
    },
}
MALFORMED_LINES = [
    "free text",
    "\x00",
    make_log_line() + ' "-" "agent"',
    make_log_line().replace(" - - ", " -\n- "),
    "\n".join(["h1", DEFAULT_TIMESTAMP, "GET", "/x", "HTTP/1.0", "200", "512"]),
    *(
        make_log_line(request=text)
        for text in ("GET /x", "GET /x ", "-", 'GET /x HTTP"1.0')
    ),
    *(make_log_line(status=text) for text in ("20", "2000", "bad", "２００")),
]
INVALID_TIMESTAMPS = [
    *(f"{day}:09:30:00 -0400" for day in ("32/Mar/2021", "29/Feb/2021", "0/Mar/2021")),
    *(f"{day}:09:30:00 -0400" for day in ("10/Mar/0000", "10/Mar/21", "10/March/2021")),
    *(
        f"{day}:09:30:00 -0400"
        for day in (" 10/Mar/2021", "10/Foo/2021", "10/ſep/2021")
    ),
    *(
        f"10/Mar/2021:{clock} -0400"
        for clock in ("24:00:00", "09:60:00", "09:30:60", "09:30")
    ),
    *(
        f"10/Mar/2021:09:30:00{zone}"
        for zone in ("", " z", " +1801", " +0060", " -04", " -0400 ")
    ),
]
INVALID_SIZES = [
    "bad",
    "1.0",
    "1e3",
    "1__0",
    "_1",
    "1_",
    "5\x00",
    "--",
    "+",
    "５",
    str(2**63),
]
BLANK_LINES = [None, "", "   ", "\t", "\x1c\x85\xa0\u2028\u3000\n"]


@pytest.fixture(scope="module")
def parsed(spark):
    """Return the parsed row for each test case above, keyed by line text."""
    log_lines = [*VALID_CASES, *MALFORMED_LINES, *BLANK_LINES]
    log_lines += [make_log_line(time=text) for text in INVALID_TIMESTAMPS] + [
        make_log_line(size=text) for text in INVALID_SIZES
    ]
    return {
        row.line: row
        for row in collect_objects(parsing.parse_access_log(lines(spark, log_lines)))
    }


def assert_rejected(row, outcome, reason, bad_text):
    assert (row.outcome, row.reason, row.bad_text) == (outcome, reason, bad_text)
    assert all(getattr(row, name) is None for name in schemas.REQUEST)


@pytest.mark.parametrize("text", VALID_CASES)
def test_valid_line(parsed, text):
    assert parsed[text].outcome == "valid"
    assert {
        name: getattr(parsed[text], name) for name in VALID_CASES[text]
    } == VALID_CASES[text]


@pytest.mark.parametrize("text", MALFORMED_LINES)
def test_invalid_layout(parsed, text):
    assert_rejected(parsed[text], "malformed", "layout", text)


@pytest.mark.parametrize("text", INVALID_TIMESTAMPS)
def test_invalid_timestamp(parsed, text):
    assert_rejected(parsed[make_log_line(time=text)], "malformed", "time", text)


@pytest.mark.parametrize("text", INVALID_SIZES)
def test_invalid_size(parsed, text):
    assert_rejected(parsed[make_log_line(size=text)], "malformed", "size", text)


@pytest.mark.parametrize("text", BLANK_LINES)
def test_blank_line(parsed, text):
    assert_rejected(parsed[text], "blank", None, None)


def make_mutated_line(rng):
    characters = list(
        make_log_line(request=rng.choice(["GET /x HTTP/1.0", "G / H", "G  x", 'G " "']))
    )
    for _ in range(rng.randint(1, 4)):
        index = rng.randrange(len(characters))
        replacement = rng.choices(
            ' \t\n\x85"""[]-+_:/0123569Zaé   ', k=rng.choice([0, 1, 1, 2])
        )
        characters[index : index + rng.randint(0, 1)] = replacement
    return "".join(characters)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_matches_reference_parser_on_mutated_lines(spark, configure, tmp_path, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    rng = random.Random(ansi)
    lines(spark, [make_mutated_line(rng) for _ in range(40_000)]).write.parquet(
        f"{tmp_path}/lines"
    )

    outcomes = set()
    for row in collect_objects(
        parsing.parse_access_log(spark.read.parquet(f"{tmp_path}/lines"))
    ):
        outcome, record = brute_force.parse_line(row.line)
        outcomes.add(outcome)
        assert (row.reason or row.outcome) == outcome, repr(row.line)
        if record:
            assert {name: getattr(row, name) for name in vars(record)} == vars(record)
    assert outcomes == {"valid", "layout", "time", "size"}


def test_blank_line_filter_matches_unicode_whitespace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + [
        "\ufeff",
        "\U0001f600",
    ]

    non_blank_lines = {
        row.line
        for row in collect_objects(parsing.drop_blank_lines(lines(spark, characters)))
    }

    assert non_blank_lines == {
        character for character in characters if not character.isspace()
    }


def test_pathological_lines_parse_in_linear_time(spark):
    fillers = [" " * 200_000, "a " * 100_000, '" ' * 100_000, '" 200 5 ' * 25_000]
    suffixes = ["", '"y" 200 5']
    log_lines = [
        f'h1 - - [{DEFAULT_TIMESTAMP}] "GET {filler}x{suffix}'
        for filler in fillers
        for suffix in suffixes
    ]
    log_lines.append(make_log_line(size="1_" * 100_000 + "1"))
    log_lines.append(make_log_line(request=f"GET /{'a' * 200_000} HTTP/1.0"))

    start_time = time.monotonic()
    counts = rows(
        parsing.count_lines_by_outcome(
            parsing.parse_access_log(lines(spark, log_lines))
        )
    )

    assert counts == [(1, 9, 0)]
    assert time.monotonic() - start_time < 30


def test_filters_do_not_duplicate_regex_evaluation(spark, capsys):
    lines_df = spark.read.parquet(f"{sample_dir('sf0.001')}/access_lines.parquet")
    parsing.parse_records(lines_df).filter(
        "method = 'GET' AND size > 0 AND ts > '2000'"
    ).explain()

    plan = capsys.readouterr().out
    assert plan.count("split(line") == 1
    assert plan.count("regexp_replace(line") == 1


def test_parse_records_accepts_custom_input_column(spark):
    lines_df = lines(
        spark, [make_log_line(), make_log_line(), "junk"]
    ).withColumnRenamed("line", "value")

    result_df = parsing.parse_records(lines_df, column="value")

    assert result_df.columns == ["line_id", "delivery_id", *schemas.REQUEST]
    assert result_df.count() == 2


def test_serialised_timestamp_preserves_utc_offset(spark):
    offsets = [0, -12_600, 19_800, -60]
    records_df = make_records(
        spark, [request(3600, utc_offset_seconds=offset) for offset in offsets]
    )

    assert [
        row.iso_time for row in collect_objects(parsing.serialise_records(records_df))
    ] == [
        "2021-03-10T01:00:00+00:00",
        "2021-03-09T21:30:00-03:30",
        "2021-03-10T06:30:00+05:30",
        "2021-03-10T00:59:00-00:01",
    ]
