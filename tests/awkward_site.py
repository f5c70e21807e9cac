"""Generate a small synthetic dataset of edge cases for the tests.

It covers skew (one proxy sends a third of the requests), hundreds of duplicates of one request,
timestamp ties, boundary values for every time threshold, negative and unordered IDs, and corrupt text.
"""

import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq

from footfall import schemas
from footfall.operators.navigation import DOWNLOAD_FUNNEL
from tests.builders import make_arrow_table, as_line, timestamp_at, request

DAY = 86_400
SCHEMAS = {
    "access_records": schemas.ACCESS_RECORDS,
    "access_lines": schemas.ACCESS_LINES,
    "log_deliveries": schemas.LOG_DELIVERIES,
    "log_files": schemas.LOG_FILES,
    "live_lines": schemas.LIVE_LINES,
    "host_labels": schemas.HOST_LABELS,
}

_HOSTS = [
    *(f"pc{n}.lab.example.test" for n in range(12)),
    *(
        "PC1.LAB.Example.TEST",
        "10.0.7.1",
        "10.0.7.999",
        "010.0.7.2",
        "1.2.3.4.5",
        "2001:DB8::1",
    ),
    *(
        "localhost",
        "a.b",
        "trailing.dot.",
        "İSTANBUL.ÉXAMPLE.test",
        "",
        "1.2.3.4\n",
        "...",
    ),
]
_PAGES = [
    *DOWNLOAD_FUNNEL * 4,
    *(f"/docs/{n}.html" for n in range(6)),
    *("/?from=mail", "/\uffff/", "/\U0001f600/", "/Docs/1.html", "relative.html", "//"),
]
_EDGE_CASE_PATHS = [
    *(
        "",
        "*",
        "?",
        "/a b",
        "/a/b/..",
        "/../a",
        "/a//./b/index.html",
        "/%7Euser/%2e%2E/%2F%41+",
    ),
    *(
        "/%2541",
        "/%",
        "/index.html#top",
        "/a#b?c=1",
        "/x.PNG",
        "/x.tar.gz?v=1",
        "/x.toolong",
    ),
    *(
        "/x.png\n",
        "/.env",
        "/x.é",
        "/s?q=a+b&q=a%20b&&flag&=v&k=a=b",
        "/s?q=%E2%82%AC%e2%82&q=%",
    ),
    *(
        "/s?q=%ED%A0%80&q=%+1&q=%2B&Q=é%C3",
        "/docs/1.htm",
        "/dcos/2.html",
        "/docs/33.htmlx",
    ),
    *(
        "/\U0001f601/",
        "/" + "deep/" * 40,
        "/" + "y" * 3000,
        "/" + "y" * 2999 + "z",
        "/logo.png",
    ),
]
_STATUSES = (
    [200] * 10 + [304] * 4 + [404] * 3 + [0, 99, 206, 302, 399, 400, 500, 599, 600, 999]
)
_SIZES = [None, None, 0, -5, 100, 100, 100, 300, 2**33]
_REQUEST_GAPS = [0, 0, 0, 1, 1, 5, 59, 60, 299, 300, 301, 1799, 1800, 1801]
_UTC_OFFSETS = [0, -4 * 3600, -12_600, 19_800, 18 * 3600, -18 * 3600, -60]
_LINE_CORRUPTIONS = [
    lambda line: None,
    lambda line: " \t\x85",
    lambda line: line[: len(line) // 2],
    lambda line: line + ' "-" "Agent/1.0 (made up)"',
    lambda line: line + "x",
    lambda line: line + "_0",
    lambda line: line.replace("/2021:", "/21:"),
    lambda line: line.replace(" ", "\t"),
    lambda line: f"\xa0{line}\x1c",
    lambda line: f"{line} {line}",
    lambda line: line.replace(" HTTP/1.0", ""),
]


def _generate_browsing_requests(
    rng: random.Random, num_visits: int, num_days: int
) -> list[dict]:
    requests = []
    for _ in range(num_visits):
        host = "proxy.example.test" if rng.random() < 0.35 else rng.choice(_HOSTS)
        day = rng.choice([n for n in range(num_days) if n not in (5, 6)])
        elapsed_seconds = day * DAY + rng.choice(
            [0, 3599, 43_200, DAY - 2, rng.randrange(DAY)]
        )
        for _ in range(rng.choice([1, 2, 5, 14])):
            elapsed_seconds += rng.choice(_REQUEST_GAPS)
            requests.append(
                request(
                    elapsed_seconds,
                    host=host,
                    utc_offset_seconds=rng.choice(_UTC_OFFSETS),
                    method=rng.choice(["GET"] * 12 + ["get", "POST", "HEAD"]),
                    path=rng.choice(_PAGES if rng.random() < 0.7 else _EDGE_CASE_PATHS),
                    protocol=rng.choice(
                        ["HTTP/1.0"] * 8 + ["HTTP/2", "HTTP/1.10", "x HTTP/1.1"]
                    ),
                    status=rng.choice(_STATUSES),
                    size=rng.choice([*_SIZES, rng.randrange(5000)]),
                )
            )
    return requests


def _generate_edge_case_requests(rng: random.Random) -> list[dict]:
    """Generate duplicates, a burst across an hour boundary, a midnight outage, scans and typos."""
    requests = [request(7200, host="proxy.example.test", path="/")] * 250
    requests += [
        request(3570 + n, host="burst.test", path="/logo.png") for n in range(70)
    ]
    for second in range(DAY - 1500, DAY + 1500, 60):
        request_key = {"host": rng.choice(_HOSTS[:3]), "path": rng.choice(_PAGES[:2])}
        requests.append(request(second, status=503, **request_key))
        requests += [
            request(second + rng.choice(_REQUEST_GAPS), **request_key)
        ] * rng.randrange(3)
    for scanner in range(24):
        probes = [
            "/admin",
            "/.git",
            f"/p{scanner}",
            f"/own{scanner}",
            f"/p{scanner + scanner % 7}",
        ]
        probes += [f"/more{scanner}"] * (scanner % 9)
        requests += [
            request(DAY + 9000, host=f"s{scanner}", path=p, status=404) for p in probes
        ]
    typos = [
        "/softwar/",
        "/sotfware/",
        "/docs/9.html",
        "/\U0001f602/",
        "x",
        "/x" + "y" * 3001,
    ]
    return requests + [request(3 * DAY, path=path, status=404) for path in typos]


def _generate_log_lines(rng: random.Random, requests: list[dict]) -> list[str | None]:
    lines = map(as_line, requests)
    return [
        rng.choice(_LINE_CORRUPTIONS)(line) if rng.random() < 0.15 else line
        for line in lines
    ]


def _generate_uploads(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    shared_line = as_line(request(1, path="/heartbeat"))
    uploads = [
        [
            shared_line,
            *_generate_log_lines(rng, _generate_browsing_requests(rng, 8, 30)),
        ]
        for _ in range(10)
    ]
    for _ in range(12):
        original = rng.choice(uploads)
        prefix = original[
            : rng.choice([2, len(original) // 2, len(original), len(original)])
        ]
        uploads.append(
            prefix
            + _generate_log_lines(
                rng, _generate_browsing_requests(rng, rng.choice([0, 0, 2, 5]), 30)
            )
        )
    uploads += [[], [None, "junk"], [shared_line], []]
    deliveries = [
        (
            n,
            f"f{rng.randrange(14)}.log",
            rng.choice(["a", "A", "unknown", None]),
            timestamp_at(n % 3 * DAY),
        )
        for n in range(2, len(uploads) - 1)
    ]
    deliveries.append((len(uploads) - 1, "silent.log", "silent", timestamp_at(0.5)))
    line_rows = [
        (delivery_id, line)
        for delivery_id, lines in enumerate(uploads)
        for line in lines
    ]
    ids = rng.sample(range(-50, 5000), len(line_rows))
    return [(line_id, *row) for line_id, row in zip(ids, line_rows)], deliveries


def _generate_files(rng: random.Random) -> list[tuple]:
    bodies = [
        b"",
        b"\xef\xbb\xbf",
        b"\n",
        b"\xef\xbb\xbf\r\n\r",
        b"\xed\xa0\x80 \xf0\x9f\n\xc3",
    ]
    for _ in range(6):
        lines = [
            line or ""
            for line in _generate_log_lines(
                rng, _generate_browsing_requests(rng, 12, 4)
            )
        ]
        encoded = [
            line.encode(rng.choice(["utf-8", "latin-1"]), "replace") for line in lines
        ]
        body = b"".join(line + rng.choice([b"\n", b"\r\n", b"\r"]) for line in encoded)
        bodies.append(
            rng.choice([b"", b"\xef\xbb\xbf"]) + rng.choice([body, body.rstrip()])
        )
    ids = [7, 8, 9, 10, 11, -(2**63), 2**63 - 1, -3, 0, 100, 12]
    return [
        (
            (file_id, "../_same name.gz", gzip.compress(body))
            if n % 2
            else (file_id, "a.bz2", body)
        )
        for n, (file_id, body) in enumerate(zip(ids, bodies))
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    requests = (
        _generate_browsing_requests(rng, 90, 3)
        + _generate_edge_case_requests(rng)[200:]
    )
    ids = rng.sample(range(-50, 5000), len(requests))
    messages = []
    for message_id, fields, line in zip(
        ids, requests, _generate_log_lines(rng, requests)
    ):
        delay = timestamp_at(
            rng.choice([-30, 2, 2, 600, 600.000001, DAY])
        ) - timestamp_at(0)
        message = (
            message_id,
            rng.choice(["a", "unknown", None]),
            fields["ts"] + delay,
            line,
        )
        messages += [message] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(messages)
    return messages


def generate_tables(seed: int) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    requests = _generate_browsing_requests(rng, 220, 24) + _generate_edge_case_requests(
        rng
    )
    ids = rng.sample(range(-100, 100_000), len(requests))
    uploaded_lines, deliveries = _generate_uploads(rng)
    labelled_hosts = [*_HOSTS, *(f"s{n}" for n in range(24)), "never.seen"] * 2
    return {
        "access_records": [
            {"record_id": n, **fields} for n, fields in zip(ids, requests)
        ],
        "access_lines": uploaded_lines,
        "log_deliveries": deliveries,
        "log_files": _generate_files(rng),
        "live_lines": _generate_feed(rng),
        "host_labels": [
            (n, host, rng.choice([0, 1, None]))
            for n, host in enumerate(labelled_hosts, -7)
        ],
    }


def write_tables(folder: Path, tables: dict[str, list]) -> None:
    """Write each input table to `folder` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
