"""Brute-force, in-memory reference implementations for results that SQL cannot express."""

import calendar
import gzip
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import pairwise
from types import SimpleNamespace
from urllib.parse import unquote_plus

import numpy as np

# Simple backtracking regexes for a Common Log Format line and its timestamp field.
_LAYOUT_PATTERN = re.compile(
    r'(\S+)\s+\S+\s+\S+\s+\[([^\]]+)\]\s+"(\S+)\s+(.*?)\s+([^"]+)"\s+([0-9]{3})\s+(\S+)'
)
_TIME_PATTERN = re.compile(
    r"( ?[0-9]|[0-9]{2})/([A-Za-z]{3})/([0-9]{4})((?::[0-9]{1,2}){3})"
    r"\s+(?:Z|([+-])([0-9]{2}):?([0-5][0-9]))"
)


def _parse_local_time(text: str) -> tuple[datetime, int] | None:
    match = _TIME_PATTERN.fullmatch(text)
    if not match:
        return None
    day, month, year, time_of_day, sign, hours, minutes = match.groups(default="0")
    offset = (int(hours) * 3600 + int(minutes) * 60) * (-1 if sign == "-" else 1)
    try:
        month_no = list(calendar.month_abbr).index(month.title())
        local_time = datetime(
            int(year), month_no, int(day), *map(int, time_of_day.split(":")[1:])
        )
    except ValueError:
        return None
    return (local_time, offset) if abs(offset) <= 18 * 3600 else None


def parse_line(line: str | None) -> tuple[str, SimpleNamespace | None]:
    """Return the outcome (`valid`, `blank`, `layout`, `time` or `size`) and the record, if valid."""
    stripped = (line or "").strip()
    match = "\n" not in stripped and _LAYOUT_PATTERN.fullmatch(stripped)
    if not match:
        return ("layout" if stripped else "blank"), None
    parsed_time = _parse_local_time(match[2])
    if not parsed_time:
        return "time", None
    size = int(match[7]) if re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*", match[7]) else None
    if match[7] != "-" and (size is None or not -(2**63) <= size < 2**63):
        return "size", None
    local_time, offset = parsed_time
    return "valid", SimpleNamespace(
        host=match[1],
        ts=local_time - timedelta(seconds=offset),
        request_date=local_time.date(),
        utc_offset_seconds=offset,
        **dict(zip(("method", "path", "protocol"), match.group(3, 4, 5))),
        status=int(match[6]),
        size=size,
    )


def read_file_lines(files: Iterable, encoding: str) -> Iterator[tuple[int, int, str]]:
    """Yield the `file_id`, line number and text of every line in the files, in input order."""
    for file in sorted(files, key=lambda file: file.file_id):
        raw = file.file_bytes
        if file.file_name.endswith(".gz"):
            raw = gzip.decompress(raw)
        for line_no, line in enumerate(
            raw.removeprefix(b"\xef\xbb\xbf").splitlines(), 1
        ):
            yield file.file_id, line_no, line.decode(encoding, "replace")


def read_file_records(
    files: Iterable, encoding: str
) -> tuple[list[SimpleNamespace], int]:
    """Return the files' valid records in input order and the number of malformed lines."""
    parsed = [parse_line(line) for _, _, line in read_file_lines(files, encoding)]
    malformed_count = sum(outcome not in ("valid", "blank") for outcome, _ in parsed)
    return [record for _, record in parsed if record], malformed_count


def most_common(values: Iterable, limit: int = 10) -> list[tuple]:
    """Return the most frequent values with their counts, breaking ties by ascending value."""
    return Counter(sorted(values)).most_common(limit)


def canonicalise_path(path: str) -> str:
    """Return the canonical form of an absolute URL path."""
    unreserved = string.ascii_letters + string.digits + "-._~"

    def decode_unreserved(escape: re.Match) -> str:
        character = chr(int(escape[1], 16))
        return character if character in unreserved else escape[0]

    decoded_path = re.sub(
        "%([0-9A-Fa-f]{2})", decode_unreserved, re.split("[?#]", path)[0]
    )
    segments = re.sub("/+", "/", decoded_path).split("/")[1:]
    resolved: list[str] = []
    for segment in segments:
        if segment == "..":
            resolved = resolved[:-1]
        elif segment != ".":
            resolved.append(segment)
    if segments[-1] in (".", ".."):
        resolved.append("")
    if resolved[-1] == "index.html":
        resolved[-1] = ""
    return "/" + "/".join(resolved)


def parse_query_parameters(path: str) -> list[tuple[str, str]]:
    """Parse a path's query string into (name, decoded value) pairs."""
    params = filter(None, path.partition("#")[0].partition("?")[2].split("&"))
    return [
        (name, unquote_plus(value))
        for name, _, value in (p.partition("=") for p in params)
    ]


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    mismatch_index = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_index is None:
        return True
    suffixes = [
        (left[mismatch_index + a :], right[mismatch_index + b :])
        for a, b in ((1, 1), (0, 1), (1, 0))
    ]
    return any(is_within_edit_distance(a, b, max_edits - 1) for a, b in suffixes)


def suggestions(records: Iterable) -> Iterator[tuple[str, str, int, int]]:
    """Match each missing path to the closest served path within two edits, by exhaustive search."""
    counts: dict[int, Counter] = defaultdict(Counter)
    for record in records:
        counts[record.status][record.path.partition("?")[0]] += 1
    served = counts[200]
    for missing in counts[404].keys() - served.keys():
        candidates = [
            path for path in served if is_within_edit_distance(missing, path, 2)
        ]
        if candidates:
            distance, _, best_match = min(
                (2 - is_within_edit_distance(missing, p, 1), -served[p], p)
                for p in candidates
            )
            yield missing, best_match, distance, counts[404][missing]


def sessionise_views(records: Iterable) -> list[list[str]]:
    """Group page views into sessions and return each session's pages in viewing order."""
    sessions: list[list[str]] = []
    prev = None
    for record in sorted(records, key=lambda r: (r.host, r.ts, r.record_id)):
        page = record.path.partition("?")[0]
        if (
            record.method == "GET"
            and record.status in (200, 304)
            and page.endswith(("/", ".html"))
        ):
            if (
                not prev
                or prev.host != record.host
                or record.ts - prev.ts > timedelta(minutes=30)
            ):
                sessions.append([])
            sessions[-1].append(page)
            prev = record
    return sessions


def build_navigation_graph(records: Iterable) -> tuple[list[str], Counter]:
    """Return all viewed pages and the transition count for each (source, target) pair."""
    sessions = sessionise_views(records)
    transitions = Counter(
        (a, b) for session in sessions for a, b in pairwise(session) if a != b
    )
    return sorted({page for session in sessions for page in session}), transitions


def find_frequent_itemsets(
    baskets: list[set[str]], min_count: int, prefix: tuple = ()
) -> Iterator[tuple]:
    """Yield each sorted itemset of pages in at least `min_count` baskets, with its support count."""
    candidate_counts = Counter(
        page for basket in baskets for page in basket if (page,) > prefix[-1:]
    )
    for page, count in candidate_counts.items():
        if count >= min_count:
            yield (*prefix, page), count
            yield from find_frequent_itemsets(
                [b for b in baskets if page in b], min_count, (*prefix, page)
            )


def compute_page_rank(pages: list[str], transitions: Counter) -> dict[str, float]:
    """Compute exact PageRank by solving for the random walk's stationary distribution."""
    index = {page: n for n, page in enumerate(pages)}
    transition_matrix = np.zeros((len(pages), len(pages)))
    for (source, target), count in transitions.items():
        transition_matrix[index[source], index[target]] = count
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(pages), 0.15 / len(pages))
    return dict(
        zip(
            pages,
            np.linalg.solve(np.eye(len(pages)) - 0.85 * transition_matrix.T, teleport),
        )
    )


def compute_click_depths(pages: list[str], transitions: Counter) -> list[tuple]:
    """Return each page's click depth and best predecessor, using breadth-first search from `/`."""
    visited = {"/": (0, None)} if "/" in pages else {}
    ranked_edges = sorted(transitions, key=lambda edge: (-transitions[edge], edge))
    frontier, depth = set(visited), 0
    while frontier:
        depth += 1
        for source, target in ranked_edges:
            if source in frontier:
                visited.setdefault(target, (depth, source))
        frontier = {
            page for page, (page_depth, _) in visited.items() if page_depth == depth
        }
    return [(page, *visited.get(page, (None, None))) for page in pages]


def modularity(transitions: Counter, community: dict[str, str]) -> float:
    """Compute the weighted modularity of a community assignment on the undirected navigation graph."""
    total_weight = sum(transitions.values())
    internal_weight = sum(
        count for (a, b), count in transitions.items() if community[a] == community[b]
    )
    volumes: Counter = Counter()
    for edge, count in transitions.items():
        for page in edge:
            volumes[community[page]] += count
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def area_under_roc(robot_scores: list[float], human_scores: list[float]) -> float:
    """Compute ROC AUC as the probability that a robot outscores a human, counting ties as half."""
    return float(
        (np.sign(np.subtract.outer(robot_scores, human_scores)).mean() + 1) / 2
    )
