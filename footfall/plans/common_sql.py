"""DuckDB common table expressions (CTEs) shared by the queries' reference SQL.

They favour direct definitions over scalability. Timestamps are in UTC without a time zone, and `t`
is the same timestamp in epoch seconds.
"""

# DuckDB regex patterns for whitespace, a Common Log Format line and its timestamp field.
_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
_S = f"[{_WHITESPACE_CHARS}]"
_V = f"[^{_WHITESPACE_CHARS}]"
_LAYOUT_PATTERN = (
    rf"^({_V}+){_S}+{_V}+{_S}+{_V}+{_S}+\[([^\]]+)\]{_S}+"
    rf'"({_V}+){_S}+(.*?){_S}+([^"]+)"{_S}+([0-9]{{3}}){_S}+({_V}+)$'
)
_TIME_PATTERN = (
    r"^( ?\d|\d\d)/([A-Za-z]{3})/(\d{4}):(\d\d?):(\d\d?):(\d\d?)"
    rf"{_S}+(?:Z|([+-])(\d\d):?([0-5]\d))$"
)

RECORDS_CTE = """
records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts), epoch(ts)::BIGINT AS t
    FROM access_records
)"""


def build_parsing_ctes(source: str) -> str:
    """Build the CTEs that parse a table of log lines.

    `typed` holds each parsing stage's result, `parsed` sets all record fields to null for invalid
    lines, and `valid` contains only the valid lines.
    """
    return f"""
trimmed AS (
    SELECT *, regexp_replace(coalesce(line, ''), '^{_S}+|{_S}+$', '', 'g') AS body FROM {source}
),
cut AS (
    SELECT *, CASE WHEN NOT contains(body, chr(10)) AND regexp_matches(body, '{_LAYOUT_PATTERN}')
        THEN regexp_extract(body, '{_LAYOUT_PATTERN}',
            ['host', 'time', 'method', 'path', 'protocol', 'status', 'size']) END AS f
    FROM trimmed
),
clocked AS (
    SELECT *, regexp_extract(f.time, '{_TIME_PATTERN}',
        ['d', 'mon', 'y', 'h', 'm', 's', 'sign', 'oh', 'om']) AS c
    FROM cut
),
numbered AS (
    SELECT *,
        try_strptime(trim(c.d) || ' ' || c.mon || ' ' || c.y, '%d %b %Y')::DATE AS written,
        coalesce(try_cast(c.sign || '1' AS INT)
            * (try_cast(c.oh AS INT) * 3600 + try_cast(c.om AS INT) * 60), 0) AS east,
        try_cast(c.h AS INT) AS h, try_cast(c.m AS INT) AS m, try_cast(c.s AS INT) AS s,
        CASE WHEN regexp_full_match(f.size, '[+-]?[0-9]+(_[0-9]+)*')
            THEN try_cast(replace(f.size, '_', '') AS BIGINT) END AS bytes
    FROM clocked
),
typed AS (
    SELECT *,
        coalesce(year(written) >= 1 AND h < 24 AND m < 60 AND s < 60 AND abs(east) <= 64800, false)
            AS time_ok,
        coalesce(f.size = '-' OR bytes IS NOT NULL, false) AS size_ok,
        epoch(written)::BIGINT + h * 3600 + m * 60 + s - east AS t
    FROM numbered
),
parsed AS (
    SELECT *, time_ok AND size_ok AS ok,
        CASE WHEN body = '' THEN 'blank' WHEN ok THEN 'valid' ELSE 'malformed' END AS outcome,
        if(ok, f.host, NULL) AS host, if(ok, make_timestamp(t * 1000000), NULL) AS ts,
        if(ok, written, NULL) AS request_date, if(ok, east, NULL) AS utc_offset_seconds,
        if(ok, f.method, NULL) AS method, if(ok, f.path, NULL) AS path,
        if(ok, f.protocol, NULL) AS protocol, if(ok, f.status::INT, NULL) AS status,
        if(ok, bytes, NULL) AS size
    FROM typed
),
valid AS (SELECT * FROM parsed WHERE ok)"""


UPLOADED_LINES_CTE = build_parsing_ctes("access_lines")
FEED_LINES_CTE = build_parsing_ctes("(SELECT DISTINCT * FROM live_lines)")

LATEST_DELIVERIES_CTE = """
latest AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS versions FROM log_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) = 1
)"""

VISITS_CTE = f"""{RECORDS_CTE},
views AS (
    SELECT host, t, record_id, split_part(path, '?', 1) AS page FROM records
    WHERE method = 'GET' AND status IN (200, 304) AND (page LIKE '%/' OR page LIKE '%.html')
),
steps AS (
    SELECT *, lag(page) OVER w AS previous_page,
        coalesce(t - lag(t) OVER w > 1800, true) AS opens,
        CASE WHEN lead(t) OVER w - t <= 1800 THEN lead(t) OVER w - t END AS dwell
    FROM views WINDOW w AS (PARTITION BY host ORDER BY t, record_id)
),
visits AS (
    SELECT *, sum(opens::INT) OVER (ORDER BY host, t, record_id) AS visit FROM steps
),
moves AS (
    SELECT host, t, record_id, previous_page AS from_page, page AS to_page FROM steps
    WHERE NOT opens AND previous_page <> page
)"""

TOTAL_BYTES = "coalesce(sum(size), 0)::BIGINT AS total_bytes"
ISO_TIME = """
    strftime(ts + to_seconds(utc_offset_seconds), '%Y-%m-%dT%H:%M:%S')
    || printf('%s%02d:%02d', if(utc_offset_seconds < 0, '-', '+'),
        abs(utc_offset_seconds) // 3600, abs(utc_offset_seconds) // 60 % 60) AS iso_time"""


def build_summary_sql(table: str, position: str, malformed_count_sql: str) -> str:
    """Build SQL for the standard summary of `table`, as rows of report, item, rank and amount."""
    return f"""
SELECT 'totals' AS report, 'total_records' AS item, NULL::INT AS rank, count(*)::DOUBLE AS amount
FROM {table}
UNION ALL SELECT 'totals', 'malformed_lines', NULL, ({malformed_count_sql})
UNION ALL SELECT 'totals', 'successful_responses', NULL, count(*) FROM {table} WHERE status = 200
UNION ALL SELECT 'totals', 'non_200_responses', NULL, count(*) FROM {table} WHERE status <> 200
UNION ALL (
    SELECT 'top_get_paths', path, row_number() OVER (ORDER BY count(*) DESC, path)::INT, count(*)
    FROM {table} WHERE method = 'GET' GROUP BY path ORDER BY count(*) DESC, path LIMIT 10)
UNION ALL (
    SELECT 'busiest_day', request_date::VARCHAR, NULL, count(*)
    FROM {table} GROUP BY request_date ORDER BY count(*) DESC, min({position}) LIMIT 1)
UNION ALL SELECT 'status_counts', status::VARCHAR, NULL, count(*) FROM {table} GROUP BY status
UNION ALL SELECT 'size_bytes', 'minimum', NULL, min(size) FROM {table}
UNION ALL SELECT 'size_bytes', 'maximum', NULL, max(size) FROM {table}
UNION ALL SELECT 'size_bytes', 'average', NULL, avg(size) FROM {table}"""
