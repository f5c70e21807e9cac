"""Column expressions for parsing the Common Log Format.

    pc7.example.test - - [05/Mar/2024:23:30:00 -0400] "GET /tides/ HTTP/1.1" 200 512

Nearly every line is printable ASCII with single spaces and zero-padded numbers. These *plain* lines
take a fast path: a cheap regex check and a positional split. The rest fall back to the slower
*lenient* grammar, which allows any Unicode whitespace, quotes inside the path and unpadded numbers.
No expression here raises on malformed input or depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    get,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    split,
    substring,
    substring_index,
    timestamp_seconds,
    unix_date,
    when,
)

from footfall.functions.clock import DAY, HOUR, MINUTE

FIELDS = ("host", "time", "method", "path", "protocol", "status", "size")

# English month abbreviations, in calendar order.
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

# Whitespace except line feed: Unicode White_Space plus U+001C to U+001F. The JVM matches this
# form ten times faster than the same character class written as a list of ranges.
_SPACE_CHARS = r"\t\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
WHITE_SPACE = rf"[\n{_SPACE_CHARS}]"
_INLINE_SPACE = rf"[{_SPACE_CHARS}]"
_NON_SPACE = rf"[^\n{_SPACE_CHARS}]"
_NON_QUOTE = r'[^"\n]'

_PLAIN_LINE = (
    r"\A[!-~]+ [!-~]+ [!-~]+ \[[/-9]+[A-Z][a-z]+[/-:]+ [+-]\d{4}\]"
    r' "[!-~]+ [#-~]+ [#-~]+" \d{3} [!-~]+\z'
)

# The request ends at the quote followed only by a status and a size. The path includes all earlier
# quotes and extends to the next whitespace; if that would leave no protocol, the path is empty.
# Avoiding lazy quantifiers this way keeps matching linear in time, even on adversarial input.
_LINE_END = rf"{_INLINE_SPACE}++\d{{3}}{_INLINE_SPACE}++{_NON_SPACE}++{WHITE_SPACE}*+\z"
_PATH = rf'(?:{_NON_QUOTE}*+"(?!{_LINE_END}))*+[^"\n{_SPACE_CHARS}]*+'
_PROTOCOL_FOLLOWS = rf"(?={_INLINE_SPACE}{_NON_QUOTE})"
_LENIENT_LINE = (
    rf"{WHITE_SPACE}*+({_NON_SPACE}++)(?:{_INLINE_SPACE}++{_NON_SPACE}++){{2}}"
    rf"{_INLINE_SPACE}++\[([^\]\n]++)\]"
    rf'{_INLINE_SPACE}++"({_NON_SPACE}++)'
    rf"(?>{_INLINE_SPACE}++({_PATH}){_PROTOCOL_FOLLOWS}|{_INLINE_SPACE}+{_PROTOCOL_FOLLOWS})"
    rf'(?>{_INLINE_SPACE}+({_NON_QUOTE}+))"'
    rf"{_INLINE_SPACE}++(\d{{3}}){_INLINE_SPACE}++({_NON_SPACE}++){WHITE_SPACE}*+"
)

_PLAIN_TIME_WIDTH = len("05/Mar/2024:23:30:00 -0400")
_PLAIN_TIME = (
    r"\A\d\d/[A-Z][a-z][a-z]/(?!0000)\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r" [+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\z"
)
_LENIENT_TIME = (
    r"(?: (?=\d/))?(\d\d?)/(\p{Alpha}{3}/\d{4}(?::\d\d?){3})"
    rf"{_INLINE_SPACE}++(?:Z|([+-]\d\d):?(\d\d))"
)

_INTEGER = r"\A[+-]?\d++(?:_\d++)*+\z"
UNKNOWN_SIZE = "-"


def _rewrite_match(text: Column, pattern: str, template: str) -> Column:
    """Expand `template` from a full match of `pattern`, using empty groups if there is no match."""
    return regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.*)", template)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def _ascii_substring(text: Column, position: int, length: int = 2**30) -> Column:
    """Return a substring of ASCII text, slicing bytes to avoid a character-by-character scan."""
    return substring(text.cast("binary"), position, length).cast("string")


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only whitespace."""
    return line.isNull() | ~line.rlike(_NON_SPACE)


def split_plain_line(line: Column) -> Column:
    """Split a plain line into its ten space-separated tokens; return null for any other line."""
    return when(line.rlike(_PLAIN_LINE), split(line, " "))


def extract_plain_fields(tokens: Column) -> list[Column]:
    """Extract each of `FIELDS` as a string from the output of `split_plain_line`."""
    return [
        tokens[0],
        concat(
            _ascii_substring(tokens[3], 2), lit(" "), _ascii_substring(tokens[4], 1, 5)
        ),
        _ascii_substring(tokens[5], 2),
        tokens[6],
        substring_index(tokens[7], '"', 1),
        tokens[8],
        tokens[9],
    ]


def extract_lenient_fields(line: Column) -> Column:
    """Extract `FIELDS` as a string array. The host is empty if the line does not match."""
    template = "\n".join(f"${group}" for group in range(1, len(FIELDS) + 1))
    return split(_rewrite_match(line, _LENIENT_LINE, template), "\n")


def normalise_log_time(text: Column) -> Column:
    """Normalise a log time to `dd/Mon/yyyy:HH:mm:ss [+-]hhmm`; return null if it is malformed.

    Checking that the day exists in the month is left to `parse_local_date`.
    """
    # Temporarily insert a space before the month so that initcap capitalises it.
    capitalised = initcap(_rewrite_match(text, _LENIENT_TIME, "$1/ $2 $3$4"))
    compact = replace(capitalised, lit("/ "), lit("/"))
    padded = regexp_replace(compact, r"(?<!\d)\d(?!\d)", "0$0")
    with_offset = rpad(padded, _PLAIN_TIME_WIDTH, "+0000")
    validated = get(regexp_extract_all(with_offset, lit(_PLAIN_TIME), 0), 0)
    return when(text.rlike(_PLAIN_TIME), text).otherwise(validated)


def _parse_two_digits(time: Column, position: int) -> Column:
    return _ascii_substring(time, position, 2).cast("int")


def parse_local_date(time: Column) -> Column:
    """Parse the local (not UTC) date of a normalised log time; return null if it is invalid."""
    month = find_in_set(_ascii_substring(time, 4, 3), lit(_MONTHS))
    year = _ascii_substring(time, 8, 4)
    day = _ascii_substring(time, 1, 2)
    return concat(year, lit("-"), month.cast("string"), lit("-"), day).try_cast("date")


def parse_utc_offset(time: Column) -> Column:
    """Parse the offset of a normalised log time, in seconds east of UTC."""
    sign = when(_ascii_substring(time, 22, 1) == "-", -1).otherwise(1)
    return sign * (
        _parse_two_digits(time, 23) * HOUR + _parse_two_digits(time, 25) * MINUTE
    )


def parse_timestamp(time: Column, date: Column, offset: Column) -> Column:
    """Parse a normalised log time, given its `parse_local_date` and `parse_utc_offset` results."""
    second_of_day = (
        _parse_two_digits(time, 13) * HOUR
        + _parse_two_digits(time, 16) * MINUTE
        + _parse_two_digits(time, 19)
    )
    return timestamp_seconds(
        unix_date(date).cast("bigint") * DAY + second_of_day - offset
    )


def parse_response_size(text: Column) -> Column:
    """Parse a size field; return null unless it is a 64-bit integer such as `512` or `-1_000`."""
    return when(text.rlike(_INTEGER), replace(text, lit("_")).try_cast("bigint"))
