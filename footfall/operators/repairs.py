"""Recover requests from malformed lines that can be repaired safely, without guessing values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_replace,
    when,
)

from footfall.functions.log_format import UNKNOWN_SIZE, WHITE_SPACE, trim_whitespace
from footfall.operators import parsing

_WORD = rf'(?:(?!{WHITE_SPACE})[^"])++'
# Layout repairs as (pattern, replacement) pairs. Applied in order.
_LAYOUT_REPAIRS = {
    "extra_fields": (rf'(?<!{WHITE_SPACE})(?:{WHITE_SPACE}++"[^"]*+"){{2}}\z', ""),
    "protocol": (rf'\A([^"]*+"{_WORD} {_WORD})(?="[^"]*+\z)', "$1 HTTP/0.9"),
}


def repair_lines(malformed: DataFrame) -> DataFrame:
    """Apply each matching repair to malformed lines and reparse them with `parse_access_log`.

    `extra_fields` drops the referrer and user agent, `protocol` sets a missing protocol to
    HTTP/0.9, and `size` marks an unparseable size as unknown. Lines that become valid get a
    comma-separated list of the applied `repairs`. The original `line` is left unchanged.
    """
    text = col("_text")
    lines = malformed.withColumn("_text", trim_whitespace(col("line")))
    for name, (pattern, replacement) in _LAYOUT_REPAIRS.items():
        layout_repaired = regexp_replace(text, pattern, replacement)
        lines = lines.withColumns(
            {f"_{name}": text.rlike(pattern), "_text": layout_repaired}
        )

    has_invalid_size = col("reason").eqNullSafe("size")
    size_repaired = concat(
        left(text, length(text) - length("bad_text")), lit(UNKNOWN_SIZE)
    )
    lines = parsing.parse_access_log(lines, "_text").withColumns(
        {
            "_size": has_invalid_size,
            "_text": when(has_invalid_size, size_repaired).otherwise(text),
        }
    )

    flags = {name: f"_{name}" for name in (*_LAYOUT_REPAIRS, "size")}
    applied_repairs = concat_ws(
        ",", *(when(col(flag), name) for name, flag in flags.items())
    )
    return (
        parsing.parse_access_log(lines, "_text")
        .withColumn("repairs", when(col("outcome") == parsing.VALID, applied_repairs))
        .drop("_text", *flags.values())
    )
