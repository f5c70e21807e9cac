"""Request path parsing: page detection, file types, canonicalisation and query strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)

# Hex codes of the RFC 3986 unreserved characters: - . 0-9 A-Z _ a-z ~
_UNRESERVED_HEX = "(?i:2[DE]|3[0-9]|4[1-9A-F]|5[0-9AF]|6[1-9A-F]|7[0-9AE])"
# File extensions of static assets: stylesheets, scripts and images.
_ASSET_EXTENSION_PATTERN = r"(?i)\.(?:css|js|gif|ico|jpg|jpeg|png|webp)\z"


def strip_query(path: Column | str) -> Column:
    """Return the path up to its first `?`."""
    return substring_index(path, "?", 1)


def strip_fragment(path: Column | str) -> Column:
    """Return the path up to its first `#`."""
    return substring_index(path, "#", 1)


def is_page(resource: Column) -> Column:
    """Check whether a path without a query string is a page, i.e. ends in `/` or `.html`."""
    return resource.endswith("/") | resource.endswith(".html")


def is_asset(resource: Column) -> Column:
    """Check whether a path without a query string is a stylesheet, script or image."""
    return right(resource, lit(5)).rlike(_ASSET_EXTENSION_PATTERN)


def file_extension(path: Column | str) -> Column:
    """Return the lowercase extension if it is 1 to 5 ASCII letters or digits, else `(none)`."""
    suffix = right(strip_query(strip_fragment(path)), lit(6))
    extensions = regexp_extract_all(suffix, lit(r"\.(\p{Alnum}+)\z"))
    return coalesce(lower(get(extensions, 0)), lit("(none)"))


def _decode_unreserved(path: Column) -> Column:
    """Percent-decode unreserved characters once, leaving everything else unchanged."""
    escaped = regexp_replace(path, f"%(?!{_UNRESERVED_HEX})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def _resolve_segments(path: Column) -> Column:
    """Resolve empty, `.` and `..` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        # A trailing slash is represented by an empty last segment, which the next one replaces.
        folders = array_remove(acc, "")
        parents = F.slice(folders, 1, greatest(size(folders) - 1, lit(0)))
        return (
            when(segment == "..", array_append(parents, ""))
            .when(segment == ".", array_append(folders, ""))
            .otherwise(array_append(folders, segment))
        )

    segments = aggregate(split(path, "/"), array().cast("array<string>"), apply_segment)
    return concat(lit("/"), array_join(segments, "/"))


def canonical_path(path: Column | str) -> Column:
    """Canonicalise an absolute path so that paths to the same resource compare equal.

    Strip the query string and fragment, decode unreserved characters, resolve repeated slashes and
    dot segments, and drop a trailing `index.html`. Case and Unicode form are preserved.
    """
    resource = strip_query(strip_fragment(path))
    needs_normalising = (
        resource.contains("%") | resource.contains("//") | resource.contains("/.")
    )
    normalised = when(
        needs_normalising, _resolve_segments(_decode_unreserved(resource))
    ).otherwise(resource)
    return regexp_replace(normalised, r"/index\.html\z", "/")


def _substring_after(text: Column, delimiter: str) -> Column:
    """Return the text after the first `delimiter`, or an empty string if there is none."""
    return substr(text, length(substring_index(text, delimiter, 1)) + 2)


def split_query_parameters(path: Column | str) -> Column:
    """Split a path's query string into its non-empty `name=value` parameters, in order."""
    return array_remove(split(_substring_after(strip_fragment(path), "?"), "&"), "")


def parameter_name(parameter: Column) -> Column:
    """Return a query parameter's name without decoding it."""
    return substring_index(parameter, "=", 1)


def parameter_value(parameter: Column) -> Column:
    """Form-decode a query parameter's value. A stray `%` is kept; invalid UTF-8 becomes U+FFFD."""
    escaped = regexp_replace(
        _substring_after(parameter, "="), r"%(?!\p{XDigit}{2})", "%25"
    )
    # The JVM emits one U+FFFD for an encoded surrogate, whereas Unicode calls for one per byte.
    # Substituting an always-invalid lead byte produces the expected count.
    return url_decode(regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))
