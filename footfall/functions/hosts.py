"""Column expressions for classifying client hostnames and IP addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate, when

_IPV4_PATTERN = r"\A\d{1,3}(?:\.\d{1,3}){3}\z"


def ascii_lower(host: Column | str) -> Column:
    """Lowercase only ASCII letters, following hostname comparison rules."""
    return translate(host, ascii_uppercase, ascii_lowercase)


def host_type(host: Column) -> Column:
    """Classify a host by format as `ipv4`, `ipv6` or `name`; addresses are not range-checked."""
    return (
        when(host.rlike(_IPV4_PATTERN), "ipv4")
        .when(host.contains(":"), "ipv6")
        .otherwise("name")
    )


def host_network(host: Column, kind: Column) -> Column:
    """Return the IPv4 /24 prefix or a hostname's last two labels. All IPv6 hosts map to `ipv6`."""
    return (
        when(kind == "ipv4", substring_index(host, ".", 3))
        .when(kind == "ipv6", kind)
        .otherwise(substring_index(host, ".", -2))
    )
