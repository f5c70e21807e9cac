"""Exception types raised by the library."""


class FootfallError(Exception):
    """Base class for all footfall errors."""


class NoValidRecordsError(FootfallError, ValueError):
    """The input contains no valid requests to summarise."""


class SchemaError(FootfallError, ValueError):
    """A required column is missing or has the wrong data type."""


class InputError(FootfallError, OSError):
    """An input file could not be read."""


class OutputError(FootfallError, OSError):
    """An output could not be written, or writing it would destroy other data."""


class ReconciliationError(FootfallError):
    """The stored outputs of a load do not account for every input line."""


def require_positive(name: str, value: int) -> None:
    """Raise `ValueError` if a count, size or duration is less than 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
