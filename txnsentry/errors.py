"""Exceptions and validation helpers for invalid input."""

from collections.abc import Collection, Iterable


class InputError(ValueError):
    """The data or configuration is invalid for the requested job."""


class MissingColumnError(InputError):
    """A table is missing required columns."""


class NoFraudError(InputError):
    """The data has no fraud rows to oversample or train on."""


def require_columns(available: Collection[str], required: Iterable[str]) -> None:
    """Fail fast with a ``MissingColumnError`` listing all required columns that are missing."""
    missing = [column for column in required if column not in available]
    if missing:
        raise MissingColumnError(f"missing column(s): {', '.join(missing)}")
