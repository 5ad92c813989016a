"""Exceptions raised by extraction gates and warehouse loads."""


class SchemaValidationError(Exception):
    """A dataset lacks a required column, has no contract, or fails a strict cast."""


class DataQualityError(Exception):
    """A dataset breaks a row-count, null-ratio or duplicate-ratio threshold."""


class LoadVerificationError(RuntimeError):
    """A stored table's row count differs from the rows that were written."""
