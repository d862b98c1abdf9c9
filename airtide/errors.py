"""Exceptions that callers can catch and handle."""


class AirtideError(Exception):
    """Base class for all data-related errors raised by this library."""


class SchemaError(AirtideError):
    """A required column is missing from a table or has the wrong type."""


class MissingDataError(AirtideError):
    """A table, year or model version required by a job is missing or empty."""


class InsufficientHistoryError(AirtideError):
    """There is too little history for the requested backtest or fit."""


class ConcurrentWriteError(AirtideError):
    """Another writer committed to the same table first."""


class DuplicateKeyError(AirtideError):
    """A batch for a keyed table contains duplicate keys."""
