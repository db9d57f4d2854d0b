"""Failures that jobs raise on purpose."""


class QuaysideError(Exception):
    """Base class of the errors below."""


class InputError(QuaysideError):
    """The input cannot be loaded as it stands. Nothing was written."""


class TableBusyError(QuaysideError):
    """Another job is writing to the table."""


class ConfigurationError(QuaysideError):
    """The session or a table is not set up the way a job needs."""
