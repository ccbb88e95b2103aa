"""Exceptions that abort a job before it publishes any output."""


class CreditloomError(Exception):
    """Base class for all creditloom exceptions."""


class SchemaError(CreditloomError):
    """Raised when a required input column is missing or has the wrong type."""


class NoDataError(CreditloomError):
    """Raised when there are no valid transactions or no completed output to read."""
