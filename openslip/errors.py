"""Exceptions that callers can handle."""


class OpenslipError(Exception):
    """Base class for this package's exceptions."""


class SettingsError(OpenslipError):
    """A required setting is missing or invalid."""


class DeliveryError(OpenslipError):
    """A delivery cannot be loaded. No event table has been changed."""


class StorageError(OpenslipError):
    """A file could not be read from storage, for reasons unrelated to its contents."""


class PublishError(OpenslipError):
    """A table's contents do not match the expected data, or would not match after the write."""


class BatchUnavailableError(OpenslipError):
    """The requested batch is no longer in the table or never existed."""


class ConvergenceError(OpenslipError):
    """An iterative job did not converge within its iteration limit."""
