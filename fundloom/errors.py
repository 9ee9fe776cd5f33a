"""Exceptions raised when a job encounters invalid data."""


class DataError(Exception):
    """Base class for job failures caused by data rather than by the cluster or the code."""


class ConstraintError(DataError):
    """Rows violate a not-null, check, unique or foreign key constraint."""


class ReconciliationError(DataError):
    """The loaded data does not reconcile with the source."""


class MalformedFileError(DataError):
    """A file is not well-formed CSV or is missing a required column."""
