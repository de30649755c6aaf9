"""Errors raised when a job has to stop."""

from __future__ import annotations


class MeterlakeError(Exception):
    """Base class for job failures."""


class MissingInputError(MeterlakeError):
    """A month or table that a job needs has no rows."""


class EmptyOutputError(MeterlakeError):
    """A stage produced no rows where rows are required."""


class DataTestError(MeterlakeError):
    """A declared data test failed; ``results`` holds the rows of the run."""

    def __init__(self, message: str, results=None):
        super().__init__(message)
        self.results = results


class MergeConflictError(MeterlakeError):
    """A staging key that matches the target occurs more than once."""


class BackfillShortfallError(MeterlakeError):
    """Fewer months were published than requested."""

    def __init__(self, message: str, status=None):
        super().__init__(message)
        self.status = status
