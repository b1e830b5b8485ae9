"""Exceptions raised when a migration cannot proceed."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Python exception types raised by a failed Spark job.
JOB_ERRORS = (PySparkException, Py4JJavaError)


class MigrationError(Exception):
    """Base class for migration errors. The message describes what to fix."""


class MissingTableError(MigrationError):
    """Raised when a required table does not exist."""


class UnsupportedSqlError(MigrationError):
    """Raised when a type name or expression has no safe Spark equivalent."""


class RuleError(MigrationError):
    """Raised when rules are invalid and must not be run. Each entry in ``problems`` identifies the affected rule."""

    def __init__(self, problems: Sequence[str]):
        super().__init__("; ".join(problems))
        self.problems = list(problems)
