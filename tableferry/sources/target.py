"""The interface that a load target must implement."""

from collections.abc import Callable
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class StagedWrite(NamedTuple):
    """A staged, uncommitted write. Call ``publish`` to commit it or ``discard`` to abort it."""

    publish: Callable[[], None]
    discard: Callable[[], None] = lambda: None


class Target(Protocol):
    def exists(self, table: str) -> bool: ...

    def read(self, table: str) -> DataFrame: ...

    def count(self, table: str) -> int: ...

    def prepare(
        self, table: str, df: DataFrame, increment_label: str | None = None
    ) -> StagedWrite:
        """Stage ``df`` without making it visible to readers. If staging or the commit fails, the table is unchanged.

        The write appends to the table if ``increment_label`` is given, and overwrites it otherwise.
        """
