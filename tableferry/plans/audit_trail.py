"""A persistent, append-only audit log."""

from pyspark.sql import DataFrame

from tableferry.frames import local_frame, union_all
from tableferry.operators import audit
from tableferry.operators.ordering import split_into_passes
from tableferry.session import materialize, run_concurrently
from tableferry.sources.store import TableStore

ENTRIES_PER_PASS = 500_000


class AuditTrail:
    def __init__(self, store: TableStore, table: str = "audit_log"):
        self._store = store
        self._table = table

    def start(self, legacy_entries: DataFrame | None = None) -> "AuditTrail":
        """Create the log if it does not exist, optionally seeded with entries from a legacy system."""
        if not self._store.exists(self._table):
            if legacy_entries is None:
                legacy_entries = local_frame(self._store.spark, [], audit.LOG_SCHEMA)
            self._store.replace(self._table, legacy_entries.select(*audit.LOG_COLUMNS))
        return self

    def read(self) -> DataFrame:
        return self._store.read(self._table)

    def verify(self, expected_heads: DataFrame | None = None) -> DataFrame:
        return audit.verify_chains(self.read(), expected_heads)

    def append(
        self,
        events: DataFrame,
        sort_cols: list[str],
        batch_size: int = ENTRIES_PER_PASS,
    ) -> DataFrame:
        """Append each database's events to its hash chain, ordered by ``sort_cols``, and return the new entries.

        A missing or unreadable log is an error; starting a new one would hide that history was lost.
        Chains are hashed in parallel, but within a chain each hash depends on the previous one. Entries are
        therefore written in batches, which bounds each task's memory use and retry cost. The log is read
        once, each batch passes its chain heads to the next, and all batches are committed atomically.
        """
        transaction = self._store.change(self._table)
        batches, event_count, heads = run_concurrently(
            events.sparkSession,
            [
                lambda: split_into_passes(events, ["db_name"], sort_cols, batch_size),
                events.count,
                lambda: materialize(audit.get_chain_heads(transaction.before())),
            ],
        )
        written_batches = []
        for batch in batches:
            if written_batches:
                heads = materialize(audit.advance_heads(heads, written_batches[-1]))
            last_line_id = heads.selectExpr("coalesce(max(last_line_id), 0)").first()[0]
            written_batches.append(
                transaction.add(
                    audit.link_events(
                        batch, sort_cols, heads, last_line_id, event_count
                    )
                )
            )
        transaction.publish()
        return union_all(written_batches)
