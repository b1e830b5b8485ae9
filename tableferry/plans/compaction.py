"""Keeping a folder table quick to read, however many loads, batches and merges it has taken.

Compaction reads only the stored table and publishes its result in one step, so a stopped one changes nothing. Rows,
the table's mark and the labels of its writes all stay: a batch that is replayed afterwards still adds nothing.
"""

from collections.abc import Mapping

from tableferry.sources.clustering import ClusteringSpec
from tableferry.sources.store import TableStore

# So many folders of about one size are merged into one, which then belongs to the next tier.
FOLDERS_PER_TIER = 8
# All smaller folders form one tier.
SMALLEST_TIER_BYTES = 1 << 20
# Larger folders are left alone. Merging them would hold up a load for long, and spare a reader little.
MAX_COMPACTION_BYTES = 32 << 30
# Stored changes are folded into their table once they amount to this share of it.
MAX_CHANGE_RATIO = 0.25


def compact(
    store: TableStore, table: str, clustering: ClusteringSpec | None = None
) -> None:
    """Rewrite a table as one folder with no changes left to apply. With a ``clustering``, keep it so from now on.

    A table that is compact already is left alone.
    """
    change = store.change(table)
    if (
        change.update_sizes
        or len(change.part_sizes) != 1
        or clustering not in (None, change.clustering)
    ):
        change.rewrite(clustering)
        change.publish()


def compact_full_tiers(store: TableStore, table: str) -> None:
    """Merge the folders of each full tier, which is cheap enough to follow every write. Mostly it starts no job.

    A table keeps a number of folders that is logarithmic in its size, and a row is rewritten about once per tier.
    """
    change = store.change(table)
    while tier := _find_lowest_full_tier(change.update_sizes):
        if sum(change.update_sizes.values()) >= MAX_CHANGE_RATIO * sum(
            change.part_sizes.values()
        ):
            change.rewrite()
        else:
            change.merge_updates(tier)
    while tier := _find_lowest_full_tier(change.part_sizes):
        change.merge_parts(tier)
    if change.has_writes:
        change.publish()


def _find_lowest_full_tier(sizes: Mapping[str, int]) -> list[str]:
    """The folders of the lowest tier that has enough of them, if any."""
    lowest, limit = 0, SMALLEST_TIER_BYTES
    while lowest < MAX_COMPACTION_BYTES:
        tier = [
            folder
            for folder, size in sizes.items()
            if lowest <= size < min(limit, MAX_COMPACTION_BYTES)
        ]
        if len(tier) >= FOLDERS_PER_TIER:
            return tier
        lowest, limit = limit, limit * FOLDERS_PER_TIER
    return []
