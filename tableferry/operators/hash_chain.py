"""Compute the audit log hash chain. This step is sequential because each hash depends on the previous one."""

import json
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext

from tableferry.session import register_pickle_by_value

register_pickle_by_value(__name__)

PASSTHROUGH_COLUMNS = ["db_name", "logged_at", "node", "status", "detail", "payload"]
HASH_INPUT_COLUMNS = ["entries", "head_hash", "opening", "middle", "closing"]


def link_entries(
    last_line_id: int, new_entry_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign IDs and hashes to events sorted by chain, keeping only one batch and the head hash in memory.

    Spark has already serialized the text around the entry ID and the previous hash. Each partition has
    its own line ID range, so line IDs are unique and deterministic across task retries.
    """
    next_line_id = last_line_id + 1 + TaskContext.get().partitionId() * new_entry_count
    current_db, entry_id, head_hash = None, 0, None
    for batch in batches:
        entry_ids, prev_hashes, entry_hashes = [], [], []
        for db_name, entry_count, stored_head_hash, prefix, middle, suffix in zip(
            *(batch[name].to_pylist() for name in ("db_name", *HASH_INPUT_COLUMNS))
        ):
            if db_name != current_db:
                current_db = db_name
                entry_id = entry_count or 0
                head_hash = stored_head_hash
            entry_id += 1
            entry_ids.append(entry_id)
            prev_hashes.append(head_hash)
            head_hash = sha256(
                f"{prefix}{entry_id}{middle}{json.dumps(head_hash)}{suffix}{head_hash or ''}".encode()
            ).hexdigest()
            entry_hashes.append(head_hash)
        new_columns = {
            "line_id": pa.array(
                range(next_line_id, next_line_id + len(batch)), pa.int64()
            ),
            "entry_id": pa.array(entry_ids, pa.int64()),
            "prev_hash": pa.array(prev_hashes, pa.string()),
            "entry_hash": pa.array(entry_hashes, pa.string()),
        }
        next_line_id += len(batch)
        yield pa.record_batch(
            {name: batch[name] for name in PASSTHROUGH_COLUMNS} | new_columns
        )
