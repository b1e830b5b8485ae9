"""Read file streams and write each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tableferry.frames import aggregate
from tableferry.plans.compaction import compact_full_tiers
from tableferry.sources.store import TableStore


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in ``input_path``. The schema is explicit, so the folder may be empty."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(input_path, file_format, schema, **options)


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch and a label that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a stream with a new checkpoint never reuses a label.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"batch-{batch_id}-of-{query_id}")

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append_batch(
    store: TableStore, table: str, batch_df: DataFrame, label: str
) -> None:
    """Append a micro-batch idempotently, then compact the table to limit its folder count."""
    store.append(table, batch_df, label)
    compact_full_tiers(store, table)


def add_to_totals(
    store: TableStore,
    table: str,
    label: str,
    totals_df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: str,
) -> None:
    """Merge a micro-batch's totals into the stored totals, unless the batch has already been applied."""
    labels = store.labels(table)
    if label not in labels:
        if labels:
            totals_df = totals_df.unionByName(
                store.read(table).select(*totals_df.columns)
            )
        store.replace(table, aggregate(totals_df, keys, *agg_exprs), label)
