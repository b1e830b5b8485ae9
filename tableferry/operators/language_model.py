"""Run inference with a user-configured language model on the executors, one prompt per row."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pkgutil import resolve_name

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tableferry.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

Model = Callable[[str, str], str]
"""Takes the instructions and a prompt, and returns the response. Called from multiple threads on the executors."""

MODEL_CONFIG_KEY = "spark.tableferry.model"


def get_configured_model(spark: SparkSession) -> Model | None:
    """Resolve the ``module:function`` in ``spark.tableferry.model``, or return None if it is unset."""
    name = spark.conf.get(MODEL_CONFIG_KEY, None)
    return resolve_name(name) if name else None


def run_inference(
    prompts_df: DataFrame,
    model: Model,
    instructions: str,
    threads_per_task: int = 4,
    waits: tuple[float, ...] = (1, 2, 4),
) -> DataFrame:
    """Call the model on each row's ``prompt_text`` and add its ``response``, or ``call_error`` on failure.

    A failed call is retried after each delay in ``waits`` (seconds) and never fails the job. Calls cost
    money and are nondeterministic, so responses are checkpointed to keep later actions from repeating them.
    """
    result_fields = [
        StructField(name, StringType()) for name in ("response", "call_error")
    ]
    infer_partition = partial(
        _infer_batches,
        partial(_call_with_retries, model, instructions, waits),
        threads_per_task,
    )
    repartitioned_df = prompts_df.repartition(
        prompts_df.sparkSession.sparkContext.defaultParallelism
    )
    return checkpoint(
        repartitioned_df.mapInArrow(
            infer_partition, StructType([*prompts_df.schema, *result_fields])
        )
    )


def _call_with_retries(
    model: Model, instructions: str, waits: tuple[float, ...], prompt: str
) -> tuple[str | None, str | None]:
    for delay in (0, *waits):
        time.sleep(delay)
        try:
            response = model(instructions, prompt)
            return (
                (response, None)
                if isinstance(response, str)
                else (None, "the reply is not text")
            )
        except Exception as error:
            # Record only the exception type: the message may leak an API key or the prompt's sample values.
            error_type = type(error).__name__
    return None, error_type


def _infer_batches(
    call_model: Callable, num_threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(num_threads) as pool:
        for batch in batches:
            results = list(pool.map(call_model, batch["prompt_text"].to_pylist()))
            batch = batch.append_column(
                "response", pa.array([response for response, _ in results], pa.string())
            )
            yield batch.append_column(
                "call_error", pa.array([error for _, error in results], pa.string())
            )
