"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last return the ``documents`` schema and drop any extra columns. The first
stage removes null and empty texts, and the second removes duplicate rows. All stages accept an empty DataFrame and
process full texts, at a cost linear in text length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm import decontamination, mixing, quality_rules, queries, simhash
from tableferry.session import materialize, new_scratch_path
from tableferry.sources.files import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Metadata key on doc_id that holds the path to the stored mixture order. Column metadata survives a Parquet round trip.
MIX_ORDER = "mix_order"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the static quality rules and those learned from the labels."""
    rules = quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.drop_rejected(docs.select(*DOCUMENT_COLUMNS), rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS),
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_BIT_DISTANCE,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = decontamination.Benchmark(read_table(spark, sf_dir, "benchmark"))
    return decontamination.find_leaks(
        docs.select(*DOCUMENT_COLUMNS), benchmark
    ).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting one row per document for each epoch that samples from it.

    Each row keeps its document ID, contains only the sampled words, and has ``n_chars`` recomputed. Texts with no words
    are skipped. The schema has no shard or slot columns, so those assignments are stored separately (see ``MIX_ORDER``).
    """
    mixture = queries.weighted_mixture(docs.select(*DOCUMENT_COLUMNS))
    order_path = new_scratch_path(spark, "mix-order")
    mixture.order().write.parquet(order_path)
    mixed_df = mixture.documents().selectExpr(
        "* EXCEPT (n_chars)", "bigint(length(text)) AS n_chars"
    )
    return mixed_df.withMetadata("doc_id", {MIX_ORDER: order_path})


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, as token IDs to a new ``folder``, then read back and return the index.

    Mixtures are ordered by shard and slot; any other input is ordered by ID. A null or empty text produces only the
    end-of-document token.
    """
    output_dir = new_scratch_path(spark, "tokens")
    order_path = docs.schema["doc_id"].metadata.get(MIX_ORDER)
    if order_path:
        docs = mixing.with_mix_positions(docs, spark.read.parquet(order_path))
    return queries.export_tokens(docs, output_dir, order_path and "place").withColumn(
        "folder", F.lit(output_dir)
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
