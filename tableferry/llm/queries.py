"""Predefined corpus jobs over DataFrames or a directory with the documents, labels, benchmark and pages tables."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import lookup_join
from tableferry.llm import (
    bpe,
    decontamination,
    mixing,
    quality_classifier,
    quality_rules,
    simhash,
)
from tableferry.llm.conversation_repair import FAULTS, repair_conversations
from tableferry.llm.encoding import resolve_tokenizer_path
from tableferry.llm.hard_negatives import mine_hard_negatives
from tableferry.llm.substring_dedup import remove_repeated_passages
from tableferry.llm.token_counts import apply_edits, count_tokens
from tableferry.llm.token_output import read_tokens, write_tokens
from tableferry.llm.url_filter import UrlRule, classify_urls
from tableferry.llm.warc_reader import read_warc
from tableferry.llm.warc_writer import (
    PAGE_ID_FIELD,
    PAYLOAD_LENGTH_FIELD,
    REFERS_TO_PAGE_FIELD,
    write_warc,
)
from tableferry.operators.ordering import number_rows
from tableferry.session import materialize, new_scratch_path
from tableferry.sources.files import read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
REPEATED_PASSAGE_WORDS = 35
ANCHOR_EVERY = 50

# Assigned round-robin to the sources, sorted in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Toxic text ranks below junk. As the middle grade, its score would have to fall between two thresholds, so weights
# large enough to detect a few offensive terms would push a text with many of them out of that range.
OFFENSIVE, JUNK, CLEAN = range(3)


def weighted_mixture(docs: DataFrame) -> mixing.Mixture:
    """Mix 150% of the corpus words by ``SOURCE_WEIGHTS``, with at most two epochs per source. Null sorts last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS is_null")
    )
    ranked_df = number_rows(materialize(sources), [], ["is_null", "source"], "rank")
    weights = ranked_df.selectExpr(
        "source",
        f"array{SOURCE_WEIGHTS}[int((rank - 1) % {len(SOURCE_WEIGHTS)})] AS weight",
    )
    return mixing.mix_sources(docs, weights, total_share=1.5, max_epochs=2)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Derive ``grade`` from the ``toxic`` and ``quality`` flags. It is null if a null flag leaves it undetermined."""
    grade_expr = f"CASE WHEN toxic = 1 THEN {OFFENSIVE} WHEN quality = 0 THEN {JUNK} WHEN quality > toxic THEN {CLEAN} END"
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


def export_tokens(
    docs: DataFrame, output_dir: str, order_column: str | None = None
) -> DataFrame:
    """Write token shards to ``output_dir``, read them back, and return each document's offset, length and CRC-32."""
    write_tokens(docs, output_dir, resolve_tokenizer_path(), order_column=order_column)
    tokens_df = read_tokens(docs.sparkSession, output_dir, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix, with its source's size and target."""
    return weighted_mixture(read_table(spark, sf_dir, "documents")).usage()


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from quality labels."""
    docs = read_table(spark, sf_dir, "documents")
    return quality_rules.evaluate_quality(
        docs, quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade (0 toxic, 1 junk, 2 clean), marking it as kept if it is likely clean."""
    docs = read_table(spark, sf_dir, "documents")
    ratings = graded_labels(read_table(spark, sf_dir, "labels"))
    return quality_classifier.grade_documents(
        docs, quality_classifier.train_grader(docs, ratings), CLEAN
    )


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards to the shared scratch directory, then read back and checksum each one."""
    return export_tokens(
        read_table(spark, sf_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, with the supporting evidence."""
    benchmark = decontamination.Benchmark(read_table(spark, sf_dir, "benchmark"))
    return decontamination.find_leaks(
        read_table(spark, sf_dir, "documents"), benchmark
    ).verdicts()


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return each document's word counts and the remaining text's SHA-256."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=REPEATED_PASSAGE_WORDS
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest match in ``URL_RULES``, falling back to the default vocabulary."""
    return classify_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory, read them back, and return each record's metadata.

    Length and digest come from the payload for responses, and from the headers for revisits, which have no payload.
    """
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), output_dir)
    is_revisit = "record_type = 'revisit'"
    return read_warc(spark, output_dir).selectExpr(
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        f"IF({is_revisit}, bigint(fields['{PAYLOAD_LENGTH_FIELD.lower()}']), length(payload)) AS payload_bytes",
        f"IF({is_revisit}, substring_index(fields['warc-payload-digest'], ':', -1), payload_sha1) AS payload_digest",
        "record_type",
        f"bigint(fields['{REFERS_TO_PAGE_FIELD.lower()}']) AS refers_to",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    return simhash.find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def token_counts_after_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each document's token count before and after the edits, and the number of re-encoded characters."""
    edited_df = apply_edits(
        count_tokens(docs, resolve_tokenizer_path()), edits, resolve_tokenizer_path()
    )
    return edited_df.selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "n_edits",
        "reencoded_chars",
    )


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives per anchor (every 50th id) and three hard negatives at 50-95% of each positive's score."""
    return mine_hard_negatives(embeddings, f"vec_id % {ANCHOR_EVERY} = 0")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    encoded_df = bpe.encode_texts(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path()
    )
    digest_expr = (
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256"
    )
    stats_df = encoded_df.selectExpr(
        "*", "bigint(size(token_ids)) AS n_tokens", digest_expr
    )
    return bpe.decode_tokens(stats_df, resolve_tokenizer_path()).selectExpr(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "n_words",
        "n_merged_words",
    )


def conversation_repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report faults, repair cost, audit and digest per ``conv_id`` in ``conversations``, even those without turns."""
    report_df = lookup_join(
        conversations.select("conv_id").distinct(),
        repair_conversations(turns).report(),
        ["conv_id"],
    )
    return report_df.selectExpr(
        "conv_id",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("gaps", *FAULTS, "illegal", "cost")
        ),
        "coalesce(audit, '') AS audit",
        "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
    )
