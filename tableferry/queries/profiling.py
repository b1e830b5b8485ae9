"""Source profiling queries: column statistics, samples, estimates, drift and PII detection."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import aggregate, local_frame
from tableferry.functions.sql import safe_ratio
from tableferry.operators import formats, pii, profile, sketches
from tableferry.operators.profile import COLUMN_KEY
from tableferry.plans.changes import split_batches
from tableferry.plans.profiling import profile_database
from tableferry.plans.running_profile import IncrementalProfile
from tableferry.queries.hospital import (
    CORE_DB_NAME,
    ENCOUNTERS_TABLE,
    RULES,
    read,
    read_core_tables,
)
from tableferry.session import checkpoint
from tableferry.sources.files import read_table, read_tables
from tableferry.sources.workspace import Workspace

FILE_TABLES = ["lineitem", "orders", "events", "documents", "embeddings"]
CI_AI_COLLATION = "UNICODE_CI_AI"
DRIFT_COLUMNS = ["enc_typ_cd", "pmt_st_cd", "prv_id"]
PLACEHOLDER_CANDIDATE_COLUMNS = {
    "patient_records": ["dob", "lst_nm", "created_ts"],
    "enc_log": ["pat_id", "prv_id", "bill_amt"],
    "dx_codes": ["dx_cd"],
}
DELIVERY_PROFILE = "delivery_profile"
RUN_REPORT_SCHEMA = "run_id INT, column_name STRING, row_count BIGINT, null_count BIGINT, null_rate DOUBLE, mark TIMESTAMP_NTZ"


def profile_source_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the core database profile and return each column's definition, counts and PII classification."""
    source = read_core_tables(spark, data_dir, "source_catalog")
    catalog = source.pop("source_catalog")
    return profile_database(
        source, CORE_DB_NAME, Workspace.scratch(spark, "profile"), catalog
    ).selectExpr(
        *COLUMN_KEY,
        *("data_type", "is_nullable", "is_primary_key", "column_default"),
        *("row_count", "null_count", "null_rate", "cardinality"),
        "is_pii",
        "array_join(pii_categories, ',') AS pii_categories",
    )


def profile_with_collation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case- and accent-insensitive cardinalities and value counts, along with the exact cardinalities."""
    source = read_core_tables(spark, data_dir)
    workspace = Workspace.scratch(spark, "profile")
    stored_profile = profile_database(
        source, CORE_DB_NAME, workspace, collation=CI_AI_COLLATION
    )
    all_values_expr = "IF(value_counts IS NULL, NULL, sample_values)"
    values = stored_profile.selectExpr(
        "*", f"posexplode_outer({all_values_expr}) AS (place, value_text)"
    )
    return values.selectExpr(
        *(*COLUMN_KEY, "cardinality", "exact_cardinality", "value_text"),
        "value_counts[value_text] AS row_count",
        "value_spellings[value_text] AS spellings",
        "place + 1 AS value_rank",
    )


def profile_file_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tables whose schemas come only from their files, including long text and array columns."""
    return profile.column_statistics(read_tables(spark, data_dir, FILE_TABLES))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls for every core column. This part of the profile is cheap enough for every run."""
    return profile.null_profile(read_core_tables(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value in the low-cardinality core columns to expose invalid codes before mapping."""
    low_cardinality_columns = sketches.few_valued_columns(
        read_core_tables(spark, data_dir)
    )
    return profile.value_distribution(
        profile.value_frequencies(low_cardinality_columns)
    )


def sample_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, deterministic sample of values for each core column."""
    return profile.column_samples(read_core_tables(spark, data_dir)).select(
        *COLUMN_KEY, "sample_no", "value_text"
    )


def sample_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common formats, with examples, for text columns in the core tables and legacy warehouse."""
    return formats.sample_formats(
        formats.select_text_columns(read_core_tables(spark, data_dir, "wh_patients"))
    )


def code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely code columns in the core tables and count values that differ only in case or padding."""
    low_cardinality_columns = sketches.few_valued_columns(
        read_core_tables(spark, data_dir)
    )
    return profile.code_columns(profile.value_frequencies(low_cardinality_columns))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and codes in each encounter batch that are absent from the profile the rules were based on."""
    encounters, changes = read(spark, data_dir, "enc_log", "enc_changes")
    frequencies = profile.value_frequencies(
        {"enc_log": encounters.select(*DRIFT_COLUMNS)}
    )
    baseline = Workspace.scratch(spark, "drift").tables.replace(
        "baseline_frequencies", frequencies
    )
    deduplicated_changes = changes.select(
        "change_id", "batch_no", *DRIFT_COLUMNS
    ).distinct()
    return profile.profile_drift(
        baseline, deduplicated_changes, "batch_no", DRIFT_COLUMNS
    )


def _build_incremental_profile(
    spark: SparkSession, data_dir: str
) -> IncrementalProfile:
    """Build an incremental profile from the encounters snapshot and then each weekly batch, profiled separately."""
    encounters, changes = read(spark, data_dir, ENCOUNTERS_TABLE, "enc_changes")
    incremental_profile = IncrementalProfile(
        Workspace.scratch(spark, "running-profile"), CORE_DB_NAME
    )
    incremental_profile.add(ENCOUNTERS_TABLE, encounters, "copy")
    for batch_no, batch in split_batches(changes, "batch_no").items():
        incremental_profile.add(
            ENCOUNTERS_TABLE, batch.select(*encounters.columns), f"batch {batch_no}"
        )
    return incremental_profile


def counts_and_samples(incremental_profile: IncrementalProfile) -> DataFrame:
    """Return each column's counts, with one row per sample value."""
    samples = incremental_profile.columns().selectExpr(
        "*", "posexplode_outer(sample_values) AS (place, value_text)"
    )
    metric_columns = "row_count", "null_count", "null_rate", "cardinality"
    return samples.selectExpr(
        "column_name", *metric_columns, "place + 1 AS sample_no", "value_text"
    )


def profile_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts and samples across all encounter batches without rescanning earlier batches."""
    return counts_and_samples(_build_incremental_profile(spark, data_dir))


def profile_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new values per batch and encounter column, and report whether the column is still a candidate key."""
    return _build_incremental_profile(spark, data_dir).growth().drop("table_name")


def _delivery_null_profiles(
    spark: SparkSession, data_dir: str
) -> list[tuple[int, DataFrame]]:
    """Return a null profile for each encounter batch, in ascending batch order."""
    null_count_entries = ", ".join(
        f"'{rule.source_column}', count_if({rule.source_column} IS NULL)"
        for rule in RULES["enc_log"]
    )
    agg_exprs = (
        "count(*) AS row_count",
        "max(enc_dt) AS mark",
        f"map({null_count_entries}) AS nulls",
    )
    batch_stats = aggregate(
        read_table(spark, data_dir, "enc_changes"), ["batch_no"], *agg_exprs
    )
    reports = batch_stats.selectExpr(
        "* EXCEPT (nulls)", "explode(nulls) AS (column_name, null_count)"
    )
    reports = checkpoint(
        reports.selectExpr("*", f"{safe_ratio('null_count', 'row_count')} AS null_rate")
    )
    return [
        (run_id, report.drop("batch_no"))
        for run_id, report in split_batches(reports, "batch_no").items()
    ]


def accumulate_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's null profile to a JSON report history and read the history back.

    The first run is recorded twice to simulate a retry, which overwrites only that run's report.
    """
    if not (run_reports := _delivery_null_profiles(spark, data_dir)):
        return local_frame(spark, [], RUN_REPORT_SCHEMA)
    workspace = Workspace.scratch(spark, "run-reports")
    for run_id, report in [*run_reports, run_reports[0]]:
        workspace.record(DELIVERY_PROFILE, run_id, report)
    return workspace.reports.read(DELIVERY_PROFILE, RUN_REPORT_SCHEMA)


def latest_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's null rate between the two latest stored reports, reading only those runs."""
    reports_by_run = dict(_delivery_null_profiles(spark, data_dir))
    workspace = Workspace.scratch(spark, "run-reports")
    for run_id, report in reports_by_run.items():
        workspace.record(DELIVERY_PROFILE, run_id, report)
    latest_run_ids = list(reports_by_run)[-2:]
    latest_reports = (
        workspace.read_runs(DELIVERY_PROFILE, *latest_run_ids)
        if reports_by_run
        else local_frame(spark, [], RUN_REPORT_SCHEMA)
    )
    metrics_struct = "struct(run_id, null_count, null_rate)"
    agg_exprs = (
        f"max({metrics_struct}) AS new",
        f"IF(count(*) > 1, min({metrics_struct}), NULL) AS old",
    )
    return aggregate(latest_reports, ["column_name"], *agg_exprs).selectExpr(
        *("column_name", "new.run_id", "new.null_rate"),
        "old.run_id AS earlier_run_id",
        "old.null_rate AS earlier_null_rate",
        "old.null_count <=> 0 AND new.null_count > 0 AS nulls_appeared",
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every core column and flag candidate keys."""
    return sketches.estimate_cardinality(read_core_tables(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and hot keys: values that make up at least 1% of a high-cardinality column."""
    tables = read_tables(spark, data_dir, PLACEHOLDER_CANDIDATE_COLUMNS)
    candidates = {
        table: tables[table].select(*columns)
        for table, columns in PLACEHOLDER_CANDIDATE_COLUMNS.items()
    }
    return sketches.frequent_values(candidates)


def pii_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column name and sample value matches that flag catalog columns as possible PII."""
    catalog = read_table(spark, data_dir, "source_catalog")
    return pii.find_pii_evidence(catalog).select(
        "column_id", "method", "category", "match_count"
    )


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII columns in each source table to support access control decisions."""
    return pii.sensitive_tables(
        pii.flag_columns(read_table(spark, data_dir, "source_catalog"))
    )


def pii_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every value in the core text columns for PII that a ten-value sample could miss."""
    return pii.scan_values(read_core_tables(spark, data_dir))
