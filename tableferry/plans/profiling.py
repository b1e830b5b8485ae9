"""Profile a source database and store the result for downstream stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import Tables, aggregate, query_tables_in_batches, lookup_join
from tableferry.functions.sql import literal
from tableferry.operators import keys, pii, profile
from tableferry.operators.profile import COLUMN_KEY
from tableferry.session import checkpoint
from tableferry.sources.workspace import Workspace

PROFILE_TABLE = "profile"
PROFILED_CONSTRAINTS_TABLE = "profiled_constraints"

_CATALOG_COLUMNS = "column_id data_type is_nullable is_primary_key column_default ref_table ref_column".split()


def infer_catalog(source: Tables, db_name: str) -> DataFrame:
    """Build a fallback catalog from the DataFrame schemas, with no declared keys."""
    return profile.column_catalog(source).selectExpr(
        "CAST(ordinal AS BIGINT) AS column_id",
        f"{literal(db_name)} AS db_name",
        "*",
        "true AS is_nullable",
        "false AS is_primary_key",
        *(
            f"CAST(NULL AS STRING) AS {name}"
            for name in ("column_default", "ref_table", "ref_column")
        ),
    )


def profile_tables(
    source: Tables,
    db_name: str,
    catalog: DataFrame | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Return one row per column with catalog metadata, exact counts, sample values and PII categories.

    Counts and samples share a single shuffle, in which only candidate sample values are shuffled as strings.
    """
    catalog = infer_catalog(source, db_name) if catalog is None else catalog
    summary = checkpoint(profile.value_summary(source, collation))
    return describe_columns(
        profile.summary_statistics(source, summary),
        summary,
        db_name,
        catalog,
        collation,
    )


def describe_columns(
    statistics: DataFrame,
    frequencies: DataFrame,
    db_name: str,
    catalog: DataFrame,
    collation: str | None = None,
) -> DataFrame:
    """Build a profile from column statistics. ``frequencies`` must cover at least each column's smallest values."""
    sorted_samples = (
        "sort_array(collect_list(struct(sample_no, value_text, row_count, spellings)))"
    )

    def value_map_expr(metric: str) -> str:
        return f"IF(bool_and(is_complete), map_from_arrays({sorted_samples}.value_text, {sorted_samples}.{metric}), NULL)"

    samples = aggregate(
        profile.sample_values(frequencies, collation=collation),
        COLUMN_KEY,
        f"{sorted_samples}.value_text AS sample_values",
        f"{value_map_expr('row_count')} AS value_counts",
        f"{value_map_expr('spellings')} AS value_spellings",
    )
    metrics_df = lookup_join(statistics.drop("data_type"), samples, COLUMN_KEY)
    profile_df = metrics_df.join(
        catalog.filter(F.col("db_name") == db_name).select(
            *COLUMN_KEY, *_CATALOG_COLUMNS
        ),
        COLUMN_KEY,
        "left",
    )
    return pii.flag_columns(profile_df).selectExpr(
        f"{literal(db_name)} AS db_name", "*", "size(pii_categories) > 0 AS is_pii"
    )


def profile_database(
    source: Tables,
    db_name: str,
    workspace: Workspace,
    catalog: DataFrame | None = None,
    collation: str | None = None,
    constraints: DataFrame | None = None,
) -> DataFrame:
    """Store the profile, the declared foreign keys and the PII columns per table, and return the profile.

    ``constraints`` overrides the catalog's foreign keys, which are limited to one per column.
    """
    profile_df = query_tables_in_batches(
        workspace.spark,
        source,
        lambda batch: profile_tables(batch, db_name, catalog, collation),
    )
    return store_profile(profile_df, db_name, workspace, constraints)


def store_profile(
    profile_df: DataFrame,
    db_name: str,
    workspace: Workspace,
    constraints: DataFrame | None,
) -> DataFrame:
    stored_profile = workspace.tables.replace(PROFILE_TABLE, profile_df, label=db_name)
    if constraints is not None:
        db_constraints = constraints.filter(F.col("db_name") == db_name)
        constraints = workspace.tables.replace(
            PROFILED_CONSTRAINTS_TABLE, db_constraints, _profile_snapshot_tag(workspace)
        )
    edges = keys.declared_foreign_keys(stored_profile, constraints)
    workspace.tables.replace_all(
        {
            "foreign_keys": edges,
            "sensitive_tables": pii.sensitive_tables(stored_profile),
        }
    )
    return stored_profile


def read_profiled_constraints(workspace: Workspace) -> DataFrame | None:
    """Return the constraints stored with the current profile snapshot, or None if none were stored."""
    labels = workspace.tables.labels(PROFILED_CONSTRAINTS_TABLE)
    return (
        workspace.tables.read(PROFILED_CONSTRAINTS_TABLE)
        if labels and labels == [_profile_snapshot_tag(workspace)]
        else None
    )


def _profile_snapshot_tag(workspace: Workspace) -> str:
    return f"profile {workspace.tables.snapshot(PROFILE_TABLE)}"


def declared_keys(workspace: Workspace) -> dict[str, list[str]]:
    """Return each table's primary key columns from the stored profile, or an empty dict if there is no profile."""
    if (stored_profile := workspace.tables.read_if_exists(PROFILE_TABLE)) is None:
        return {}
    primary_keys = aggregate(
        stored_profile.filter("is_primary_key"),
        ["table_name"],
        "sort_array(collect_list(column_name))",
    )
    return dict(map(tuple, primary_keys.collect()))
