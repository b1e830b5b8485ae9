"""Jobs for keys and table relationships, both inferred from the data and declared in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import local_frame
from tableferry.operators import constraints, dependencies, keys
from tableferry.operators.keys import Link
from tableferry.plans.mapping import order_by_constraints, store_load_order
from tableferry.queries.hospital import CORE_TABLES, PRIMARY_KEY_COLUMNS, RELATIONSHIPS
from tableferry.sources.files import read_table, read_tables
from tableferry.sources.workspace import Workspace

KEY_TEST_TABLES = [
    "prv_tbl",
    "patient_records",
    "enc_log",
    "enc_changes",
    "wh_patients",
]
_COMMON_SEARCH_TABLES = [
    *CORE_TABLES,
    "enc_changes",
    "mapping_proposals",
    "review_decisions",
]
KEY_SEARCH_TABLES = [
    *_COMMON_SEARCH_TABLES,
    "wh_patients",
    "orders",
    "lineitem",
    "events",
    "conversations",
]
LINK_SEARCH_TABLES = [*_COMMON_SEARCH_TABLES, "documents", "labels"]

EXACT_INCLUSION_LINKS = [
    *RELATIONSHIPS,
    Link.between("enc_changes.pat_id", "patient_records.pat_id"),
    Link.between("enc_log.pat_id", "wh_patients.patient_id"),
    Link.between("wh_patients.patient_id", "patient_records.pat_id"),
]
APPROX_INCLUSION_LINKS = [
    Link.between("enc_log.pat_id", "patient_records.pat_id"),
    Link.between("enc_changes.pat_id", "patient_records.pat_id"),
    Link.between("patient_records.pat_id", "wh_patients.patient_id"),
    Link.between("dx_codes.enc_id", "enc_log.enc_id"),
    Link.between("enc_changes.enc_id", "enc_log.enc_id"),
    Link.between("enc_log.enc_id", "dx_codes.enc_id"),
]


def _read_linked_tables(
    spark: SparkSession, data_dir: str, links: list[Link]
) -> dict[str, DataFrame]:
    return read_tables(
        spark, data_dir, sorted({column.table for link in links for column in link})
    )


def verify_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each column in ``KEY_TEST_TABLES`` is a single-column candidate key."""
    return keys.verify_keys(read_tables(spark, data_dir, KEY_TEST_TABLES))


def discover_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's verified primary key, if any, with a tier ranking how strongly its name suggests a key."""
    primary_keys = keys.discover_primary_keys(
        read_tables(spark, data_dir, KEY_SEARCH_TABLES), PRIMARY_KEY_COLUMNS
    )
    rows = [(table, *(key or (None, None))) for table, key in primary_keys.items()]
    return local_frame(spark, rows, "table_name STRING, key_column STRING, tier INT")


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys by matching column names to discovered primary keys, then verify them on every value."""
    tables = read_tables(spark, data_dir, LINK_SEARCH_TABLES)
    return keys.discover_foreign_keys(
        tables, keys.discover_primary_keys(tables, PRIMARY_KEY_COLUMNS)
    )


def verify_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all values of each child column exist in its parent, even when only one is a string column."""
    return keys.verify_inclusion(
        _read_linked_tables(spark, data_dir, EXACT_INCLUSION_LINKS),
        EXACT_INCLUSION_LINKS,
    )


def approx_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the containment of column pairs to shortlist candidates for exact verification."""
    return keys.estimate_inclusion(
        _read_linked_tables(spark, data_dir, APPROX_INCLUSION_LINKS),
        APPROX_INCLUSION_LINKS,
    )


def declared_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all declared foreign keys as an edge list, flagging dangling references."""
    return keys.declared_foreign_keys(read_table(spark, data_dir, "source_catalog"))


def resolve_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a deterministic load order for every database, with parent tables before their children."""
    return store_load_order(
        read_table(spark, data_dir, "source_catalog"),
        Workspace.scratch(spark, "load-order"),
    )


def constraints_in_load_order(references: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store one constraint per reference and return each with the resulting load positions of its two tables."""
    workspace = Workspace.scratch(catalog.sparkSession, "constraints")
    return order_by_constraints(
        catalog, constraints.from_references(references, catalog), workspace
    )


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each database's tables by dependency level. Tables at the same level can load in parallel."""
    return dependencies.compute_load_levels(
        read_table(spark, data_dir, "source_catalog")
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables with circular foreign keys, which must load together or have the cycle broken."""
    return dependencies.find_cycle_groups(read_table(spark, data_dir, "source_catalog"))


def required_parent_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's transitive foreign key dependencies, for planning a partial migration."""
    return dependencies.find_transitive_dependencies(
        read_table(spark, data_dir, "source_catalog")
    )
