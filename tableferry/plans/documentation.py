"""Publish the data dictionary, replacing the previous one."""

from pyspark.sql import DataFrame

from tableferry.errors import MigrationError
from tableferry.operators import narratives
from tableferry.operators.dictionary import build_dictionary
from tableferry.operators.language_model import Model
from tableferry.plans.validation import last_validated_tables
from tableferry.sources.filesystem import list_names
from tableferry.sources.workspace import Workspace

DICTIONARY_TABLE = "data_dictionary"
MARKDOWN_TABLE = "dictionary_markdown"


def publish_dictionary(
    rules: DataFrame,
    workspace: Workspace,
    mappings: DataFrame | None = None,
    columns: DataFrame | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Write the lineage and description of every target column. Fields from omitted inputs are left empty."""
    entries = build_dictionary(rules, mappings, columns)
    return workspace.tables.replace(
        DICTIONARY_TABLE, narratives.generate_descriptions(entries, model)
    )


def publish_markdown(
    dictionary: DataFrame, workspace: Workspace, model: Model | None = None
) -> DataFrame:
    """Write a published dictionary as Markdown, starting each table with its overview and latest validation result."""
    overviews = narratives.generate_overviews(dictionary, model)
    if (validated_tables := last_validated_tables(workspace)) is not None:
        overviews = narratives.with_load_status(overviews, validated_tables)
    return workspace.tables.replace(
        MARKDOWN_TABLE, narratives.markdown_lines(dictionary, overviews)
    )


def export_markdown(lines: DataFrame, output_dir: str) -> None:
    """Export the Markdown to a new or empty directory, as text files whose names sort in document order."""
    if list_names(lines.sparkSession, output_dir):
        raise MigrationError(f"{output_dir} is not empty; name a new folder")
    lines.orderBy(*narratives.MARKDOWN_SORT_COLUMNS).select("markdown").write.mode(
        "append"
    ).text(output_dir)
