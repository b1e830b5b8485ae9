"""Generate table overviews, missing column descriptions and Markdown output for the data dictionary.

Facts always come from the dictionary; the model only phrases them. If no model is configured or a call
fails, the text falls back to a template filled with the same facts.
"""

from pyspark.sql import DataFrame

from tableferry.frames import aggregate
from tableferry.functions.sql import literal
from tableferry.functions.text import strip_whitespace
from tableferry.operators.dictionary import describe_columns
from tableferry.operators.language_model import Model, run_inference

COLUMN_INSTRUCTIONS = """\
The JSON below names a warehouse column, its source column and its rule. Say in one plain sentence what
the column holds. Add no meaning, unit or code legend that the JSON does not give."""

TABLE_INSTRUCTIONS = """\
The JSON below lists the columns of a migrated table. Write one short paragraph of plain text on what the
table holds and on what its users should watch for, such as sensitive columns. State only what the JSON gives."""

MARKDOWN_SORT_COLUMNS = ["db_name", "table_name", "target_column", "prompt_id"]

_TABLE_KEY_EXPRS = ["db_name", "source_table AS table_name"]

# Maps each Markdown table header to the SQL expression for its cells.
_MARKDOWN_COLUMNS = {
    "Target column": "concat(target_column, IF(is_primary_key, ' (key)', ''))",
    "Source column": "source_column",
    "Source type": "data_type",
    "Rule": "transformation",
    "Confidence": "CAST(confidence AS STRING)",
    "Sensitive": "pii_categories",
    "Review": "concat_ws(': ', review_decision, override_note)",
    "Description": "description",
    "Prompt": "prompt_id",
}


def _clean_response_expr(response_col: str) -> str:
    """Build SQL to strip the code fences and headings that models tend to add. An empty result becomes null."""
    markup_regex = literal(r"(?m)^(```|#).*$")
    return f"nullif({strip_whitespace(f'regexp_replace({response_col}, {markup_regex}, {literal("")})')}, '')"


def generate_descriptions(
    dictionary_df: DataFrame, model: Model | None = None
) -> DataFrame:
    """Add a description to every entry. The model is called only for entries without an approved meaning."""
    if model is None:
        return describe_columns(dictionary_df)
    prompt_expr = "to_json(struct(source_table, target_column, source_column, transformation)) AS prompt_text"
    prompts_df = dictionary_df.filter("coalesce(inferred_meaning, '') = ''").selectExpr(
        "prompt_id", prompt_expr
    )
    responses_df = run_inference(prompts_df, model, COLUMN_INSTRUCTIONS)
    return describe_columns(
        dictionary_df,
        responses_df.selectExpr(
            "prompt_id", f"{_clean_response_expr('response')} AS description"
        ),
    )


def generate_overviews(
    dictionary_df: DataFrame, model: Model | None = None
) -> DataFrame:
    """Generate one ``overview`` per table from dictionary entries with descriptions.

    Entries are first aggregated per target column, which bounds each collected list by the table's column count.
    """
    columns_df = aggregate(
        dictionary_df,
        [*_TABLE_KEY_EXPRS, "target_column"],
        "max_by(description, prompt_id) AS description",
        "bool_or(is_primary_key) AS is_key",
        "bool_or(pii_categories != '') AS is_sensitive",
        "bool_or(human_reviewed) AS human_reviewed",
    )
    metadata_expr = (
        "struct(target_column, description, is_key, is_sensitive, human_reviewed)"
    )
    tables_df = aggregate(
        columns_df,
        ["db_name", "table_name"],
        "count(*) AS column_count",
        "count_if(human_reviewed) AS reviewed_count",
        "array_join(sort_array(collect_list(IF(is_key, target_column, NULL))), ', ') AS keys",
        "array_join(sort_array(collect_list(IF(is_sensitive, target_column, NULL))), ', ') AS sensitive",
        f"to_json(struct(table_name AS table, sort_array(collect_list({metadata_expr})) AS columns)) AS prompt_text",
    )
    fallback_expr = """concat_ws(' ',
        format_string('Table %s of %s has %d migrated column(s).', table_name, db_name, column_count),
        IF(keys = '', 'It has no declared key.', concat('Rows are identified by ', keys, '.')),
        IF(sensitive = '', NULL, concat('Restrict access to ', sensitive, '.')),
        format_string('A person decided on %d of its columns.', reviewed_count))"""
    result_df, response_expr = (
        (
            run_inference(tables_df, model, TABLE_INSTRUCTIONS),
            _clean_response_expr("response"),
        )
        if model
        else (tables_df, "NULL")
    )
    origin_expr = f"IF({response_expr} IS NULL, 'derived', 'model') AS origin"
    return result_df.selectExpr(
        "db_name",
        "table_name",
        f"coalesce({response_expr}, {fallback_expr}) AS overview",
        origin_expr,
    )


def with_load_status(overviews_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Append each table's load validation result to its overview. Expects a single database."""
    status_expr = "format_string('Last load (%s): %s of %s row(s), %s.', load_mode, target_rows, source_rows, status)"
    status_df = validation_df.selectExpr(
        "target_table AS table_name", f"{status_expr} AS load_status"
    )
    return overviews_df.join(status_df, "table_name", "left").selectExpr(
        "* EXCEPT (overview, load_status)",
        "concat_ws(' ', overview, load_status) AS overview",
    )


def markdown_lines(dictionary_df: DataFrame, overviews_df: DataFrame) -> DataFrame:
    """Render the dictionary as Markdown fragments: a heading and overview per table, and a row per entry.

    Sorting by ``MARKDOWN_SORT_COLUMNS`` gives document order. The full document is never assembled on one node.
    """
    newline_regex = literal(r"\R")
    escaped_pipe = literal(r"\|")
    cell_exprs = ", ".join(
        f"regexp_replace(replace(coalesce({expr}, ''), '|', {escaped_pipe}), {newline_regex}, ' ')"
        for expr in _MARKDOWN_COLUMNS.values()
    )
    row_expr = f"concat('| ', concat_ws(' | ', {cell_exprs}), ' |') AS markdown"
    table_header = literal(
        f"| {' | '.join(_MARKDOWN_COLUMNS)} |\n|{' --- |' * len(_MARKDOWN_COLUMNS)}"
    )
    heading_expr = f"concat('\\n## ', db_name, '.', table_name, '\\n\\n', overview, '\\n\\n', {table_header}) AS markdown"
    entries_df = dictionary_df.selectExpr(
        *_TABLE_KEY_EXPRS, "target_column", "prompt_id", row_expr
    )
    return entries_df.unionByName(
        overviews_df.selectExpr("db_name", "table_name", heading_expr),
        allowMissingColumns=True,
    )
