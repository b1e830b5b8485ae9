"""Generate typed mapping proposals from a catalog: build the context, request a mapping, and validate the response."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.json_text import json_members, number_member, string_member
from tableferry.functions.sql import literal, names_where
from tableferry.functions.text import decode, is_not_blank
from tableferry.operators.conform import resolve_type_names
from tableferry.operators.language_model import Model, run_inference
from tableferry.operators.review import SOURCE_COLUMN_KEY

INSTRUCTIONS = """\
The JSON below describes one column of a legacy database that is moving to a warehouse.
Answer with a single JSON object and nothing around it. Its members are:
inferred_meaning (one sentence), target_column (snake_case, abbreviations written out),
transformation_rule (one scalar SQL expression over this table's columns), null_handling (one sentence),
edge_cases (a list of strings), confidence (0 to 1) and reasoning.
Keep codes as they are unless their meaning is given. Where the evidence is thin, say so and choose a
confidence under 0.8, which sends the mapping to a person."""

# Common abbreviations in legacy schemas, used to draft proposals without a model.
ABBREVIATIONS = {
    "acct": "account",
    "addr": "address",
    "amt": "amount",
    "appt": "appointment",
    "cd": "code",
    "cnt": "count",
    "dept": "department",
    "desc": "description",
    "dob": "date_of_birth",
    "dt": "date",
    "dx": "diagnosis",
    "enc": "encounter",
    "flg": "flag",
    "fst": "first",
    "id": "id",
    "loc": "location",
    "lst": "last",
    "nm": "name",
    "no": "number",
    "num": "number",
    "pat": "patient",
    "pct": "percent",
    "pmt": "payment",
    "prv": "provider",
    "qty": "quantity",
    "st": "status",
    "ts": "timestamp",
    "txt": "text",
    "typ": "type",
}

_REQUIRED_TEXT_FIELDS = (
    "inferred_meaning",
    "target_column",
    "transformation_rule",
    "null_handling",
)
_PROMPT_FIELDS = (
    "table_name column_name data_type is_primary_key null_rate cardinality sample_values value_counts"
    " sibling_columns refers_to referred_by"
).split()


def with_mapping_context(columns_df: DataFrame) -> DataFrame:
    """Add sibling columns and inbound and outbound foreign keys to each catalog or profile row."""
    table_key = ["db_name", "table_name"]
    table_columns_expr = "sort_array(collect_list(struct(ordinal, column_id, column_name))).column_name AS table_columns"
    inbound_refs_df = aggregate(
        columns_df.filter("ref_table IS NOT NULL AND ref_column IS NOT NULL"),
        ["db_name", "ref_table", "ref_column"],
        "sort_array(collect_list(concat(table_name, '.', column_name))) AS children",
    ).toDF(*table_key, "column_name", "children")
    joined_df = columns_df.join(inbound_refs_df, [*table_key, "column_name"], "left")
    return lookup_join(
        joined_df, aggregate(columns_df, table_key, table_columns_expr), table_key
    ).selectExpr(
        "* EXCEPT (sample_values, table_columns, children)",
        "coalesce(sample_values, array()) AS sample_values",
        "array_remove(table_columns, column_name) AS sibling_columns",
        "concat(ref_table, '.', ref_column) AS refers_to",
        "coalesce(children, array()) AS referred_by",
    )


def propose_mappings(
    columns_df: DataFrame,
    model: Model | None = None,
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
) -> DataFrame:
    """Generate one typed proposal per catalog or profile row, along with its prompt.

    The prompt ID is a hash of the database name and prompt text, so it is deterministic. Without a
    ``model``, responses are drafted from names and declared types; ``proposed_by`` records the method.
    Drafts are unverified heuristics, so they have confidence 0 and always require review.
    """
    context_df = with_mapping_context(columns_df)
    prompt_fields = ", ".join(
        name for name in _PROMPT_FIELDS if name in context_df.columns
    )
    prompts_df = context_df.selectExpr(
        "db_name",
        "table_name AS source_table",
        "column_name AS source_column",
        "data_type",
        f"to_json(struct({prompt_fields})) AS prompt_text",
    ).selectExpr(
        "concat('prompt-', left(sha2(to_json(array(db_name, prompt_text)), 256), 32)) AS prompt_id",
        "*",
    )
    raw_responses_df = (
        run_inference(prompts_df, model, INSTRUCTIONS)
        if model
        else _draft_responses(prompts_df, abbreviations)
    )
    responses_df = raw_responses_df.selectExpr(
        "*",
        f"{literal('model' if model else 'naming_rules')} AS proposed_by",
        "convert_timezone('UTC', localtimestamp()) AS received_at",
    )
    return normalize_responses(responses_df, "prompt_text", "proposed_by", "call_error")


def _draft_responses(
    prompts_df: DataFrame, abbreviations: Mapping[str, str]
) -> DataFrame:
    """Draft responses in the model's format, expanding abbreviations and using the most conservative rule per type."""
    words_expr = r"filter(split(lower(source_column), '[^\\p{L}\\p{M}\\p{N}]+'), word -> word != '')"
    tokenized_df = resolve_type_names(prompts_df).selectExpr(
        "*",
        f"{words_expr} AS words",
        "concat('`', replace(source_column, '`', '``'), '`') AS quoted",
    )
    expanded_words = (
        f"transform(words, word -> {decode('word', abbreviations, otherwise='word')})"
    )
    rule_expr = """CASE
        WHEN resolved_type IN ('CHAR', 'NCHAR') THEN concat('TRIM(', quoted, ')')
        WHEN resolved_type = 'SIGNED' THEN concat('CAST(', quoted, ' AS BIGINT)')
        WHEN resolved_type IN ('DATE', 'DATETIME') THEN concat('CAST(', quoted, ' AS ', resolved_type, ')')
        ELSE quoted END"""
    warning_conditions = {
        "the declared type has no safe equivalent": "resolved_type IS NULL",
        "the name holds an unknown abbreviation": (
            f"size(words) = 0 OR exists(words, word -> length(word) <= 4 AND {decode('word', abbreviations)} IS NULL)"
        ),
        "the codes have no legend": "arrays_overlap(words, array('cd', 'code', 'flg', 'flag'))",
    }
    response_expr = f"""to_json(struct(
        concat('The ', array_join({expanded_words}, ' '), ' of a row of ', source_table, '.') AS inferred_meaning,
        coalesce(nullif(array_join({expanded_words}, '_'), ''), source_column) AS target_column,
        {rule_expr} AS transformation_rule,
        'Nulls stay null.' AS null_handling,
        doubts AS edge_cases,
        0D AS confidence,
        concat_ws('; ', 'Drafted from the name and the declared type, without a model', doubts) AS reasoning))"""
    return tokenized_df.selectExpr(
        "*", f"{names_where(warning_conditions)} AS doubts"
    ).selectExpr(
        *prompts_df.columns,
        f"{response_expr} AS response",
        "CAST(NULL AS STRING) AS call_error",
    )


def normalize_responses(
    responses_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Parse raw responses into typed columns. Invalid ones become error rows with confidence 0, forcing a review.

    Confidence may be a number, a string or a percentage. Edge cases may be a list or a single value.
    """
    field_names = [*_REQUIRED_TEXT_FIELDS, "reasoning", "confidence", "edge_cases"]
    parsed_df = responses_df.selectExpr(
        "*", f"{json_members('response', field_names)} AS answer"
    )
    extracted_df = parsed_df.selectExpr(
        "prompt_id",
        *SOURCE_COLUMN_KEY,
        "received_at",
        *passthrough_columns,
        *(
            f"{string_member(f'answer.{name}')} AS {name}"
            for name in (*_REQUIRED_TEXT_FIELDS, "reasoning")
        ),
        f"{_parse_edge_cases_expr('answer.edge_cases')} AS edge_cases",
        f"{_parse_confidence_expr('answer.confidence')} AS stated",
        f"contains({string_member('answer.confidence')}, '%') AS is_percentage",
    )
    scaled_df = extracted_df.selectExpr(
        "*", "IF(is_percentage OR stated > 1, stated / 100, stated) + 0D AS confidence"
    )
    is_valid = " AND ".join(
        [
            *(f"{name} IS NOT NULL" for name in _REQUIRED_TEXT_FIELDS),
            "confidence BETWEEN 0 AND 1",
        ]
    )
    return scaled_df.selectExpr(
        "*", f"NOT coalesce({is_valid}, false) AS is_error"
    ).selectExpr(
        "prompt_id",
        *SOURCE_COLUMN_KEY,
        *(f"IF(is_error, NULL, {name}) AS {name}" for name in _REQUIRED_TEXT_FIELDS),
        "IF(is_error, array(), edge_cases) AS edge_cases",
        "IF(is_error, 0D, confidence) AS confidence",
        "IF(is_error, 'The answer could not be used.', coalesce(reasoning, 'No reasoning was given.')) AS reasoning",
        "received_at AS generated_at",
        "is_error",
        *passthrough_columns,
    )


def _parse_confidence_expr(variant_expr: str) -> str:
    number_pattern = literal(r"\A *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))%? *\z")
    return f"""CASE coalesce(schema_of_variant({variant_expr}), 'VOID')
        WHEN 'VOID' THEN 0D
        WHEN 'STRING' THEN TRY_CAST(nullif(regexp_extract(CAST({variant_expr} AS STRING), {number_pattern}, 1), '') AS DOUBLE)
        ELSE {number_member(variant_expr)} END"""


def _parse_edge_cases_expr(variant_expr: str) -> str:
    """Parse edge cases into a string array, re-reading the raw JSON where needed because variants sort object keys."""
    items_expr = "from_json(response, 'edge_cases ARRAY<STRING>').edge_cases"
    text_expr = f"CAST({variant_expr} AS STRING)"
    return f"""CASE substring_index(coalesce(schema_of_variant({variant_expr}), 'VOID'), '<', 1)
        WHEN 'VOID' THEN array()
        WHEN 'STRING' THEN IF({is_not_blank(text_expr)}, array({text_expr}), array())
        WHEN 'ARRAY' THEN transform({items_expr}, item -> coalesce(item, 'null'))
        ELSE array(from_json(response, 'edge_cases STRING').edge_cases) END"""
