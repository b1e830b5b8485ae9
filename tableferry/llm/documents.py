"""Helpers for document keys, text and word splitting, shared by the LLM operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate
from tableferry.functions.sql import ident, literal

# Words are delimited by ASCII whitespace only, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> str:
    return f"coalesce(CAST({ident(column)} AS STRING), '')"


def text_bytes(column: str) -> str:
    """Return a SQL expression for the text as UTF-8 bytes, with malformed bytes replaced by U+FFFD."""
    return f"CAST(make_valid_utf8({text_or_empty(column)}) AS BINARY)"


def extract_words(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, {literal(WORD)}, 0)"


def bind(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in the SQL ``body``, so it is evaluated once however often a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def get_column_type(df: DataFrame, column: str) -> str:
    return df.select(ident(column)).schema[0].dataType.simpleString()


def document_key(id_column: str, text_column: str, *extra_exprs: str) -> str:
    """Return a null-safe join key: a struct of the document ``id`` and a hash of its text and ``extra_exprs``."""
    return f"named_struct('id', {ident(id_column)}, 'content', xxhash64({', '.join([text_or_empty(text_column), *extra_exprs])}))"


def wrap_rows_with_key(docs: DataFrame, key_expr: str) -> DataFrame:
    """Nest each row in a ``row`` struct next to its ``key``, so its columns cannot collide with intermediate ones."""
    keyed_df = docs.selectExpr(f"{key_expr} AS key", "struct(*) AS row")
    # Stored keys have nullable fields. Cast up front, since an implicit cast in a join would reshuffle grouped rows.
    return keyed_df.selectExpr(
        f"CAST(key AS {get_column_type(keyed_df, 'key')}) AS key", "row"
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash, returning ``rank``, ``label`` and full ``text``.

    Rows with a null id or label are dropped. Duplicate ids produce one example, with the lowest label and the first
    text in code point order.
    """
    texts = docs.selectExpr(
        f"{ident(id_column)} AS id", f"{text_or_empty(text_column)} AS text"
    )
    valid_labels = labels.selectExpr(
        f"{ident(id_column)} AS id", f"CAST({ident(label_column)} AS DOUBLE) AS label"
    ).dropna()
    matched_labels = aggregate(valid_labels, ["id"], "min(label) AS label").join(
        texts.select("id").distinct(), "id", "left_semi"
    )
    sampled_labels = (
        matched_labels.selectExpr("*", "xxhash64(id) AS rank")
        .orderBy("rank", "id")
        .limit(max_examples)
    )
    return aggregate(
        texts.join(F.broadcast(sampled_labels), "id"),
        ["rank", "label"],
        "min(text) AS text",
    )
