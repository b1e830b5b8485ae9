"""Learn from past review decisions. Runs on the cluster and sends no data to a remote model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import literal
from tableferry.operators.review import CONFIDENCE_THRESHOLD
from tableferry.session import checkpoint

_SEPARATORS = literal(r"[^\p{L}\p{M}\p{N}]+")
_RULE_HASH_BUCKETS = 2048

# Numeric features of a proposal. "doubt" is scaled up so that regularization barely shrinks its coefficient.
_FEATURE_EXPRS = {
    "doubt": "round(10 * (1 - nanvl(confidence, 0D)), 1)",
    "gave_up": "CAST(confidence = 0 AS DOUBLE)",
    "lacks_target": "CAST(coalesce(proposed_target_column, '') = '' AS DOUBLE)",
    "lacks_meaning": "CAST(coalesce(inferred_meaning, '') = '' AS DOUBLE)",
}


def filter_approved_mappings(
    mappings_df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return mappings that have a target column and are human-reviewed or meet the confidence threshold."""
    return mappings_df.filter(
        f"target_column != '' AND (human_reviewed OR confidence >= {literal(threshold)})"
    )


def _tokenize_expr(column: str) -> str:
    return f"filter(split({column}, {_SEPARATORS}), word -> word != '')"


def _most_frequent_translation(
    votes_df: DataFrame, term_col: str, translation_col: str
) -> DataFrame:
    """Return each term's most frequent translation, with ``trust`` as its smoothed frequency: votes / (total + 1)."""
    counts_df = aggregate(votes_df, [term_col, translation_col], "sum(votes) AS votes")
    most_frequent_expr = f"min_by({translation_col}, struct(-votes, {translation_col})) AS {translation_col}"
    return aggregate(
        counts_df,
        [term_col],
        most_frequent_expr,
        "max(votes) / (sum(votes) + 1) AS trust",
    )


def suggest_target_names(approved_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Add a ``suggested_target`` and its ``score`` to rows with a ``source_column``.

    A previously mapped name gets its most frequent target. A new name is translated token by token, using
    a glossary learned from approved mappings whose source and target have the same number of tokens.
    """
    pairs_df = aggregate(
        approved_df,
        ["lower(source_column) AS name", "target_column AS target"],
        "count(*) AS votes",
    )
    aligned_df = pairs_df.selectExpr(
        f"{_tokenize_expr('name')} AS word",
        f"{_tokenize_expr('target')} AS reading",
        "votes",
    )
    aligned_df = aligned_df.filter("size(word) = size(reading)").selectExpr(
        "inline(arrays_zip(word, reading))", "votes"
    )
    glossary_df = _most_frequent_translation(aligned_df, "word", "reading")

    normalized_df = columns_df.selectExpr("*", "lower(source_column) AS name")
    names_df = normalized_df.select("name").distinct()
    tokens_df = names_df.selectExpr(
        "name", f"posexplode_outer({_tokenize_expr('name')}) AS (position, word)"
    )
    translated_tokens_expr = "sort_array(collect_list(struct(position, coalesce(reading, word) AS reading))).reading"
    translated_df = aggregate(
        lookup_join(tokens_df, glossary_df, ["word"]),
        ["name"],
        f"IF(count(reading) > 0, array_join({translated_tokens_expr}, '_'), name) AS translation",
        "min(coalesce(trust, 0D)) AS weakest_word",
    )
    suggestions_df = translated_df.join(
        _most_frequent_translation(pairs_df, "name", "target"), "name", "left"
    ).selectExpr(
        "name",
        "coalesce(target, translation) AS suggested_target",
        "coalesce(trust, weakest_word) AS score",
    )
    return lookup_join(normalized_df, suggestions_df, ["name"]).drop("name")


def _rule_pattern_bucket_expr() -> str:
    """Build SQL for the proposed rule's hash bucket, ignoring comments, alias, whitespace and source column name."""
    comment_regex = literal(r"(?s)/\*.*?\*/|--[^\n]*")
    alias_regex = literal(r"(?iU)\s+AS\s+(\w+|`[^`]*`)\s*$")
    rule_expr = f"regexp_replace(regexp_replace(coalesce(proposed_transformation_rule, ''), {comment_regex}, ''), {alias_regex}, '')"
    pattern_expr = f"upper(regexp_replace(replace({rule_expr}, source_column, '?'), '[`\\\\s]', ''))"
    return f"CAST(pmod(xxhash64({pattern_expr}), {_RULE_HASH_BUCKETS}) AS INT)"


def predict_override_risk(history_df: DataFrame, mappings_df: DataFrame) -> DataFrame:
    """Add ``risk``, the probability that a reviewer overrides each mapping, using only features of the proposal.

    Fits a logistic regression on the reviewed mappings in ``history_df``. Identical examples are aggregated
    into weighted rows, so the cost per iteration does not grow with the history. If either class is missing
    from the history, every mapping gets the same risk.
    """
    numeric_features_expr = f"array({', '.join(_FEATURE_EXPRS.values())}) AS measures"
    group_exprs = [
        f"{_rule_pattern_bucket_expr()} AS shape",
        numeric_features_expr,
        "CAST(was_overridden AS DOUBLE) AS label",
    ]
    training_df = checkpoint(
        aggregate(
            history_df.filter("was_overridden IS NOT NULL"),
            group_exprs,
            "count(*) AS weight",
        )
    )
    total, override_count = training_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(label * weight), 0)"
    ).first()
    if override_count in (0, total):
        return mappings_df.withColumn("risk", F.lit((override_count + 1) / (total + 2)))

    features_expr = f"concat(array_repeat(0D, shape), array(1D), array_repeat(0D, {_RULE_HASH_BUCKETS} - shape - 1), measures)"
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / total,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(F.expr(features_expr)))
    )

    weights = model.coefficients.toArray().tolist()
    bucket_weights = ", ".join(
        f"{bucket}, {literal(weight)}"
        for bucket, weight in enumerate(weights[:_RULE_HASH_BUCKETS])
        if weight
    )
    logit_terms = [
        literal(model.intercept),
        f"coalesce(try_element_at(CAST(map({bucket_weights}) AS MAP<INT, DOUBLE>), {_rule_pattern_bucket_expr()}), 0D)",
        *(
            f"{literal(weight)} * {expr}"
            for weight, expr in zip(
                weights[_RULE_HASH_BUCKETS:], _FEATURE_EXPRS.values()
            )
        ),
    ]
    return mappings_df.selectExpr(
        "*", f"round(1 / (1 + exp(-({' + '.join(logit_terms)}))), 6) AS risk"
    )
