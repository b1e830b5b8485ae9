"""Tamper-evident audit log with one SHA-256 hash chain per database.

An entry's hash covers its canonical JSON and the previous hash, so edited, reordered or deleted
entries can be detected. Chains are ordered by the log's unique ``line_id``.
"""

from functools import partial

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.json_text import (
    json_members,
    json_object,
    json_string,
    number_member,
    format_plain_decimal,
    string_member,
)
from tableferry.functions.sql import literal, evaluate_once
from tableferry.operators import hash_chain
from tableferry.operators.ordering import number_rows
from tableferry.operators.review import CONFIDENCE_THRESHOLD, SOURCE_COLUMN_KEY
from tableferry.session import materialize

LOG_COLUMNS = "line_id db_name entry_id logged_at node status detail payload prev_hash entry_hash".split()
LOG_SCHEMA = ", ".join(
    f"{name} {'BIGINT' if name.endswith('_id') else 'STRING'}" for name in LOG_COLUMNS
)
STAGE_STATUSES = ("ran", "skipped", "paused", "blocked", "failed")

# Chains are verified in segments of 2^14 line ids, whose summaries are merged into segments of 2^34.
_SEGMENT_BITS = (14, 20)

# Run outcome, keyed by the last stage's status and name. A name of None matches any stage.
RUN_OUTCOMES = {
    ("paused", None): "PAUSED_FOR_HUMAN_REVIEW",
    ("blocked", None): "BLOCKED",
    ("failed", "migration_executor"): "MIGRATION_FAILED",
    ("failed", "validator"): "VALIDATION_FAILED",
    ("failed", "doc_generator"): "DOCUMENTATION_FAILED",
    ("ran", "doc_generator"): "DOCUMENTATION_COMPLETE",
}

_MAPPING_MEMBERS = ("prompt_id", "source_table", "source_column", "target_column")
_MAPPING_LABEL = (
    "source_table, '.', source_column, ' -> ', coalesce(target_column, 'None')"
)


def format_utc_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timezone-naive timestamp as ISO 8601 UTC, always with six fractional digits."""
    text = f"replace(CAST({timestamp} AS STRING), ' ', 'T')"
    return f"concat(rpad(IF(contains({text}, '.'), {text}, concat({text}, '.')), 26, '0'), '+00:00')"


def _canonical_json_parts() -> tuple[str, str, str]:
    """Return SQL for the three canonical JSON fragments that surround an entry's id and previous hash."""
    payload = """coalesce(concat(', "payload": ', payload), '')"""
    return (
        f"""concat('{{"detail": ', {json_string("detail")}, ', "entry_id": ')""",
        f"""concat(', "node": ', {json_string("node")}, {payload}, ', "prev_hash": ')""",
        f"""concat(', "status": ', {json_string("status")}, ', "timestamp": ', {json_string("logged_at")}, '}}')""",
    )


def is_altered() -> str:
    """Return a SQL predicate for entries whose stored hash is missing or differs from the recomputed hash."""
    prefix, middle, suffix = _canonical_json_parts()
    entry_id = "coalesce(CAST(entry_id AS STRING), 'null')"
    hash_input = f"concat({prefix}, {entry_id}, {middle}, {json_string('prev_hash')}, {suffix}, coalesce(prev_hash, ''))"
    return f"NOT (entry_hash <=> sha2({hash_input}, 256))"


def build_suggestion_events(proposals: DataFrame) -> DataFrame:
    """Build an audit event for each proposed column mapping, with the model's confidence and reasoning."""
    members = {
        name: json_string(name)
        for name in (*_MAPPING_MEMBERS, "inferred_meaning", "reasoning")
    }
    return proposals.selectExpr(
        "*", f"{format_plain_decimal('confidence')} AS confidence_text"
    ).selectExpr(
        "prompt_id",
        "generated_at",
        "db_name",
        "target_column",
        "confidence",
        f"{format_utc_timestamp('generated_at')} AS logged_at",
        "'ai_mapper' AS node",
        "'ai_suggestion' AS status",
        f"concat({_MAPPING_LABEL}, ' (confidence ', confidence_text, ')') AS detail",
        f"{json_object({**members, 'confidence': 'confidence_text'})} AS payload",
    )


def build_decision_events(
    mappings: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Build an audit event per mapping: a human decision with its reason, or an auto-approval with its threshold."""
    members = {
        name: json_string(name)
        for name in (*_MAPPING_MEMBERS, "review_decision", "override_note")
    } | {
        "confidence": format_plain_decimal("confidence"),
        "confidence_threshold": literal(repr(threshold)),
        "human_reviewed": "CAST(human_reviewed AS STRING)",
        "reviewed_at": f"""concat('"', {format_utc_timestamp("reviewed_at")}, '"')""",
    }
    outcome_expr = "coalesce(nullif(review_decision, ''), IF(human_reviewed, 'human_reviewed', 'auto_approved'))"
    return mappings.selectExpr(
        "prompt_id",
        "generated_at",
        "db_name",
        "target_column",
        "confidence",
        "review_decision",
        "override_note",
        f"{format_utc_timestamp('coalesce(reviewed_at, generated_at)')} AS logged_at",
        "'human_review_gate' AS node",
        "IF(human_reviewed, 'human_decision', 'auto_approved') AS status",
        f"concat({_MAPPING_LABEL}, ': ', {outcome_expr}) AS detail",
        f"{json_object(members)} AS payload",
    )


def get_chain_heads(log: DataFrame) -> DataFrame:
    """Return the head of each chain. Store the heads securely to detect later truncation."""
    head_hash_expr = "max_by(entry_hash, line_id) AS head_hash"
    return aggregate(
        log,
        ["db_name"],
        "count(*) AS entries",
        head_hash_expr,
        "max(line_id) AS last_line_id",
    )


def advance_heads(heads: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Incrementally update the result of ``get_chain_heads`` without rereading earlier entries."""
    head_hash_expr = "max_by(head_hash, last_line_id) AS head_hash"
    agg_exprs = (
        "sum(entries) AS entries",
        head_hash_expr,
        "max(last_line_id) AS last_line_id",
    )
    return aggregate(
        heads.unionByName(get_chain_heads(new_entries)), ["db_name"], *agg_exprs
    )


def link_events(
    events: DataFrame, order: list[str], heads: DataFrame, last_line_id: int, count: int
) -> DataFrame:
    """Convert at most ``count`` events into log entries that extend their hash chains in the given order."""
    json_exprs = (
        f"{expr} AS {name}"
        for name, expr in zip(("opening", "middle", "closing"), _canonical_json_parts())
    )
    with_heads = events.selectExpr("*", *json_exprs).join(heads, "db_name", "left")
    sorted_events = with_heads.repartition("db_name").sortWithinPartitions(
        "db_name", *order
    )
    passthrough_schema = ", ".join(
        f"{name} STRING" for name in hash_chain.PASSTHROUGH_COLUMNS
    )
    entries = sorted_events.select(
        *hash_chain.PASSTHROUGH_COLUMNS, *hash_chain.HASH_INPUT_COLUMNS
    ).mapInArrow(
        partial(hash_chain.link_entries, last_line_id, count),
        f"{passthrough_schema}, line_id BIGINT, entry_id BIGINT, prev_hash STRING, entry_hash STRING",
    )
    return entries.select(*LOG_COLUMNS)


def verify_chains(log: DataFrame, expected_heads: DataFrame | None = None) -> DataFrame:
    """Verify each chain and report the position and reason (``link`` or ``content``) of its first failure.

    No task processes a whole chain. Hashes are recomputed during the scan; links are checked within
    short segments of line ids and then between segment summaries. Deleting trailing entries leaves a
    valid chain, so truncation is only detected with ``expected_heads`` and is reported as ``head``.
    """
    segments = log.selectExpr(
        "db_name",
        "line_id AS place",
        "1L AS entries",
        "prev_hash AS first_link",
        "entry_hash AS last_hash",
        f"IF({is_altered()}, struct(1L AS at, 'content' AS reason), NULL) AS failure",
    )
    for bits in _SEGMENT_BITS:
        segments = _merge_chain_segments(segments, f"shiftright(place, {bits})")
    chains = _merge_chain_segments(segments, "0L")
    if expected_heads is not None:
        expected = expected_heads.selectExpr(
            "db_name", "head_hash", "true AS is_expected"
        )
        head_mismatch = "is_expected AND NOT (head_hash <=> last_hash)"
        head_failure = "struct(coalesce(entries, 0) + 1 AS at, 'head' AS reason)"
        chains = chains.join(expected, "db_name", "full").selectExpr(
            "db_name",
            "coalesce(entries, 0) AS entries",
            f"coalesce(failure, IF({head_mismatch}, {head_failure}, NULL)) AS failure",
        )
    return chains.selectExpr(
        "db_name",
        "entries",
        "failure IS NULL AS is_intact",
        "failure.at AS broken_at",
        "failure.reason",
    )


def verify_against_heads(log: DataFrame, saved_heads: DataFrame) -> DataFrame:
    """Verify each chain against all of its saved heads (``db_name``, ``entry_count``, ``head_hash``).

    A head counts as lost if no entry in its chain has that hash. This detects a truncated, rewritten or deleted
    log even when every link is valid. ``confirmed_entries`` is the length of the longest intact prefix that ends
    at a saved head. A chain may have grown since its last head was saved.
    """
    chains = materialize(verify_chains(log))
    head_key = ["db_name", "entry_hash"]
    distinct_heads = aggregate(
        saved_heads,
        ["db_name", "head_hash AS entry_hash"],
        "count(*) AS copies",
        "max(entry_count) AS entry_count",
    )
    positions = number_rows(
        log.select(*head_key, "line_id"), ["db_name"], ["line_id"], "place"
    )
    matched = lookup_join(
        lookup_join(positions, distinct_heads, head_key, "left_semi"),
        chains,
        ["db_name"],
    )
    found_heads = aggregate(
        matched,
        head_key,
        "max(IF(broken_at IS NULL OR place < broken_at, place, 0)) AS confirms",
    )
    head_stats = aggregate(
        distinct_heads.join(found_heads, head_key, "left"),
        ["db_name"],
        "sum(copies) AS saved",
        "sum(IF(confirms IS NULL, copies, 0)) AS lost",
        "max(entry_count) AS longest",
        "max(confirms) AS confirmed",
    )
    status_expr = """CASE WHEN chain.entries IS NULL THEN 'missing' WHEN broken_at IS NOT NULL THEN 'broken'
        WHEN saved IS NULL THEN 'unanchored' WHEN lost = 0 THEN 'ok'
        WHEN longest > chain.entries THEN 'truncated' ELSE 'rewritten' END"""
    return (
        chains.alias("chain")
        .join(head_stats, "db_name", "full")
        .selectExpr(
            "db_name",
            "coalesce(chain.entries, 0) AS entries",
            "broken_at",
            "reason",
            "coalesce(saved, 0) AS saved_heads",
            "coalesce(lost, 0) AS lost_heads",
            "longest - least(longest, coalesce(chain.entries, 0)) AS missing_entries",
            "coalesce(confirmed, 0) AS confirmed_entries",
            f"{status_expr} AS status",
        )
    )


def _merge_chain_segments(segments: DataFrame, bucket_expr: str) -> DataFrame:
    """Merge adjacent chain segments in the same bucket, verifying the links between them."""
    window_spec = "PARTITION BY db_name, wider_place ORDER BY place"
    bucketed = segments.selectExpr("*", f"{bucket_expr} AS wider_place").selectExpr(
        "*",
        f"sum(entries) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - entries AS before",
        f"lag(last_hash) OVER ({window_spec}) AS hash_before",
    )
    # A segment's first link is checked when it merges with its predecessor, or in the final merge if it has none.
    should_check_link = "true" if bucket_expr == "0L" else "before > 0"
    failure_expr = f"""CASE
        WHEN {should_check_link} AND NOT (first_link <=> hash_before) THEN struct(before + 1 AS at, 'link' AS reason)
        WHEN failure IS NOT NULL THEN struct(before + failure.at AS at, failure.reason AS reason) END"""
    return aggregate(
        bucketed,
        ["db_name", "wider_place"],
        "sum(entries) AS entries",
        "min_by(first_link, place) AS first_link",
        "max_by(last_hash, place) AS last_hash",
        f"min({failure_expr}) AS failure",
    ).withColumnRenamed("wider_place", "place")


def count_by_status(log: DataFrame) -> DataFrame:
    """Count entries per chain and status. Hashes are not verified."""
    counts = aggregate(
        log,
        ["db_name", "status"],
        "count(*) AS entries",
        "max(line_id) AS last_line_id",
    )
    return counts.selectExpr(
        "*", "sum(entries) OVER (PARTITION BY db_name) AS chain_entries"
    )


def build_run_history(log: DataFrame) -> DataFrame:
    """Summarize each database's runs: skipped stages, suggestions, decisions and outcome. Hashes are not verified.

    A run starts at a chain's first entry and at every entry of the profiling stage. Runs are counted within short
    segments of line ids and then across segment summaries, so no task processes a whole chain.
    """
    count_conditions = {
        "entries": "true",
        "skipped_stages": "status = 'skipped'",
        "suggestions": "status = 'ai_suggestion'",
        "human_decisions": "status = 'human_decision'",
        "auto_approvals": "status = 'auto_approved'",
    }
    run_starts = "count_if(node = 'schema_profiler') OVER (PARTITION BY db_name, stretch ORDER BY line_id) AS starts"
    partial_runs = aggregate(
        log.selectExpr(
            "*", f"shiftright(line_id, {_SEGMENT_BITS[0]}) AS stretch"
        ).selectExpr("*", run_starts),
        ["db_name", "stretch", "starts"],
        "min(struct(line_id, logged_at)) AS opening",
        "max(struct(line_id, logged_at)) AS closing",
        f"max(struct(line_id, node, status)) FILTER (WHERE status IN {STAGE_STATUSES}) AS stage",
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in count_conditions.items()
        ),
    )
    partial_runs = materialize(partial_runs)
    over_clause = "OVER (PARTITION BY db_name ORDER BY stretch)"
    segments = aggregate(
        partial_runs,
        ["db_name", "stretch"],
        "max(starts) AS runs",
        "int(min(starts) = 0) AS opens_midway",
    )
    run_offset = f"sum(runs) {over_clause} - runs + first(opens_midway) {over_clause} AS runs_before"
    runs = aggregate(
        lookup_join(
            partial_runs,
            segments.selectExpr("db_name", "stretch", run_offset),
            ["db_name", "stretch"],
        ),
        ["db_name", "int(runs_before + starts) AS run_no"],
        "min(opening).logged_at AS started_at",
        "max(closing).logged_at AS ended_at",
        *(f"sum({name}) AS {name}" for name in count_conditions),
        "max(stage) AS stage",
    )
    when_clauses = " ".join(
        f"WHEN stage.status = '{status}' AND {f'stage.node = {literal(node)}' if node else 'true'} THEN '{outcome}'"
        for (status, node), outcome in RUN_OUTCOMES.items()
    )
    outcome_expr = f"CASE {when_clauses} ELSE 'INCOMPLETE' END AS outcome"
    return runs.selectExpr("* EXCEPT (stage)", "stage.node AS last_node", outcome_expr)


def _extract_payload_members(log: DataFrame, texts: tuple[str, ...]) -> DataFrame:
    members = evaluate_once(json_members("payload", [*texts, "confidence"]))
    return log.selectExpr("line_id", "db_name", f"{members} AS members").selectExpr(
        "line_id",
        "db_name",
        *(f"{string_member(f'members.{name}')} AS {name}" for name in texts),
        f"{number_member('members.confidence')} AS confidence",
    )


def human_decisions(log: DataFrame) -> DataFrame:
    """Return every logged human decision with its reason. A malformed payload yields null fields."""
    decisions = log.filter("status = 'human_decision'")
    return _extract_payload_members(
        decisions, (*_MAPPING_MEMBERS, "review_decision", "override_note")
    )


def build_decision_trace(mappings: DataFrame, log: DataFrame) -> DataFrame:
    """Trace each mapping from proposal to final rule, counting its log entries and flagging confidence mismatches."""
    log_stats = aggregate(
        _extract_payload_members(log.filter("payload IS NOT NULL"), ("prompt_id",)),
        ["db_name", "prompt_id"],
        "count(*) AS logged_entries",
        "min(confidence) AS lowest",
        "max(confidence) AS highest",
    )
    return mappings.join(log_stats, ["db_name", "prompt_id"], "left").selectExpr(
        "prompt_id",
        *SOURCE_COLUMN_KEY,
        "confidence",
        "proposed_transformation_rule AS proposed_rule",
        "transformation_rule AS final_rule",
        "review_decision",
        "override_note",
        "revision_count",
        "coalesce(logged_entries, 0) AS logged_entries",
        "coalesce(lowest != confidence OR highest != confidence, false) AS confidence_differs",
    )
