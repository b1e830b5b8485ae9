"""Tests for the predefined queries, using small synthetic datasets and hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from tableferry.queries import lineage, mappings, profiling, transforms, validation
from tableferry.queries.hospital import CORE_TABLES
from tests.support import assert_same_rows, make_decisions, make_proposals

LOG_SCHEMA = "line_id BIGINT, db_name STRING, status STRING, payload STRING"


@pytest.fixture
def stored(tmp_path):
    """Return a helper that writes DataFrames as Parquet tables and returns their parent directory."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture
def catalog(table):
    """Return a catalog factory taking ``db.table.column`` specs, each with an optional referenced ``table.column``."""

    def build_catalog(*specs: str):
        rows = [
            (index, *[*spec.replace(" ", ".").split("."), None, None][:5])
            for index, spec in enumerate(specs)
        ]
        schema = """column_id BIGINT, db_name STRING, table_name STRING, column_name STRING, ref_table STRING,
            ref_column STRING"""
        defaults = (
            "'INT' AS data_type",
            "true AS is_nullable",
            "false AS is_primary_key",
            "array('') AS sample_values",
        )
        return table(rows, schema).selectExpr("*", *defaults)

    return build_catalog


@pytest.fixture
def proposals(spark, table):
    """Return a factory for same-timestamp proposals, taking ``(prompt_id, db.table.column, target, confidence)``."""

    def build_proposals(*rows):
        schema = "prompt_id STRING, db_name STRING, source_table STRING, source_column STRING, target_column STRING"
        input_df = table(
            [
                (prompt_id, *column.split("."), target)
                for prompt_id, column, target, _ in rows
            ],
            schema,
        )
        defaults_df = make_proposals(spark, {row[0]: row[3] for row in rows})
        return defaults_df.drop(*input_df.columns[1:]).join(input_df, "prompt_id")

    return build_proposals


def test_threshold_sweep(spark, stored):
    decisions = [
        ("low", "override", "why"),
        ("low", "approve", "later"),
        ("at", "override", "why"),
    ]
    decisions += [("sure", "override", "\N{NO-BREAK SPACE}")]
    folder = stored(
        mapping_proposals=make_proposals(
            spark, {"low": 0.5499, "at": 0.55, "sure": 1.0}
        ),
        review_decisions=make_decisions(spark, *decisions, ("sure", "Override", "why")),
    )
    expected = [(50, 0, 3, 0, 2, 0.0), (55, 1, 2, 1, 1, 0.3333)]
    expected += [(percent, 2, 1, 2, 0, 0.6667) for percent in range(60, 101, 5)]
    assert_same_rows(mappings.threshold_sweep(spark, folder), expected)


def test_key_rename_conflicts(spark, stored, catalog, proposals):
    folder = stored(
        source_catalog=catalog(
            "d.p.id",
            "d.p.up p.id",
            "d.c.cased p.id",
            "d.c.fixed p.id",
            "d.c.blank p.id",
            "d.c.tied p.id",
        ),
        mapping_proposals=proposals(
            ("p", "d.p.id", "key", 0.9),
            ("up", "d.p.up", "other", 0.9),
            ("cased", "d.c.cased", "KEY", 0.9),
            ("fixed", "d.c.fixed", "other", 0.9),
            ("blank", "d.c.blank", "", 0.9),
            ("Z", "d.c.tied", "key", 0.9),
            ("a", "d.c.tied", "later", 0.9),
        ),
        review_decisions=make_decisions(
            spark,
            ("fixed", "override", "why", " key\t"),
            ("cased", "approve", "why", "key"),
        ),
    )
    expected = [
        ("d", "c", "cased", "p", "id", "KEY", "key"),
        ("d", "c", "tied", "p", "id", "later", "key"),
    ]
    assert_same_rows(mappings.key_rename_conflicts(spark, folder), expected)


def test_stale_targets(spark, stored, proposals):
    folder = stored(
        mapping_proposals=proposals(
            ("gate", "d.t.gate", "gate", 0.79),
            ("early", "d.t.early", "early", 0.8),
            ("undone", "d.t.undone", "undone", 0.8),
            ("unnamed", "d.t.Unnamed", None, 0.8),
            ("sure", "ungated.t.sure", "sure", 0.8),
            ("open", "waiting.t.open", "open", 0.1),
            ("moot", "waiting.t.moot", "moot", 0.8),
        ),
        review_decisions=make_decisions(
            spark,
            ("gate", "approve", " "),
            ("early", "override", "before the export", "new"),
            ("gate", "override", "part of the export", "new"),
            ("gate", "override", "after it", "NEW", "gate -- same"),
            ("undone", "override", "there", "new"),
            ("undone", "override", "and back", "undone"),
            ("unnamed", "override", "why", "named"),
            ("early", "approve", "ignored edit", "newer"),
            ("sure", "override", "why", None, "1"),
            ("moot", "override", "why", "new"),
        ),
    )
    expected = [
        ("d", "t", 3, 2, 1, ["Unnamed", "gate"]),
        ("ungated", "t", None, 0, 1, ["sure"]),
    ]
    assert_same_rows(mappings.find_stale_targets(spark, folder), expected)


def test_migration_plan(spark, stored, catalog, proposals):
    cyclic_refs = [
        f"{db}.{child}.id {parent}.id"
        for db in ("paused", "cyclic")
        for child, parent in ("ab", "ba")
    ]
    folder = stored(
        source_catalog=catalog(
            *cyclic_refs,
            "unmapped.a.id",
            "defective.a.id",
            "ready.a.enc_dt b.id",
            "ready.b.id",
        ),
        mapping_proposals=proposals(
            ("1", "paused.gone.id", "id", 0.5),
            ("2", "cyclic.a.unknown", "id", 0.9),
            ("3", "defective.a.id", "id", 0.9),
            ("4", "defective.a.unknown", "ID", 0.9),
            ("5", "ready.a.enc_dt", "at", 0.8),
            ("6", "ready.a.created_ts", "", 0.9),
            ("7", "ready.gone.id", "id", 0.9),
        ),
        review_decisions=make_decisions(spark),
    )
    assert_same_rows(
        mappings.plan_all_migrations(spark, folder),
        [
            ("unmapped", "a", 1, 0, 0, 0, None, "unmapped", "hold"),
            *(("paused", name, None, 0, 0, 0, None, "paused", "hold") for name in "ab"),
            ("cyclic", "a", None, 1, 0, 1, None, "cyclic", "hold"),
            ("cyclic", "b", None, 0, 0, 0, None, "cyclic", "hold"),
            ("defective", "a", 1, 2, 0, 2, None, "defective", "hold"),
            ("ready", "a", 2, 1, 1, 0, "created_ts", "ready", "load"),
            ("ready", "b", 1, 0, 0, 0, None, "ready", "skip"),
        ],
    )


def test_audit_log_reports(spark, stored, table):
    entries = [
        (
            1,
            "db",
            "human_decision",
            json.dumps({"prompt_id": "a", "override_note": " é\n", "confidence": 0.5}),
        ),
        (2, "db", "human_decision", '{"prompt_id": "a"} and more'),
        (
            3,
            "db",
            "human_decision",
            '{"prompt_id": 7, "confidence": "0.5", "nested": {"target_column": "x"}}',
        ),
        (4, "db", None, '{"prompt_id": "a", "confidence": "0.1", "__end__": 1}'),
        (5, "db", "Human_Decision", '{"prompt_id": "b", "confidence": 1}'),
        (6, "other", "human_decision", None),
        (7, "other", None, '{"prompt_id": "c", "confidence": 0}'),
    ]
    folder = stored(
        audit_log=table(entries, LOG_SCHEMA),
        mapping_proposals=make_proposals(spark, dict.fromkeys("abc", 0.5)),
        review_decisions=make_decisions(
            spark,
            ("a", "override", "why", None, " x "),
            ("a", "approve", " ok ", None, "y"),
        ),
    )
    assert_same_rows(
        lineage.audit_summary(spark, folder),
        [
            ("db", "human_decision", 3, 3, 5),
            ("db", None, 1, 4, 5),
            ("db", "Human_Decision", 1, 5, 5),
            ("other", "human_decision", 1, 6, 2),
            ("other", None, 1, 7, 2),
        ],
    )
    assert_same_rows(
        lineage.logged_human_decisions(spark, folder),
        [
            (1, "db", "a", None, None, None, None, " é\n", 0.5),
            *((*entry, *[None] * 7) for entry in ((2, "db"), (3, "db"), (6, "other"))),
        ],
    )
    assert_same_rows(
        lineage.decision_trace(spark, folder).drop(
            "db_name", "source_table", "source_column", "confidence"
        ),
        [
            ("a", "a", "x", "approve", "ok", 1, 2, False),
            ("b", "b", "b", None, None, 0, 1, True),
            ("c", "c", "c", None, None, 0, 0, False),
        ],
    )


def test_data_dictionary_reports(spark, stored, catalog, proposals):
    folder = stored(
        source_catalog=catalog(
            "d.t.fst_nm",
            "d.t.Name",
            "d.t.patient_dob",
            "d.u.dx_nm",
            "d.u.ssn",
            "bare.t.id",
        ),
        mapping_proposals=proposals(
            ("first", "d.t.fst_nm", "given", 0.5),
            ("name", "d.t.Name", "who", 0.8),
            ("born", "d.t.patient_dob", "dob", 0.79),
            ("dx", "d.u.dx_nm", "what", 0.9),
            ("dropped", "d.u.ssn", "", 0.9),
            ("stray", "unlisted.t.email", "email", 0.9),
        ),
        review_decisions=make_decisions(
            spark,
            ("first", "override", " shorter ", "who"),
            ("dx", "approve", "fine"),
            ("dropped", "approve", "fine"),
        ),
    )
    assert_same_rows(
        lineage.dictionary_totals(spark, folder),
        [
            ("d", 2, 4, 3, 2, 1, 1, 1),
            ("bare", 0, 0, 0, 0, 0, 0, 1),
            ("unlisted", 1, 1, 0, 0, 1, 0, 0),
        ],
    )
    assert_same_rows(
        lineage.sensitive_column_inventory(spark, folder),
        [
            ("d", "t", "who", "person_name", ["Name", "fst_nm"]),
            ("d", "u", "what", "person_name", ["dx_nm"]),
            ("d", "u", "what", "diagnosis_phi", ["dx_nm"]),
        ],
    )
    assert_same_rows(
        lineage.human_overrides(spark, folder),
        [
            ("first", "d", "t", "fst_nm", "given", "who", 0.5, "override", "shorter"),
            ("dx", "d", "u", "dx_nm", None, "what", 0.9, "approve", "fine"),
        ],
    )


def test_core_table_profiles(spark, stored, table):
    # All email addresses, SSNs and phone numbers are synthetic.
    samples = [
        "a@example.org",
        "\N{EM SPACE}a@example.org ",
        "A@example.org",
        "see a@example.org",
    ]
    samples += [
        "000-12-3456",
        "5550100123",
        "+1 (555) 010-0123",
        "2024-01-02@example.org",
        "555-0100",
        "",
        None,
    ]
    notes = [*samples, *[None] * 20, ""]
    codes = [None, *["ß"] * 16, *[" ß"] * 15]
    df = table(
        zip(notes, [*range(26), *range(6)], codes, strict=True),
        "note STRING, many INT, code STRING",
    )
    folder = stored(**dict.fromkeys(CORE_TABLES, table([], "id INT")) | {"enc_log": df})
    assert_same_rows(
        profiling.null_profile(spark, folder)
        .filter("table_name IN ('enc_log', 'prv_tbl')")
        .drop("table_name"),
        [
            ("note", 32, 21, 0.6563),
            ("many", 32, 0, 0.0),
            ("code", 32, 1, 0.0313),
            ("id", 0, 0, 0.0),
        ],
    )
    assert_same_rows(
        profiling.code_columns(spark, folder),
        [("enc_log", "note", 10, 0.6563, 9, 5), ("enc_log", "code", 2, 0.0313, 1, 31)],
    )
    assert_same_rows(
        profiling.pii_full_scan(spark, folder).drop("table_name"),
        [
            ("note", "email", 3, 2, 11),
            ("note", "ssn", 1, 1, 11),
            ("note", "phone", 2, 2, 11),
        ],
    )


def test_profile_drift(spark, stored, table):
    code_schema = "enc_typ_cd STRING, pmt_st_cd STRING, prv_id BIGINT"
    changes = [
        *[(1, 1, "ip", None, 1)] * 2,
        (2, 1, "ip", "", 1),
        (3, 1, None, "P", 2),
        (4, 2, "ip", "P", 1),
    ]
    folder = stored(
        enc_log=table([("IP", "P", 1), ("OP", None, 1)], code_schema),
        enc_changes=table(changes, f"change_id BIGINT, batch_no INT, {code_schema}"),
    )
    assert_same_rows(
        profiling.profile_drift(spark, folder),
        [
            (1, "enc_typ_cd", 3, 0.0, 0.3333, True, 1, 2),
            (1, "pmt_st_cd", 3, 0.5, 0.3333, False, 1, 1),
            (1, "prv_id", 3, 0.0, 0.0, False, 1, 1),
            (2, "enc_typ_cd", 1, 0.0, 0.0, False, 1, 1),
            (2, "pmt_st_cd", 1, 0.5, 0.0, False, 0, 0),
            (2, "prv_id", 1, 0.0, 0.0, False, 0, 0),
        ],
    )


def test_warehouse_reconciliation(spark, stored, table):
    dob = date(1980, 1, 2)
    patients = [
        (key, code, " Ann\t", "Lee", dob, "f")
        for key, code in enumerate([" a", "A", "A", None, "", "A"], 1)
    ]
    valid = ("Ann\t", "Lee", "1980-01-02", None)
    loaded = [
        ("1", "A", *valid),
        ("2", None, "Ann", "Lee", "1980-01-02", ""),
        ("4", None, *valid),
        ("4", "x", *valid),
    ]
    loaded += [
        ("5", None, *valid),
        ("6", "Active", *valid),
        ("03", "A", *valid),
        *[(None, "A", *valid)] * 2,
    ]
    schema = "pat_id BIGINT, pat_st_cd STRING, fst_nm STRING, lst_nm STRING, dob DATE, sex_cd STRING"
    warehouse_columns = ["patient_id", *validation.COMPARED_COLUMNS]
    folder = stored(
        patient_records=table(patients, schema).selectExpr(
            "*",
            *(
                f"dob AS {name}"
                for name in ("admit_dt", "discharge_dt", "created_ts", "updated_ts")
            ),
        ),
        wh_patients=table(
            loaded, ", ".join(f"{name} STRING" for name in warehouse_columns)
        ),
    )
    assert_same_rows(
        validation.reconcile_values(spark, folder),
        [
            ("2", "different", 1, "patient_status_code,first_name,sex_code"),
            ("3", "missing", 0, ""),
            ("4", "repeated", 2, "patient_status_code"),
            ("5", "different", 1, "patient_status_code"),
            ("6", "different", 1, "patient_status_code"),
            ("03", "extra", 1, ""),
            (None, "extra", 2, ""),
        ],
    )
    assert_same_rows(
        validation.code_mapping_consistency(spark, folder),
        [
            ("A", "A", 1, 3, 1, True),
            ("A", "Active", 1, 3, 1, False),
            ("A", None, 1, 3, 3, False),
            (None, "x", 1, 2, 1, True),
            (None, None, 1, 2, 3, False),
            ("", None, 1, 1, 3, True),
        ],
    )


def test_detects_gaps_in_watermark_based_load(spark, stored, table):
    def make_timestamp(day: int) -> datetime:
        return datetime(2026, 1, day)

    changes = [
        (1, 1, 1, 9),
        (2, 1, 1, 1),
        *[(3, 1, 2, 6)] * 2,
        (4, 1, 3, 5),
        (9, 1, 4, 7),
        (5, 2, 4, 7),
        (6, 2, 5, 8),
    ]
    folder = stored(
        enc_log=table(
            [(1, make_timestamp(1)), (2, make_timestamp(5))],
            "enc_id BIGINT, enc_dt TIMESTAMP_NTZ",
        ),
        enc_changes=table(
            [(*ids, make_timestamp(day)) for *ids, day in changes],
            "change_id BIGINT, batch_no INT, enc_id BIGINT, enc_dt TIMESTAMP_NTZ",
        ),
    )
    assert_same_rows(
        validation.reconcile_incremental_load(spark, folder),
        [
            (1, "stale", 1, False, 2),
            (2, "doubled", 2, True, 3),
            (3, "missing", 0, False, 4),
            (4, "stale", 1, False, 5),
        ],
    )


def test_resolve_type_names(spark, stored, table):
    types = {
        " signed \t integer": ("SIGNED", None),
        "int(11)": ("SIGNED", None),
        "int(11) unsigned": (None, None),
        "nvarchar2( 30 )": ("NCHAR", "30"),
        "VARCHAR(MAX)": ("CHAR", None),
        "Number (10 , 2)": ("DECIMAL", "10,2"),
        "timestamp(6) with time zone": ("DATETIME", "6"),
        "FLOAT(24)": ("FLOAT", "24"),
        "float8(3)": ("DOUBLE", None),
        "BINARY_DOUBLE": ("DOUBLE", None),
        "bit varying": ("UNSIGNED", None),
        "LineString": (None, None),
        "POINT": (None, None),
        "jsonb": ("JSON", None),
    }
    folder = stored(
        source_catalog=table(enumerate(types), "column_id BIGINT, data_type STRING")
    )
    expected = [
        (column_id, name, *resolved)
        for column_id, (name, resolved) in enumerate(types.items())
    ]
    assert_same_rows(transforms.resolve_type_names(spark, folder), expected)
