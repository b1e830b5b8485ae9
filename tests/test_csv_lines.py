import csv
import io
from itertools import product

import pytest

from tableferry.errors import JOB_ERRORS
from tableferry.sources.files import CSV_MAX_TASK_BYTES_CONF, read_path
from tests.support import assert_same_rows, measure_shuffle

STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": "no such text",
}


@pytest.fixture(scope="module")
def dividing(spark):
    """Return a session that splits CSV files over 200 bytes into partitions of at most 1,500 bytes."""
    session = spark.newSession()
    session.conf.set(CSV_MAX_TASK_BYTES_CONF, "200")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def write(path, rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(buffer.getvalue().encode())
    return str(path)


def count_nonempty_partitions(df) -> int:
    return df.selectExpr("spark_partition_id()").distinct().count()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_read_of_large_file_matches_single_task_read(
    spark, dividing, tmp_path, ending
):
    fragments = ["", " ", '"', ",", "\n", "\r", "\\", "\x00", "#", "é😀"]
    values = [
        None,
        "over several blocks\n\n" * 300,
        *map("".join, product(fragments, repeat=3)),
    ]
    rows = [(value, str(i % 7), value) for i, value in enumerate(values)]
    header = "value", "a `b`.c", "_line"
    path = write(
        tmp_path / "t.csv",
        [header, *rows],
        lineterminator=ending,
        quoting=csv.QUOTE_NOTNULL,
    )
    split_df = read_path(dividing, path, **STRICT_READ_OPTIONS)
    unsplit_df = read_path(spark, path, **STRICT_READ_OPTIONS)
    assert (
        split_df.schema == unsplit_df.schema
        and count_nonempty_partitions(split_df) > 10
        and count_nonempty_partitions(unsplit_df) == 1
    )
    assert_same_rows(split_df, unsplit_df)
    if ending == "\n":
        assert_same_rows(split_df, rows)


def test_only_multiline_records_are_shuffled(dividing, tmp_path):
    rows = [
        (str(i), "two\nlines" if i % 100 == 0 else 'one "line"') for i in range(1000)
    ]
    df = read_path(dividing, write(tmp_path / "t.csv", [("id", "note"), *rows]))
    assert 10 <= measure_shuffle(df)[0] <= 20
    assert_same_rows(df, rows)


def test_reads_folder_with_large_small_and_empty_files(spark, dividing, tmp_path):
    for file_index, num_rows in enumerate([0, 2, 40, 45, 300]):
        rows = [
            (f"{file_index}-{i}", "a\nb" if i % 3 else "") if i % 10 else ()
            for i in range(num_rows)
        ]
        write(
            tmp_path / "t.csv" / f"day={file_index % 2}" / f"{file_index}.csv",
            [("id", "note"), *rows],
        )
    split_df, unsplit_df = (
        read_path(session, str(tmp_path / "t.csv")) for session in (dividing, spark)
    )
    assert split_df.dtypes == unsplit_df.dtypes and measure_shuffle(split_df)[0] > 0
    assert_same_rows(split_df, unsplit_df)


@pytest.mark.parametrize(
    "line", ['5" nail,x\n6" nail,y', '5" nail,"a\nb"', 'x,"never closed', "x,a\uffffb"]
)
def test_unsplittable_files_fall_back_to_single_task_with_warning(
    spark, dividing, tmp_path, caplog, line
):
    path = tmp_path / "t.csv"
    path.write_bytes(
        ("item,note\n" + "bolt,plain\n" * 300 + f"{line}\nnut,last\n").encode()
    )
    assert_same_rows(read_path(dividing, str(path)), read_path(spark, str(path)))
    assert "read by one task" in caplog.text


@pytest.mark.parametrize(
    "header, last", [(("b", "a"), ("1", "2")), (("a", "b"), ("1", "2", "3"))]
)
def test_strict_split_read_fails_on_header_or_field_count_mismatch(
    dividing, tmp_path, header, last
):
    write(tmp_path / "t.csv" / "1.csv", [("a", "b"), *[("1", "2")] * 200])
    write(tmp_path / "t.csv" / "2.csv", [header, *[("1", "2")] * 100, last])
    with pytest.raises(JOB_ERRORS):
        read_path(dividing, str(tmp_path / "t.csv"), **STRICT_READ_OPTIONS).collect()
