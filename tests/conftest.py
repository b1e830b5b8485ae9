from functools import partial

import pytest

from tableferry.frames import local_frame
from tableferry.session import build_session
from tableferry.sources.workspace import Workspace
from tests import awkward_hospital
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark():
    # A session time zone with daylight saving time exposes unintended conversions of timezone-naive timestamps.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", {**spark_conf, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from ``(rows, schema)``."""
    return partial(local_frame, spark)


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each given value of column ``x``."""

    def evaluate_expression(expression: str, values, data_type: str = "STRING") -> list:
        result_df = local_frame(
            spark, enumerate(values), f"n INT, x {data_type}"
        ).selectExpr("n", f"{expression} AS y")
        return [row.y for row in sorted(result_df.collect(), key=lambda row: row.n)]

    return evaluate_expression


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work space"))


@pytest.fixture
def folder(request):
    """Return the data directory for the fixture parameter: a scale factor, or "awkward" for the edge-case dataset."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else data_dir(request.param)
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_hospital.write(output_dir)
    return str(output_dir)
