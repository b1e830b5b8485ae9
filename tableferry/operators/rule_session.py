"""Fixed Spark SQL settings for analysing rules, independent of the caller's session configuration."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Invalid casts return null instead of failing, and timestamps have no time zone, so DST gaps cannot shift them.
RULE_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.sizeOfNull": "false",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


class RuleSession:
    """A clone of a Spark session, including its registered functions, configured with ``RULE_SETTINGS``.

    Spark binds these settings to an expression at analysis time. Rules are therefore analysed here and executed in the
    caller's session. The caller's settings are never modified, even temporarily, so other threads are unaffected.
    """

    def __init__(self, spark: SparkSession):
        self._session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession(), RULE_SETTINGS
        )

    def transform(
        self, source: DataFrame, func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        with self._active():
            result = func(_rebind_to_session(source, self._session))
        return _rebind_to_session(result, source.sparkSession)

    def respell(self, expression: str) -> str:
        """Parse an expression and return Spark's normalised SQL for it."""
        with self._active():
            return (
                self._session._jsparkSession.sessionState()
                .sqlParser()
                .parseExpression(expression)
                .sql()
            )

    @contextmanager
    def _active(self) -> Iterator[None]:
        jvm_session = self._session._jsparkSession
        previous_session = jvm_session.getActiveSession()
        jvm_session.setActiveSession(jvm_session)
        try:
            yield
        finally:
            jvm_session.setActiveSession(
                previous_session.get() if previous_session.isDefined() else None
            )


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    return DataFrame(
        df._jdf.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()), spark
    )
