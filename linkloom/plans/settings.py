"""Planner settings scoped to a block of code instead of the whole session.

Spark stores these settings per session, so a block gets a private clone of the session. DataFrames
materialized in the block are computed in the clone but remain bound to the caller's session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_private_session: ContextVar[SparkSession | None] = ContextVar(
    "private_session", default=None
)


@contextmanager
def local_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to DataFrames this thread passes to :func:`bind_to_planning_session`."""
    session = get_planning_session(spark)
    if any(session.conf.get(name) != value for name, value in settings.items()):
        # Bypass the constructor, which would make the clone the process-wide default session.
        session = object.__new__(type(spark))
        session._sc, session._jsc, session._jvm = spark._sc, spark._jsc, spark._jvm
        session._jsparkSession = get_planning_session(
            spark
        )._jsparkSession.cloneSession()
        for name, value in settings.items():
            session.conf.set(name, value)
    token = _private_session.set(session)
    try:
        yield
    finally:
        _private_session.reset(token)


def get_planning_session(spark: SparkSession) -> SparkSession:
    """Return the session of the active :func:`local_settings` block, or ``spark`` outside one."""
    return _private_session.get() or spark


def bind_to_planning_session(df: DataFrame) -> DataFrame:
    """Bind ``df`` to the current planning session so that its settings apply."""
    return bind_to_session(df, get_planning_session(df.sparkSession))


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the logical plan of ``df`` to another session of the same application."""
    if df.sparkSession is spark:
        return df
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )
