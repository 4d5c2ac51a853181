"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from netmeter.operators.enrich import sized_for_broadcast
from netmeter.session import checkpoint_root


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later steps that use it twice neither repeat its work nor lose it with an
    executor.  Spark removes the files itself when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def without(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose id is not in the one column of ``ids``.

    The ids are measured first.  They are sent to every executor only if they
    fit below the session's broadcast threshold; else both sides are shuffled.
    """
    return df.join(sized_for_broadcast(kept(ids.toDF(id_col))), id_col, "left_anti")
