"""Writing an intermediate table once and reading it back, so later steps start from files, not lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starload.workspace import delete_own_dir, new_scratch_dir

_temporary: list[list[str]] = []  # folders written inside each open ``temporary_tables`` block


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder and read back.

    A lost executor then costs a reread of files, and the planner knows the table's real size.
    """
    path = new_scratch_dir(df.sparkSession, name)
    if _temporary:
        _temporary[-1].append(path)
    return _written(df, path)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Deletes, at the end of the block, the tables that ``stored`` wrote inside it.

    The block gets a function like ``stored`` for what is to stay.
    """
    _temporary.append([])
    try:
        yield lambda df, name: _written(df, new_scratch_dir(spark, name))
    finally:
        for path in _temporary.pop():
            delete_own_dir(spark, path)


def without(rows: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``rows`` whose id is not in ``dropped``, with their columns unchanged; rows with a null id stay."""
    ids = stored(dropped.select(id_col).distinct(), "dropped-ids")
    return rows.join(ids, id_col, "left_anti").select(rows.columns)
