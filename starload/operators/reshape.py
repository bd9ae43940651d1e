"""Projections, renames, flattening and the lookup join that the dimensions are made of."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names`` in the given order; Catalyst prunes the rest at the scan."""
    return df.select(*[F.col(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by ``mapping``; names absent from ``df`` are ignored and columns keep their place."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def explode_array(df: DataFrame, array_col: str, keep: Sequence[str], element: str = "element",
                  position: str | None = "pos") -> DataFrame:
    """One row per element of ``array_col`` (null and empty arrays give none; a null element gives a row).

    ``position`` names the 0-based index column, or is ``None`` to leave it out.
    """
    keep_cols = [F.col(k) for k in keep]
    if position:
        return df.select(*keep_cols, F.posexplode(array_col).alias(position, element))
    return df.select(*keep_cols, F.explode(array_col).alias(element))


def extract_nested_field(df: DataFrame, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select a struct path; the column takes the leaf's name and is null when any level is null."""
    leaf = path.split(".")[-1]
    return df.select(*[F.col(k) for k in keep], F.col(path).alias(leaf))


def lookup_left_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[tuple[str, str]],
    take: Mapping[str, str],
) -> DataFrame:
    """Left equi-join adding lookup attributes: ``on`` pairs (left column, lookup column), ``take`` maps
    lookup columns to output names. Unmatched or null keys give nulls; duplicate lookup keys multiply rows.

    No broadcast is forced: Spark broadcasts the lookup only when its measured size is under the
    session's threshold, and otherwise shuffles both sides on the key.
    """
    renamed = lookup.select(
        *[F.col(r).alias(f"__k{i}") for i, (_, r) in enumerate(on)],
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    cond: Column | None = None
    for i, (left, _) in enumerate(on):
        c = df[left] == renamed[f"__k{i}"]
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"__k{i}" for i in range(len(on))])


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register ``views`` as session temp views and run ``query`` over them (view names are case-insensitive)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
