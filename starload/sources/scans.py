"""Scans of landed text files and of stored tables.

Landed CSV and JSON carry no load date or path inside them; both are derived from the file's location
(``_metadata.file_path``), relative to the landing root, so that each row can be traced to its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions import paths
from starload.schemas import TEXT_TIMESTAMP_FORMAT
from starload.sources.landing import relative_path
from starload.workspace import qualified


def _as_list(p: str | Sequence[str]) -> list[str]:
    return [p] if isinstance(p, str) else list(p)


def with_landing_columns(df: DataFrame, spark: SparkSession, root: str | None) -> DataFrame:
    """Add ``load_date`` (from the dated path) and ``file_path`` (relative to ``root``) to scanned rows."""
    full = F.col("_metadata.file_path")
    rel = relative_path(full, qualified(spark, root)) if root else full
    return df.select(*[F.col(f"`{c}`") for c in df.columns], paths.path_date(rel).alias("load_date"), rel.alias("file_path"))


def scan_csv(
    spark: SparkSession,
    files: str | Sequence[str],
    schema: T.StructType | None = None,
    root: str | None = None,
    multi_line: bool = False,
    infer: bool = True,
) -> DataFrame:
    """Read CSV with a header.

    With a ``schema`` the header is checked against it (``enforceSchema=false``: a reordered file fails
    instead of silently swapping columns); without one, types are inferred, or with ``infer=False`` every
    column stays text. Doubled quotes are the escape,
    blanks are kept, an empty unquoted field is null and ``""`` is an empty string. With ``root`` the rows
    get ``load_date`` and ``file_path`` from their location.
    """
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    df = reader.csv(_as_list(files))
    if root is not None:
        df = with_landing_columns(df, spark, root)
    return df


def scan_json(
    spark: SparkSession,
    files: str | Sequence[str],
    schema: T.StructType | None = None,
    root: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read JSON files: one document per line, or with ``multi_line`` also whole pretty-printed documents.

    With ``multi_line`` each file is read whole; one whose first line is a complete document has a document
    on every line. An explicit ``schema`` keeps an all-empty ``results`` array from changing the column
    type. A damaged document fails the read.
    """
    options = {"timestampFormat": TEXT_TIMESTAMP_FORMAT, "mode": "FAILFAST"}
    if not multi_line:
        reader = spark.read.options(**options)
        df = (reader.schema(schema) if schema is not None else reader).json(_as_list(files))
        return df if root is None else with_landing_columns(df, spark, root)

    schema = schema or spark.read.options(multiLine="true", **options).json(_as_list(files)).schema
    text = F.trim(F.col("value"))
    lines = F.filter(F.split("value", r"\r?\n"), lambda line: F.trim(line) != "")
    by_line = F.try_parse_json(F.get(lines, F.lit(0))).isNotNull()
    whole = spark.read.text(_as_list(files), wholetext=True).where(text != "")
    documents = whole.select(
        F.explode(F.when(by_line, lines).otherwise(F.array("value"))).alias("document"), F.col("_metadata.file_path").alias("_file"))
    df = documents.select(F.from_json("document", schema, options).alias("d"), "_file")
    if root is None:
        return df.select("d.*")
    rel = relative_path(F.col("_file"), qualified(spark, root))
    return df.select("d.*", paths.path_date(rel).alias("load_date"), rel.alias("file_path"))


def scan_path_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A curated table addressed by its storage path."""
    return spark.read.format(fmt).load(path)


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A warehouse table by qualified name; the session catalog resolves names case-insensitively."""
    return spark.read.table(name)
