"""Explicit schemas of the modelled landing datasets and of the warehouse tables.

Inference is unsafe for these inputs: set numbers that all look like ``6080-1`` infer as timestamps, and
an all-empty ``results`` array infers as ``array<string>``. Modelled datasets are therefore read with the
schemas below; datasets without a model keep inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

SET_FIELDS = T.StructType(
    [
        T.StructField("set_num", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("theme_id", T.IntegerType()),
        T.StructField("num_parts", T.IntegerType()),
        T.StructField("set_img_url", T.StringType()),
        T.StructField("last_modified_dt", T.TimestampType()),
    ]
)

RESULT_ELEMENT = T.StructType(
    [
        T.StructField("list_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("include_spares", T.BooleanType()),
        T.StructField("set", SET_FIELDS),
    ]
)

# Catalog/Sets: one CSV snapshot of the catalogue per day.
CATALOGUE_SETS = T.StructType(
    [
        T.StructField("set_num", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("theme_id", T.IntegerType()),
        T.StructField("num_parts", T.IntegerType()),
        T.StructField("img_url", T.StringType()),
        T.StructField("last_modified_dt", T.TimestampType()),
    ]
)

# Catalog/Themes: the theme list of the day.
CATALOGUE_THEMES = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.IntegerType()),
    ]
)

# Users/Profile: one JSON object per line per fetched account.
USER_PROFILE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("last_activity", T.TimestampType()),
    ]
)

# Users/Sets: one page of a user's collection per JSON document.
COLLECTION_PAGE = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("list_id", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("next", T.StringType()),
        T.StructField("results", T.ArrayType(RESULT_ELEMENT)),
    ]
)

# (source, dataset) -> schema for the datasets the warehouse is built from.
MODELLED = {
    ("Catalog", "Sets"): CATALOGUE_SETS,
    ("Catalog", "Themes"): CATALOGUE_THEMES,
    ("Users", "Profile"): USER_PROFILE,
    ("Users", "Sets"): COLLECTION_PAGE,
}

# Source -> file format of its datasets.
SOURCE_FORMATS = {"Catalog": "csv", "Users": "json"}

# The four inputs a daily load needs.
LOAD_INPUTS = [("Catalog", "Sets"), ("Catalog", "Themes"), ("Users", "Profile"), ("Users", "Sets")]

SETS_DIMENSION = T.StructType(
    [
        T.StructField("SetNumber", T.StringType()),
        T.StructField("SetName", T.StringType()),
        T.StructField("CreationYear", T.IntegerType()),
        T.StructField("NumberOfParts", T.IntegerType()),
        T.StructField("Theme", T.StringType()),
        T.StructField("ImageURL", T.StringType()),
    ]
)

OWNED_SETS_FACT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("set_num", T.StringType()),
        T.StructField("Profile_ID", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Price", T.DecimalType(10, 2)),
    ]
)

# Timestamps in landed text files carry microseconds and an offset.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
