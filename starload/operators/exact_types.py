"""Typing text columns of unknown files without changing any value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = r"^(0|-?[1-9][0-9]{0,17})$"
FRACTION = r"^(?!-[0.]*$)-?(0|[1-9][0-9]{0,17})\.([0-9]{1,18})$"
MAX_PRECISION = 38


def with_exact_types(df: DataFrame) -> DataFrame:
    """``df`` with each text column cast to the first type that every value of it survives unchanged.

    The types are whole numbers without leading zeros or plus signs, decimals that all have the same number of
    places, true and false, and ISO dates. Anything else stays text: keys such as ``6080-1`` or ``007``, and
    columns without values. One pass over the data decides all columns.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        return df

    def facts(name: str) -> Column:
        value = F.col(f"`{name}`")
        places = F.length(F.regexp_extract(value, FRACTION, 2))
        day = F.try_to_date(value, "yyyy-MM-dd")
        return F.struct(
            F.count(value).alias("n"), F.count_if(value.rlike(WHOLE)).alias("whole"),
            F.count_if(places > 0).alias("fraction"), F.min(places).alias("least"), F.max(places).alias("most"),
            F.count_if(value.isin("true", "false")).alias("flag"),
            F.count_if(F.date_format(day, "yyyy-MM-dd") == value).alias("day"))

    found = df.agg(*[facts(name).alias(f"c{i}") for i, name in enumerate(texts)]).first()
    types = {}
    for name, seen in zip(texts, found):
        if not seen.n:
            continue
        if seen.whole == seen.n:
            types[name] = "bigint"
        elif seen.fraction == seen.n and seen.least == seen.most:
            types[name] = f"decimal({min(18 + seen.most, MAX_PRECISION)},{seen.most})"
        elif seen.flag == seen.n:
            types[name] = "boolean"
        elif seen.day == seen.n:
            types[name] = "date"
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns])
