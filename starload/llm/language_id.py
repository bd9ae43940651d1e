"""Language identification by fusing evidence: text, declared markup language, address suffix and host.

The text's likelihood comes from byte trigrams of labelled documents. Counts of text-only decisions,
grouped by host and suffix, give each host a prior, smoothed towards its suffix's, which is smoothed
towards the overall one. How reliable declared languages are is counted the same way. The posterior is
their product. A text that shows no language by itself, such as a number, gets the one that its declaration
or its address supports.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.stored import stored
from starload.llm.text_arrays import slices

BUCKETS = 1 << 14
OVERLAP = 3  # neighbouring trigrams share bytes, so a third of them counts as independent evidence
SMOOTHING = 10.0  # pages that a prior is worth
STRAY = 0.1  # share of trigrams that are of no language, as in numbers and addresses; those never seen speak for none


class Profile(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # [language, trigram bucket]


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of the joined texts, and for each text where its trigrams start and end."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint32)
    low = np.append(low, np.zeros(2, np.uint32))
    codes = low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77) + low[2:] * np.uint32(0xC2B2AE3D)
    return (codes >> np.uint32(18)).astype(np.int64), offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1])


def learn_profile(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profile:
    """Trigram likelihoods per language from every row with a language; rows without one are ignored.

    The counts that reach the driver have a fixed size per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for first, texts in slices(batch.column(0)):
                codes, starts, ends = _trigrams(texts)
                for lang, a, b in zip(batch.column(1).slice(first, len(texts)).to_pylist(), starts, ends):
                    np.add.at(totals.setdefault(lang, np.zeros(BUCKETS, np.int64)), codes[a:b], 1)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"])

    labelled = docs.where(F.col(lang_col).isNotNull()).select(text_col, lang_col)
    table = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    rows = np.searchsorted(languages, table["lang"]) if languages else np.empty(0, int)
    counts[rows, table["bucket"].to_numpy(np.int64)] += table["n"].to_numpy(np.int64)
    return Profile(languages, np.log((1 - STRAY) * counts / counts.sum(axis=1, keepdims=True) + STRAY / BUCKETS))


def text_evidence(rows: DataFrame, profile: Profile) -> DataFrame:
    """``rows`` (with an ``id`` and a ``text``) with the text replaced by its log-likelihood per language.

    ``guess`` is the best language's number; it is null for texts without trigrams and for those that chance
    explains better than any language. The evidence is null for null and blank texts only.
    """
    others = [c for c in rows.columns if c != "text"]
    schema = rows.select(*others).schema.simpleString()[len("struct<") : -1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, guess = [], []
            for _, texts in slices(batch.column(0)):
                codes, starts, ends = _trigrams(texts)
                total = [np.append(0, np.cumsum(ll[codes])) for ll in profile.log_likelihood]
                score = np.array([t[ends] - t[starts] for t in total]).T
                size = ends - starts
                known = (size > 0) & (score.max(axis=1) > -np.log(BUCKETS) * size)
                written = pc.greater(pc.binary_length(pc.utf8_ltrim_whitespace(texts.fill_null(""))), 0).to_pylist()
                found += [s if w else None for s, w in zip((score / OVERLAP).tolist(), written)]
                guess += [int(g) if k and w else None for g, k, w in zip(score.argmax(axis=1), known, written)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(found, pa.list_(pa.float64())), pa.array(guess, pa.int32())],
                [*others, "evidence", "guess"])

    return rows.select("text", *others).mapInArrow(measure, f"{schema}, evidence array<double>, guess int")


def _counts(languages: int) -> Column:
    return F.array(*[F.count_if(F.col("guess") == i) for i in range(languages)])


def _seen(counts: Column, n: int) -> Column:
    return sum((counts[i] for i in range(n)), F.lit(0)) > 0


def _smoothed(counts: Column, prior: Column, n: int) -> Column:
    total = sum((counts[i] for i in range(n)), F.lit(0))
    return F.array(*[(counts[i] + SMOOTHING * prior[i]) / (total + SMOOTHING) for i in range(n)])


def identify(rows: DataFrame, profile: Profile) -> DataFrame:
    """``id, lang, probability`` of every row of ``id, text, declared, host, suffix``.

    ``lang`` is null, with probability 0, for null and blank texts, and where nothing supports a language:
    chance explains the text best, the declaration is missing or unknown, and no other page of the host or
    suffix shows a language. Null declarations, hosts and suffixes are values like others, but support none.
    Repeated rows are each identified. Without any labelled document nothing is.
    """
    n = len(profile.languages)
    if not n:
        return rows.select("id", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("probability"))
    seen = stored(text_evidence(rows.fillna("", ["declared", "host", "suffix"]), profile), "language-evidence")
    overall = seen.agg(_counts(n).alias("c")).first()["c"]
    overall = [(c + 1) / (sum(overall) + n) for c in overall]

    suffixes = seen.groupBy("suffix").agg(_counts(n).alias("c"))
    suffixes = suffixes.select("suffix", _smoothed(F.col("c"), F.array(*map(F.lit, overall)), n).alias("of_suffix"),
                               ((F.col("suffix") != "") & _seen(F.col("c"), n)).alias("suffix_speaks"))
    hosts = seen.groupBy("suffix", "host").agg(_counts(n).alias("c")).join(suffixes, "suffix")
    hosts = hosts.select("suffix", "host", _smoothed(F.col("c"), F.col("of_suffix"), n).alias("prior"),
                         (F.col("suffix_speaks") | (F.col("host") != "") & _seen(F.col("c"), n)).alias("address_speaks"))
    hosts = stored(hosts, "host-priors")  # read back, a join can split a host that has most of the pages
    totals = [p * 1.0 for p in overall]
    declared = seen.groupBy("declared").agg(_counts(n).alias("c"))
    # The share of each language among pages with this declaration, relative to its share of all pages.
    # Until counts say otherwise, half of the pages that declare a known language are in it.
    named = F.col("declared").isin(profile.languages)
    meant = F.array(*[F.when(named, (p + (F.col("declared") == lang).cast("double")) / 2).otherwise(p)
                      for p, lang in zip(totals, profile.languages)])
    share = _smoothed(F.col("c"), meant, n)
    declared = declared.select("declared", F.transform(share, lambda p, i: p / F.get(F.array(*map(F.lit, totals)), i)).alias("support"),
                               (named | (F.col("declared") != "") & _seen(F.col("c"), n)).alias("declaration_speaks"))

    joined = seen.join(hosts, ["suffix", "host"]).join(declared, "declared")
    scores = F.array(*[F.struct((F.col("evidence")[i] + F.log(F.col("prior")[i]) + F.log(F.col("support")[i])).alias("score"),
                                F.lit(lang).alias("lang")) for i, lang in enumerate(profile.languages)])
    known = F.col("evidence").isNotNull() & (F.col("guess").isNotNull() | F.col("declaration_speaks") | F.col("address_speaks"))
    joined = joined.select("id", known.alias("known"), scores.alias("scores")).select("id", "known", "scores", F.array_max("scores").alias("best"))
    total = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x.score - F.col("best.score")))
    return joined.select("id", F.when(F.col("known"), F.col("best.lang")).alias("lang"),
                         F.when(F.col("known"), 1 / total).otherwise(0.0).alias("probability"))
