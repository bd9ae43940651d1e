"""Finding personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything runs as Spark SQL functions. A pattern's matches and the text between them give each match's
position in code points.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40  # characters before a span that are searched for context words
THRESHOLD = 0.5
GROUP = 128  # spans collected at a time
SPANS = "array<struct<start:int,end:int,match:string,before:string>>"


class Kind(NamedTuple):
    name: str
    pattern: str  # written without nested backtracking, so time stays linear in the text
    hint: str  # a cheap pattern or string without which the text holds no match
    score: float  # of a span that its validator accepts
    context: str  # words before the span that add CONTEXT_BONUS


CONTEXT_BONUS = 0.4
#: Characters of an account number, by the country codes it can start with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = r"\b(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}+" for length, codes in IBAN_LENGTHS.items()) + r")\b"
#: In the order in which spans with the same start are listed. The first four always pass the threshold.
KINDS = (
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.6, r"mail|contact|write"),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", r"\.[0-9]++\.[0-9]", 0.5, r"\bip\b|address|host|server"),
    Kind("card",
         r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
         r"[0-9](?:[\x20-]?[0-9]){13}", 0.6, r"card|credit|visa|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.5, r"phone|tel|call|mobile|fax"),
    Kind("iban", IBAN, r"\b[A-Z]{2}[0-9]{2}[\x20A-Z0-9]", 0.8, r"iban|account|bank"),
    Kind("local_phone", r"(?<![\w.+-])\(?0?[0-9]{2,4}\)?[\x20-][0-9]{3,4}[\x20-][0-9]{3,4}(?![\w-])",
         r"[0-9][\x20)-]{1,2}[0-9]{3}", 0.3, r"phone|tel|call|mobile|fax"),
)
BASE = ("email", "ip", "card", "phone")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    doubled = F.translate(number, "0123456789", "0246813579")  # twice each digit, its digits summed
    places = F.sequence(F.lit(1), F.length(number))
    total = F.aggregate(places, F.lit(0), lambda s, i: s + F.when(
        (F.length(number) - i) % 2 == 1, F.substring(doubled, i, F.lit(1))
    ).otherwise(F.substring(number, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number's check digits leave remainder 1 modulo 97, letters counting 10 to 35."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    rest = F.aggregate(F.regexp_extract_all(moved, F.lit("[0-9A-Z]"), F.lit(0)), F.lit(0), lambda r, c: F.when(
        c.rlike("[0-9]"), (r * 10 + F.try_to_number(c, F.lit("9")).cast("int")) % 97
    ).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                        & (F.lpad(F.ltrim(part, F.lit("0")), 3, "0") <= "255"))
    if kind == "card":
        return luhn(digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(10, 15)
    if kind == "iban":
        return mod97(match)
    return F.lit(True)


def proposals(text: Column, kind: Kind) -> Column:
    """Every match of the kind's pattern: start, end, the match, and the text just before it, earlier matches included."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    steps = F.zip_with(between, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    steps = F.filter(steps, lambda s: s.match.isNotNull())

    def grouped(found: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(GROUP))
        return F.transform(firsts, lambda i: F.slice(found, i, GROUP))

    groups = F.transform(F.array(steps), grouped)[0]  # an array of one, so that the matches are found once only

    def state(at: Column, tail: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), tail.alias("tail"), found.alias("found"))

    def add(done: Column, step: Column) -> Column:
        begin = done.at + F.length(step.gap)
        end = begin + F.length(step.match)
        before = F.right(F.concat(done.tail, F.right(step.gap, F.lit(CONTEXT))), F.lit(CONTEXT))
        tail = F.right(F.concat(before, F.right(step.match, F.lit(CONTEXT))), F.lit(CONTEXT))
        span = F.struct(begin.alias("start"), end.alias("end"), step.match.alias("match"), before.alias("before"))
        return state(end, tail, F.array_append(done.found, span))

    # Appending copies a list, so spans are collected in short lists that are joined at the end.
    def add_group(done: Column, group: Column) -> Column:
        part = F.aggregate(group, state(done.at, done.tail, F.expr(f"cast(array() as {SPANS})")), add)
        return F.transform(F.array(part), lambda p: state(p.at, p.tail, F.array_append(done.found, p.found)))[0]

    start = state(F.lit(0), F.lit(""), F.expr(f"cast(array() as array<{SPANS}>)"))
    found = F.aggregate(groups, start, add_group, lambda done: F.flatten(done.found))
    present = text.contains(kind.hint) if len(kind.hint) == 1 else text.rlike(kind.hint)
    return F.when(present, found)


def confirmed(rank: int, kind: Kind) -> Column:
    """The kind's proposals that pass its check and reach the threshold, with their scores."""

    def score(span: Column) -> Column:
        near = F.lower(span.before).rlike(kind.context)
        return F.struct(span.start.alias("start"), F.lit(rank).alias("rank"), span.end.alias("end"),
                        F.lit(kind.name).alias("kind"),
                        (F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score"))

    checked = F.filter(kind.name, lambda span: valid(kind.name, span.match))
    none = "cast(array() as array<struct<start:int,rank:int,end:int,kind:string,score:double>>)"
    return F.coalesce(F.filter(F.transform(checked, score), lambda span: span.score >= THRESHOLD), F.expr(none))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``found``: the spans of every row's whole text, by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``score``. Matches that
    fail their check are dropped: four numbers up to 255 (ip), Luhn (card), 10 to 15 digits (phone),
    modulo 97 (iban). Phone numbers without a country code count only near a word such as "call", and
    where no other span lies. A null or empty text has no spans; repeated rows are each searched.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), *[proposals(text, kind).alias(kind.name) for kind in KINDS])
    scored = [confirmed(rank, kind).alias(kind.name) for rank, kind in enumerate(KINDS)]
    rows = rows.select(id_col, F.concat(*scored[:-1]).alias("sure"), scored[-1].alias("local"))
    alone = F.filter("local", lambda a: ~F.exists("sure", lambda b: (a.start < b.end) & (b.start < a.end)))
    found = F.transform(F.array_sort(F.concat("sure", alone)),
                        lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.score.alias("score")))
    return rows.select(id_col, found.alias("found"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
