"""Spans of personal data: patterns propose, checks confirm, context decides.

Every kind has a pattern, a validator such as the Luhn or the mod-97 checksum,
and words that make a find likelier when they stand shortly before it.  A span
counts when its score reaches the kind's threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gdreg.llm.columns import let, replace_columns

#: Characters before a span in which context words are looked for.
CONTEXT_CHARS = 40
THRESHOLD = 50


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn checksum."""

    def value(digit: Column, i: Column) -> Column:
        digit = digit.cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    values = F.transform(F.split(F.reverse(_digits(match)), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod_97(match: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod 97-10 checksum."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def fold(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), fold) == 1


def _digit_count(match: Column, low: int, high: int) -> Column:
    return F.length(_digits(match)).between(low, high)


def _address(match: Column) -> Column:
    """Dotted numbers of at most 255; leading zeros do not count."""
    return F.forall(F.split(match, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.right(p, F.lit(3)).cast("int") <= 255))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data."""

    name: str
    pattern: str
    #: A cheap pattern without which a text cannot hold this kind.
    needs: str
    valid: Callable[[Column], Column]
    #: Score of a valid span, and what a context word adds to it.
    score: int = 100
    context: str = ""
    context_score: int = 0


#: Countries by the length of their account numbers, which tells where a number ends when capitals or digits follow.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items()
)

#: An address run starts where no such character precedes it, or right after the last match.
_NAME = r"[A-Za-z0-9._%+-]"

# Repeated groups are possessive, since going back into them takes a call for each repeat.
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)++", "@", lambda m: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)", r"[0-9]\.[0-9]", _address),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", lambda m: _digit_count(m, 16, 19) & luhn(m)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda m: _digit_count(m, 8, 15)),
    Kind("iban", rf"\b(?:{_IBAN})\b", r"[A-Z]{2}[0-9]{2}", mod_97),
    Kind(
        "secret",
        r"\b[0-9a-fA-F]{32,64}\b",
        "[0-9a-fA-F]{32}",
        lambda m: m.rlike("[0-9]") & m.rlike("[a-fA-F]"),
        score=30,
        context=r"(?i)\b(token|secret|password|passwd|api.?key|key)\b",
        context_score=60,
    ),
)


def find_spans(text: Column, kind: Kind) -> Column:
    """Spans of one kind: ``kind, start, end, score``, in code points, end exclusive.

    The pieces between matches and the matches themselves, laid end to end, give
    the places.
    """
    span = "array<struct<kind:string,start:int,end:int,score:int>>"

    def place(found: Column) -> Column:
        def step(done: Column, item: Column) -> Column:
            start = done["at"] + F.length(item["gap"])
            end = start + F.length(item["match"])
            near = F.right(item["gap"], F.lit(CONTEXT_CHARS)).rlike(kind.context) if kind.context else F.lit(False)
            score = F.lit(kind.score) + F.when(near, kind.context_score).otherwise(0)
            new = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
            good = kind.valid(item["match"]) & (score >= THRESHOLD)
            spans = F.when(good, F.concat(done["spans"], F.array(new))).otherwise(done["spans"])
            return F.struct(end.alias("at"), spans.cast(span).alias("spans"))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
        return F.aggregate(found, begin, step, lambda done: done["spans"])

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    found = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda x: x["match"].isNotNull())
    return F.when(text.rlike(kind.needs), place(found)).otherwise(F.array().cast(span))


def find_personal_data(docs: DataFrame, kinds=KINDS, text: str = "text") -> DataFrame:
    """Append ``spans``: all personal data of each text, by kind as listed, then start.

    Kinds are searched one by one, so spans of different kinds may overlap; within
    a kind matches are leftmost and do not overlap, and a match that fails its
    check is dropped.  Null and empty texts have no spans.  An input column
    ``spans`` is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return replace_columns(docs, spans=F.concat(*[find_spans(whole, kind) for kind in kinds]))
