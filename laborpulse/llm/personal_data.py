"""Personal data in documents, found with Spark's own functions only.

Regular expressions propose spans, checks of digits and checksums confirm
them, and words nearby move the score.  Spark returns the matches of a pattern
but not their places; these follow from the lengths of the text between them,
which splitting at the same pattern gives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Rule:
    """A pattern, a text that must occur for it to match, the score of a confirmed span and the words that raise it."""

    pattern: str
    needs: str
    score: float
    context: str


# Runs are matched whole ("++"), and only from where a run starts or the last
# match ended, so that long runs of one kind of character cost linear time.
RULES = {
    "email": Rule(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact"),
    "ip": Rule(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.6, "ip|host|server|address"),
    "card": Rule(r"[0-9](?:[\x20-]?[0-9])++", "", 0.8, "card|visa|credit|payment"),
    "phone": Rule(r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile"),
    "iban": Rule(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "", 0.8, "iban|account|bank|konto"),
    "ssn": Rule(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.3, "ssn|social security"),
}
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.3
BLOCK, PAGE = 256, 1000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a text end in a right Luhn check digit."""
    digits = F.reverse(_digits(value))

    def add(total, i):
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an IBAN's check digits are right: its number, the first four characters last, leaves 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest, i):
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    return {
        "ip": lambda: F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": lambda: F.when(count.between(14, 19), passes_luhn(value)).otherwise(False),
        "phone": lambda: count.between(10, 15),
        "iban": lambda: passes_mod97(value),
    }.get(kind, lambda: F.lit(True))()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _placed(text: Column, pattern: str, found: Column) -> Column:
    """Matches with their places: the text between matches is what splitting at the pattern leaves.

    Appending to an array copies it, so places are added up for blocks of
    ``BLOCK`` matches first and then within each block.
    """
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("value"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def block(pairs, i):
        return F.slice(pairs, (i * BLOCK + 1).cast("int"), F.lit(BLOCK))

    def length(pair):
        return F.length(pair["gap"]) + F.length(pair["value"])

    def starts(pairs):
        state = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("starts"))
        return F.aggregate(
            F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")), state,
            lambda s, i: F.struct(F.aggregate(block(pairs, i), s["at"], lambda t, p: t + length(p)).alias("at"),
                                  F.concat(s["starts"], F.array(s["at"])).alias("starts")), lambda s: s["starts"])

    def add(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def spans(pairs):
        return F.flatten(F.transform(starts(pairs), lambda at, i: F.aggregate(
            block(pairs, i), F.struct(at.alias("at"), empty.alias("spans")), add, lambda s: s["spans"])))

    return _let(pairs, spans)


def _scored(text: Column, kind: str, spans: Column) -> Column:
    """Confirmed spans with their scores; those of the base kinds always reach the least score.

    The text around a span is read from pages of ``PAGE`` characters, as
    looking up a place in the whole text takes longer the later it is.
    """
    rule = RULES[kind]

    def around(pages, start, size):
        page = F.floor(start / PAGE).cast("int")
        return F.substring(F.concat(F.get(pages, page), F.coalesce(F.get(pages, page + 1), F.lit(""))), (start % PAGE + 1).cast("int"), size.cast("int"))

    def score(pages, span):
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        after = F.when(span["end"] < PAGE * F.size(pages), F.coalesce(around(pages, span["end"], F.lit(CONTEXT_CHARS)), F.lit(""))).otherwise("")
        near = F.lower(F.concat(around(pages, first, span["start"] - first), span["value"], after))
        bonus = F.when(near.rlike(rf"(?<![a-z])(?:{rule.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"),
                        span["end"].alias("end"), F.least(F.lit(1.0), F.lit(rule.score) + bonus).alias("score"))

    confirmed = F.filter(spans, lambda s: _confirmed(kind, s["value"]))
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    return F.filter(_let(pages, lambda own: F.transform(confirmed, lambda s: score(own, s))), lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (start, order, kind, end, score).

    Kinds are e-mail addresses, IP addresses, payment cards (Luhn), phone
    numbers, bank accounts (IBAN, modulo 97) and US social security numbers,
    which have no checksum and need a telling word within 40 characters.

    Places count code points from 0, ends excluded; spans are ordered by start
    and then by kind.  A null or empty text has no spans; repeated rows are
    searched alike; further columns are ignored; an empty table gives an
    empty result.
    """
    text = F.col("text")
    none = F.array().cast("array<string>")
    proposed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", *(
        (F.when(F.contains(text, F.lit(rule.needs)), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).otherwise(none)
         ).alias(f"found_{kind}") for kind, rule in RULES.items()))
    no_spans = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint,score:double>>")
    scored = [F.when(F.size(f"found_{kind}") > 0, _scored(text, kind, _placed(text, rule.pattern, F.col(f"found_{kind}")))).otherwise(no_spans)
              for kind, rule in RULES.items()]
    return proposed.select("doc_id", F.array_sort(F.concat(*scored)).alias("spans"))
