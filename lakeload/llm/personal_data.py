"""Find personal data in texts.

Regular expressions propose spans, checksums confirm them, and words nearby
raise their score. Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import texts

#: Spans below this score are not reported.
LEAST_SCORE = 0.5
#: What a fitting word near the span adds, and how many characters on either side count as near.
CONTEXT_SCORE, CONTEXT_CHARS = 0.4, 40
#: Matches that are placed together; an array grows by copying, so that one long list would take quadratic time.
PART = 200
_SPANS = "array<struct<start:int,place:int,end:int,kind:string,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets(match: Column) -> Column:
    """No part exceeds 255; those that no integer holds do."""
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _mod_97(match: Column) -> Column:
    """The account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    rest = F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), lambda rest, c: F.when(
        c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97)
    return rest == 1


class Kind(NamedTuple):
    """A character that texts with matches hold, the pattern, its check, the score and the words that raise it."""

    name: str
    sign: str
    pattern: str
    check: Callable[[Column], Column] | None
    score: float
    context: str


# Each pattern tries a match only where a run of its characters begins and never gives characters back, so that
# long runs take linear time. A match in the middle of a run can only begin where the last one ended (\G).
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         None, 0.9, "mail|contact|write|schreib|correo|courriel"),
    Kind("ip", ".", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, "address|host|server|login|adresse"),
    Kind("card", "", r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
         _luhn, 0.6, "card|credit|debit|visa|karte|tarjeta|carte"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _phone, 0.6, "phone|tel|call|mobile|fax|anruf|llam|appel"),
    Kind("iban", "", r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
         _mod_97, 0.6, "iban|account|bank|konto|cuenta|compte"),
    Kind("local_phone", "", r"(?=[0-9(])(?<![0-9+(-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
         None, 0.2, r"phone|\btel\b|\bcall\b|mobile|\bfax\b|telefon|teléfono|téléphone"),
    Kind("social_security", "-", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.2, r"\bssn\b|social security"),
)


def _spans(kind: Kind, place: int) -> Column:
    """The confirmed ones of a text's matches, with their places."""
    found = F.col(kind.name)
    between = F.split("text", kind.pattern, -1)  # the text before each match and after the last

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["before"])
        end = start + F.char_length(piece["match"])
        near = F.lower(F.concat_ws(" ", F.right(piece["before"], F.lit(CONTEXT_CHARS)),
                                   F.left(piece["after"], F.lit(CONTEXT_CHARS))))
        score = F.when(near.rlike(kind.context), round(min(1.0, kind.score + CONTEXT_SCORE), 2)).otherwise(kind.score)
        holds = score >= LEAST_SCORE
        if kind.check:
            holds = kind.check(piece["match"]) & holds
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))
        return F.struct(end.alias("at"), F.when(holds, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def join(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda x: x.withField("start", x["start"] + state["at"])
                            .withField("end", x["end"] + state["at"]))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["parts"], F.array(moved)).alias("parts"))

    def locate(pieces: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(PART)),
                            lambda first: F.aggregate(F.slice(pieces, first, F.least(F.lit(PART), F.size(found) - first + 1)), start, add))
        return F.flatten(F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("parts")),
                                     join)["parts"])

    pieces = F.transform(F.arrays_zip(between, F.slice(between, 2, F.size(found)), found), lambda piece: F.struct(
        piece["0"].alias("before"), piece["1"].alias("after"), piece[kind.name].alias("match")))
    # a lambda's argument is computed once, other columns inside it for each element
    return F.when(F.size(found) > 0, F.transform(F.array(pieces), locate)[0]).otherwise(none)


def personal_data(docs: DataFrame) -> DataFrame:
    """Find emails, network addresses, payment cards, phone numbers, bank accounts and identity numbers.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per document with ``doc_id`` and ``spans``: an array of ``start``,
    ``end`` (code points from 0, end exclusive), ``kind`` and ``score``, by start
    and then in the order of ``KINDS``. Spans of one kind never overlap; those
    of different kinds may. Null and empty texts have no spans. Numbers that
    have no checksum and no country code count only beside a fitting word.
    """
    text = F.col("text")
    found = texts(docs).select("doc_id", "text", *(F.when(
        text.contains(kind.sign), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).alias(kind.name) for kind in KINDS))
    spans = F.array_sort(F.concat(*(_spans(kind, place) for place, kind in enumerate(KINDS))))
    return found.select("doc_id", F.transform(
        spans, lambda x: F.struct(x["start"], x["end"], x["kind"], x["score"])).alias("spans"))
