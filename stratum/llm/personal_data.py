"""Personal data in texts, with built-in column expressions only.

Patterns propose spans, checksums and digit counts confirm them, and words just
before a span raise the score of kinds that a pattern alone can't establish.
All patterns read a text in linear time: what may repeat without bound never
gives back characters, and a match starts only where its run of characters does
(or where the match before it ended).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import read_table

MIN_SCORE = 0.5
#: What a context word within so many characters before a span adds to its score.
CONTEXT_SCORE, CONTEXT_CHARS = 0.4, 60


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of a card number pass the Luhn check."""
    backwards = F.split(F.reverse(digits(text)), "")
    values = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod_97(text: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97 (its first four characters go last)."""
    compact = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    rest = F.aggregate(F.transform(F.split(turned, ""), value), F.lit(0),
                       lambda a, v: F.when(v < 10, a * 10 + v).otherwise(a * 100 + v) % 97)
    return rest == 1


def _octets(text: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return text.rlike(rf"^{part}(\.{part}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes it, what confirms it, and how far the pattern alone is to be trusted.

    Where the pattern leaves the end open, `forms` are the spans that may begin there; the first one confirmed counts.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column] = lambda text: F.lit(True)
    score: float = 1.0
    context: str = ""
    forms: tuple[str, ...] = ()


EMAIL = Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets)
#: A whole run of digits with single blanks or hyphens between them, if it has 16 to 19 digits.
CARD = Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", luhn)
PHONE = Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda text: F.length(digits(text)).between(8, 15))
#: Kinds that every text is searched for, and whose confirmed spans always count.
BASE_KINDS = (EMAIL, IP, CARD, PHONE)
#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())
#: Where a card number may begin: with its run of digits, after an expiry date, or with a group too long for anything else.
_CARD_START = r"(?<![0-9])(?:(?<![0-9][ -])|(?<=/[0-9]{2}[ -])|(?<=/[0-9]{4}[ -])|(?=[0-9]{13}|[0-9]{4}[ -][0-9]{6}[ -]))"
_LONG_CARD = r"(?:[0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
#: Kinds whose pattern also fits other things, so that a checksum or the words before them must speak for them.
MORE_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", mod_97, 0.8),
    #: A long card number with other digits, such as its expiry date, one blank or hyphen away.
    Kind("card_among_digits", rf"{_CARD_START}(?:(?<=[0-9][ -]){_LONG_CARD}|{_LONG_CARD}(?=[ -][0-9]))", luhn, 0.8),
    Kind("short_card", rf"{_CARD_START}[0-9](?:[ -]?[0-9]){{12,14}}+[0-9]?", luhn, 0.3,
         r"(?i)\b(card|credit|debit|amex|visa|carte|karte|tarjeta)\b",
         tuple(rf"^[0-9](?:[ -]?[0-9]){{{length - 1}}}(?![0-9])" for length in (15, 14, 13))),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", score=0.3,
         context=r"(?i)\b(ssn|social security|tax id)\b"),
)


def _parts(text: Column, kind: Kind) -> Column:
    """Structs (gap, found, personal) in text order: text without a match, the match after it, whether that counts."""
    if kind in MORE_KINDS:
        return _parts_from_any_start(text, kind)
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.zip_with(gaps, found, lambda gap, match: F.struct(
        gap.alias("gap"), match.alias("found"), (match.isNotNull() & F.coalesce(kind.confirmed(match), F.lit(False))).alias("personal")))


def _parts_from_any_start(text: Column, kind: Kind) -> Column:
    """The same with personal matches only. What isn't confirmed hides no match that begins within it."""
    # Takes one character per start, so that the next start is found wherever it is.
    start = f"(?=({kind.pattern}))[A-Z0-9]"

    def size(match: Column) -> Column:
        forms = F.array(*(F.regexp_extract(match, form, 0) for form in kind.forms)) if kind.forms else F.array(match)
        return F.coalesce(F.length(F.get(F.filter(forms, lambda form: (form != "") & kind.confirmed(form)), F.lit(0))), F.lit(0))

    starts = F.zip_with(F.split(text, start, -1), F.regexp_extract_all(text, F.lit(start), F.lit(1)),
                        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.when(match.isNotNull(), size(match)).otherwise(0).alias("size")))

    def personal(at: Column) -> Column:
        before = F.substring(text, F.greatest(at - CONTEXT_CHARS, F.lit(0)) + 1, F.least(at, F.lit(CONTEXT_CHARS)))
        near = before.rlike(kind.context) if kind.context else F.lit(False)
        return F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0) >= MIN_SCORE

    def step(done: Column, part: Column) -> Column:
        at = done["next"] + part["gap"]
        counts = (part["size"] > 0) & (at >= done["end"]) & personal(at)
        span = F.struct(done["end"].alias("after"), at.alias("at"), part["size"].alias("size"))
        return F.struct((at + 1).alias("next"), F.when(counts, at + part["size"]).otherwise(done["end"]).alias("end"),
                        F.when(counts, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def cut(done: Column) -> Column:
        part = lambda gap, found, counts: F.struct(gap.alias("gap"), found.alias("found"), F.lit(counts).alias("personal"))
        found = F.transform(done["spans"], lambda s: part(
            F.substring(text, s["after"] + 1, s["at"] - s["after"]), F.substring(text, s["at"] + 1, s["size"]), True))
        return F.concat(found, F.array(part(F.substring(text, done["end"] + 1, F.length(text)), F.lit(None).cast("string"), False)))

    none = F.array().cast("array<struct<after:int,at:int,size:int>>")
    return F.aggregate(starts, F.struct(F.lit(0).alias("next"), F.lit(0).alias("end"), none.alias("spans")), step, cut)


def spans(text: Column, kind: Kind) -> Column:
    """Array of kind:start:end for one kind, in code points with the end exclusive; empty for null texts."""
    none = F.array().cast("array<string>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        named = F.concat_ws(":", F.lit(kind.name), start, end)
        return F.struct(end.alias("at"), F.when(part["personal"], F.concat(done["spans"], F.array(named))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(kind.pattern), F.aggregate(_parts(text, kind), start, step, lambda done: done["spans"])).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """`doc` (all columns of a row) and one array column of spans per kind; nulls and empty texts have none."""
    return docs.select(F.struct("*").alias("doc"), *(spans(docs[text], kind).alias(kind.name) for kind in BASE_KINDS + MORE_KINDS))


def _redactor(mark: str) -> Callable[[Column], Column]:
    return lambda part: F.concat(part["gap"], F.when(part["personal"], F.lit(mark)).otherwise(F.coalesce(part["found"], F.lit(""))))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with each personal span of the text replaced by its kind, like <EMAIL>; all other text stays as it is.

    Kinds are replaced one after another, so overlapping spans are covered by the first kind.
    """
    for kind in BASE_KINDS + MORE_KINDS:
        shown = F.transform(_parts(F.col(text), kind), _redactor(f"<{kind.name.upper()}>"))
        docs = docs.withColumn(text, F.when(F.col(text).rlike(kind.pattern), F.array_join(shown, "")).otherwise(F.col(text)))
    return docs


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, all spans, and a digest of the base ones."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    names = [kind.name for kind in BASE_KINDS]
    base = F.array_join(F.concat(*names), ",")
    return found.select("doc.doc_id", *(F.size(n).cast("long").alias(f"n_{n}") for n in names),
                        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.concat(*names, *(kind.name for kind in MORE_KINDS)), ",").alias("spans"))
