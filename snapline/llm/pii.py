"""Find and mask personal data with built-in column functions.

Regular expressions propose spans, checksums and range checks confirm them,
and words just before a span raise or lower its score: a version number that
looks like an address is found, but not masked.

The patterns begin a match only where one can begin: at the end of the
previous match (``\\G``) or where no earlier start exists.  They find what the
plain patterns find, in time linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.llm.text import bind, free_name

CONTEXT_CHARS = 40
SURE, LIKELY, UNLIKELY = 0.95, 0.8, 0.4  # scores after a supporting word, after none, and after one for something else
LEAST_SCORE = 0.5
#: Kinds that are reported whatever their score.
BASE_KINDS = ("email", "ip", "card", "phone")
BLOCK_CHARS = 1024

#: Characters of an account number by country code, without spaces.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes, gates and supports a span."""

    name: str
    pattern: str
    gate: str  # a cheap pattern or text without which nothing can match
    context: str  # words that speak for this kind
    against: str = ""  # words that speak for something else
    group: int = 0  # the part of a match that is the span; it may reach past the match, so that spans can be tried inside it


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         r"\b(e-?mail|mail|contact|write)\b"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", r"\b(ip|host|server|address|login)\b",
         against=r"\b(version|release|build|section)\b"),
    # A maximal run of digits with single separators, 13 to 19 digits long.
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])", "",
         r"\b(card|visa|mastercard|credit|debit|karte|carte|tarjeta)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", r"\b(phone|tel|call|mobile|fax|telefon)\b"),
    # The country tells where the number ends, whatever follows it.  Only its first four characters are passed over.
    Kind("iban", rf"(?<![A-Z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_IBAN})(?![A-Za-z0-9])).{{4}}", "",
         r"\b(iban|account|bank|konto|compte|cuenta)\b", against=r"\b(serial|tracking|part) (no|number|code)\b", group=1),
)


def luhn_ok(digits: Column) -> Column:
    """Luhn checksum of a text of digits."""
    ds = F.transform(F.split(F.reverse(digits), ""), lambda d: F.ascii(d) - 48)
    doubled = F.transform(ds, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97_ok(iban: Column) -> Column:
    """The account number's check digits: rearranged and read as a number, it leaves 1 modulo 97."""
    moved = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    codes = F.transform(F.split(moved, ""), lambda c: F.ascii(c) - F.when(F.ascii(c) < 65, 48).otherwise(55))
    return F.aggregate(codes, F.lit(0), lambda a, c: (a * F.when(c < 10, 10).otherwise(100) + c) % 97) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(r"^(0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))(\.|$)){4}$")
    if kind == "card":
        return luhn_ok(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod97_ok(F.replace(hit, F.lit(" "), F.lit("")))
    return F.lit(True)


_SPAN = "struct<start:int,end:int,score:double>"


def _scan(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column, Column]], emits: str) -> Column:
    """Go through an array with a state, and collect what some items give: ``state`` at the end and ``out``.

    ``step`` maps state and item to the next state, whether something comes out,
    and what.  Appending copies a list, so results are gathered in about as many
    lists as each has items; one long list would take quadratic time.
    """
    none = F.array().cast(f"array<{emits}>")

    def one(acc: Column, item: Column) -> Column:
        after, keep, value = step(acc["state"], item)
        return F.struct(after.alias("state"), F.when(keep, F.concat(acc["out"], F.array(value.cast(emits)))).otherwise(acc["out"]).alias("out"))

    def block(acc: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(acc["state"].alias("state"), none.alias("out")), one)
        return bind(done, lambda d: F.struct(d["state"].alias("state"), F.concat(acc["out"], F.array(d["out"])).alias("out")))

    def blocks(known: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(known))), F.lit(1)).cast("int")
        return bind(width, lambda w: F.transform(F.sequence(F.lit(0), F.floor(F.size(known) / w).cast("int")), lambda i: F.slice(known, i * w + 1, w)))

    start = F.struct(state.alias("state"), F.array().cast(f"array<array<{emits}>>").alias("out"))
    return F.aggregate(bind(items, blocks), start, block, lambda acc: F.struct(acc["state"].alias("state"), F.flatten(acc["out"]).alias("out")))


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, ascending, with their scores.

    The text between matches and the matches alternate, so their lengths add
    up to the positions.  A span that begins inside a confirmed one is left out.
    """
    pattern = F.lit(kind.pattern)
    pieces = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("hit"),
        *([F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")] if kind.group else []),
    )

    def step(state: Column, piece: Column) -> tuple[Column, Column, Column]:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        near = F.lower(F.right(piece["gap"], F.lit(CONTEXT_CHARS)))
        score = F.when(near.rlike(kind.context), SURE)
        score = (score.when(near.rlike(kind.against), UNLIKELY) if kind.against else score).otherwise(LIKELY)
        keep = piece["hit"].isNotNull() & _confirmed(kind.name, piece["hit"])
        passed, last = end, state["last"]
        if kind.group:
            keep &= start >= last
            passed, last = start + F.coalesce(F.length(piece["match"]), F.lit(0)), F.when(keep, end).otherwise(last)
        return F.struct(passed.alias("at"), last.alias("last")), keep, F.struct(start, end, score)

    found = _scan(pieces, F.struct(F.lit(0).alias("at"), F.lit(0).alias("last")), step, _SPAN)["out"]
    gate = F.contains(text, F.lit(kind.gate)) if kind.gate else F.lit(True)
    return F.when(gate & text.rlike(kind.pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_pii(table: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """Add column ``into``: one array of (start, end, score) per kind.

    Positions count code points, the end is exclusive.  Null and empty texts
    have no spans.  Spans of different kinds may overlap.  A column that has
    the name ``into`` already is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return table.withColumn(into, F.struct(*[_spans(whole, k).alias(k.name) for k in KINDS]))


def mask_pii(table: DataFrame, text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """Replace each span that scores at least ``least_score`` by its kind, like ``<EMAIL>``.

    Overlapping spans become one mask, named by the first.  Columns and rows
    stay; a null text stays null and texts without spans are unchanged.
    """
    pii = free_name(table.columns, "pii")
    found = find_pii(table, text, pii)

    def masks(kind: str) -> Column:
        sure = F.filter(F.col(pii)[kind], lambda s: s["score"] >= least_score)
        return F.transform(sure, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"<{kind.upper()}>").alias("mask")))

    spans = F.array_sort(F.concat(*[masks(k.name) for k in KINDS]))
    body = F.col(text)
    # Cutting from the whole text would count its characters from the start for each span.
    blocks = F.regexp_extract_all(body, F.lit(rf"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))

    def step(at: Column, s: Column) -> tuple[Column, Column, Column]:
        return F.greatest(at, s["end"]), s["start"] >= at, F.struct(at, s["start"], s["mask"])

    def masked(parts: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK_CHARS).cast("int")
            near = F.slice(parts, first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * BLOCK_CHARS + 1, end - start)

        def joined(found: Column) -> Column:
            kept = F.transform(found["out"], lambda s: F.concat(cut(s["after"], s["start"]), s["mask"]))
            return F.concat(F.array_join(kept, ""), cut(found["state"], F.length(body)))

        return bind(_scan(spans, F.lit(0), step, "struct<after:int,start:int,mask:string>"), joined)

    return found.withColumn(text, F.when(F.size(spans) > 0, bind(blocks, masked)).otherwise(body)).drop(pii)


def pii_report(documents: DataFrame) -> DataFrame:
    """Per document: how many spans of each base kind, where all spans are, and their ``scores`` in the same order.

    Account numbers are left out where the words before them speak against one.
    """
    found = find_pii(documents.select("doc_id", "text"))

    def reported(kind: str) -> Column:
        return F.col("pii")[kind] if kind in BASE_KINDS else F.filter(F.col("pii")[kind], lambda s: s["score"] >= LEAST_SCORE)

    def places(kind: str) -> Column:
        return F.transform(reported(kind), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def listed(kinds: Sequence[str]) -> Column:
        return F.array_join(F.concat(*map(places, kinds)), ",")

    every = [k.name for k in KINDS]
    return found.select(
        "doc_id", *[F.size(F.col("pii")[n]).cast("bigint").alias(f"n_{n}") for n in BASE_KINDS],
        F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"), listed(every).alias("spans"),
        F.concat(*[F.transform(reported(n), lambda s: s["score"]) for n in every]).alias("scores"),
    )
