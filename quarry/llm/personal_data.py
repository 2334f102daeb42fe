"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby raise their score.

Everything is Spark SQL functions. Patterns are written so that matching takes time
in proportion to the text: repeats never give back what they took, and a match
starts only where a run of its characters starts or the last match ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a span in which context words count.
CONTEXT_CHARACTERS = 40
_BLOCK = 500  # numbers summed at a time; keeps running sums of long arrays cheap


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of at most 20 digits passes the Luhn check."""
    padded = F.lpad(number, 20, "0")
    digits = [F.substring(padded, i + 1, 1).cast("int") for i in range(20)]
    doubled = [F.when(d > 4, d * 2 - 9).otherwise(d * 2) if i % 2 == 0 else d for i, d in enumerate(digits)]
    return sum(doubled[1:], doubled[0]) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international account number passes its mod-97 check; letters count from A = 10."""
    compact = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    step = lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: a string every match holds, its pattern, a check, and words that often stand before it."""
    name: str
    holds: str
    pattern: str
    check: callable
    context: str
    certainty: float
    needs_context: bool = False


_LOCAL = "[A-Za-z0-9._%+-]"
_IP_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = [
    Kind("email", "@", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "e-?mail|contact|write|schreib|courriel|correo", 0.8),
    Kind("ip", ".", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_IP_PART}(\.{_IP_PART}){{3}}$"), "ip|address|host|server|adresse", 0.6),
    # Digits with single spaces or hyphens between them; the whole run has 13 to 19.
    Kind("card", "", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
         lambda m: luhn(_digits(m)), "card|credit|visa|karte|carte|tarjeta", 0.7),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), "phone|tel|call|mobile|fax|anruf", 0.7),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod97, "iban|account|konto|compte|cuenta", 0.9),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), "ssn|social security", 0.4, True),
]


def _running_sum(numbers: Column) -> Column:
    """Running sums of an array of ints; by blocks, as every step copies the sums that its block has so far."""
    def sums(array: Column, base: Column) -> Column:
        return F.aggregate(array, F.array(base), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(numbers, b * _BLOCK + 1, _BLOCK))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda s, x: s + x))
    joined = F.zip_with(blocks, F.slice(sums(totals, F.lit(0)), F.lit(1), F.size(blocks)), lambda block, base: F.slice(
        sums(block, base), F.lit(2), F.size(block)))
    return F.flatten(joined)


def _accepted(kind: Kind, match: Column, before: Column) -> Column:
    near = before.rlike(f"(?i)({kind.context})")
    return kind.check(match) & near if kind.needs_context else kind.check(match)


def _matches(docs: DataFrame, kind: Kind, text: str) -> DataFrame:
    """``docs`` with the pattern's matches and the stretches of text around them."""
    held = F.contains(text, F.lit(kind.holds))
    none = F.array().cast("array<string>")
    return docs.withColumns({
        f"{kind.name}_found": F.when(held, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none),
        f"{kind.name}_gaps": F.when(held, F.split(text, kind.pattern, -1)).otherwise(F.array(text))})


def find_personal_data(docs: DataFrame, kinds: list[Kind] = KINDS) -> DataFrame:
    """Spans of personal data in every document.

    Returns ``doc_id`` and ``spans``: kind, start and end in code points (end
    exclusive) and a score from 0 to 1, ordered by kind as listed and then by start. A
    checksum or format check drops spans; a context word shortly before raises the
    score, and kinds that are weak without one need it. Only ``doc_id`` and ``text`` are
    read; one row per input row; a null text is empty.
    """
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind in kinds:
        out = _matches(out, kind, "text")
    out = out.drop("text")
    parts = []
    for kind in kinds:
        found, gaps = F.col(f"{kind.name}_found"), F.col(f"{kind.name}_gaps")
        sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.length(g) + F.length(m))
        out = out.withColumn("sizes", sizes).withColumn(
            f"{kind.name}_ends", F.when(F.size(found) > 0, _running_sum(F.col("sizes")))).drop("sizes")
        proposed = F.transform(F.arrays_zip(found.alias("m"), F.slice(gaps, 1, F.size(found)).alias("g"),
                                            F.col(f"{kind.name}_ends").alias("e")), lambda x: _span(kind, x))
        parts.append(F.when(F.size(found) > 0, F.filter(proposed, lambda s: s["score"] > 0)).otherwise(
            F.array().cast(_SPANS)))
    return out.select("doc_id", F.concat(*parts).alias("spans"))


_SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def _span(kind: Kind, x: Column) -> Column:
    match, before = x["m"], F.substring(x["g"], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)
    near = before.rlike(f"(?i)({kind.context})")
    score = F.when(near, min(1.0, kind.certainty + 0.2)).otherwise(0.0 if kind.needs_context else kind.certainty)
    return F.struct(F.lit(kind.name).alias("kind"), (x["e"] - F.length(match)).alias("start"), x["e"].alias("end"),
                    F.when(kind.check(match), score).otherwise(0.0).alias("score"))


def redact(docs: DataFrame, kinds: list[Kind] = KINDS) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Kinds are replaced one after another, so overlapping spans are covered by
    the first. All other columns stay as they are; null texts stay null.
    """
    columns = docs.columns
    # Names of the steps must not meet those of the table.
    plain = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    text = f"c{columns.index('text')}"
    for kind in kinds:
        found, gaps = F.col(f"{kind.name}_found"), F.col(f"{kind.name}_gaps")
        masked = F.zip_with(gaps, found, lambda g, m: F.when(m.isNull(), g).when(
            _accepted(kind, m, F.substring(g, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)),
            F.concat(g, F.lit(f"[{kind.name.upper()}]"))).otherwise(F.concat(g, m)))
        plain = _matches(plain, kind, text).withColumn(
            text, F.when(F.size(found) > 0, F.array_join(masked, "")).otherwise(F.col(text))).drop(
            f"{kind.name}_found", f"{kind.name}_gaps")
    return plain.toDF(*columns)
