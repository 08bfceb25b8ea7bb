"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Built-in column expressions only.  Positions are code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.long_texts import between, let, running, text_blocks

# Characters before and after a span in which a context word counts.
NEARBY = 40

SPAN = "struct<kind:string,start:bigint,end:bigint,score:double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of ``match`` pass the Luhn check; other characters are ignored."""
    digits = F.split(F.reverse(_digits(match)), "")
    value = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(value, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Whether an account number (IBAN) passes its mod-97 check; spaces are ignored."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))
    value = F.transform(
        F.split(turned, ""),
        lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).otherwise(c.cast("int")),
    )
    rest = F.aggregate(
        value, F.lit(0), lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + F.coalesce(v, F.lit(0))) % 97
    )
    return rest == 1


def _octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(999)) <= 255)


# Countries by the length of their account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ DZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers end where their country's length is reached, whatever follows after a space."""
    each = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(each)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` is a Java regular expression; its repeats are possessive and it
    starts only where a run of its characters starts, so long runs stay
    linear.  ``score`` is what a confirmed match has without context.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    context: str
    score: float


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        "e?mail|contact|write",
        0.8,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _octets,
        "address|host|server|login|ip",
        0.6,
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: F.length(_digits(match)).between(16, 19) & passes_luhn(match),
        "card|credit|visa|payment",
        0.8,
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_digits(match)).between(8, 15),
        "phone|call|mobile|tel",
        0.6,
    ),
    Kind(
        "iban",
        _iban_pattern(),
        passes_mod_97,
        "account|iban|bank|transfer",
        0.8,
    ),
)


def _spans(kind: Kind, matches: Column, gaps: Column) -> Column:
    """Confirmed matches with their positions.

    ``gaps`` are the texts between matches, so gap i comes before match i and
    running lengths give positions.
    """
    items = F.transform(
        matches,
        lambda match, i: F.struct(
            match.alias("match"), F.get(gaps, i).alias("gap"), F.get(gaps, i + 1).alias("next")
        ),
    )

    def span(item: Column, end: Column) -> Column:
        around = F.concat_ws(" ", F.right(item["gap"], F.lit(NEARBY)), F.left(item["next"], F.lit(NEARBY)))
        score = F.lit(kind.score) + F.when(F.lower(around).rlike(rf"\b(?:{kind.context})"), 0.2).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            (end - F.length(item["match"])).alias("start"),
            end.alias("end"),
            score.alias("score"),
        )

    def placed(items: Column) -> Column:
        widths = F.transform(items, lambda item: (F.length(item["gap"]) + F.length(item["match"])).cast("bigint"))
        return let(
            running(widths, lambda a, b: a + b),
            lambda ends: F.transform(
                items, lambda item, i: F.when(kind.confirm(item["match"]), span(item, F.get(ends, i)))
            ),
        )

    return F.filter(let(items, placed), lambda found: found.isNotNull())


def find(df: DataFrame, text: str = "text", spans: str = "spans", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``df`` with an array of personal-data spans, by kind and then start.

    Matches of one kind are leftmost and do not overlap; a match that fails its
    check is dropped without another try.  Spans of different kinds may
    overlap.  A null or empty text has none.  A column named like ``spans`` is
    replaced.
    """
    kept = [F.col(f"`{name}`") for name in df.columns if name != spans]
    body = F.coalesce(F.col(text), F.lit(""))
    found = df.select(
        *kept,
        body.alias("__text"),
        *(F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0)).alias(f"__{k.name}") for k in kinds),
    )
    # Few texts hold a kind at all; only those are cut at its matches.
    parts = found.select(
        "*",
        *(
            F.when(F.size(f"__{k.name}") > 0, F.split("__text", k.pattern, -1)).alias(f"__{k.name}_gaps")
            for k in kinds
        ),
    )
    none = F.array().cast(f"array<{SPAN}>")
    each = [
        F.when(F.size(f"__{k.name}") > 0, _spans(k, F.col(f"__{k.name}"), F.col(f"__{k.name}_gaps"))).otherwise(none)
        for k in kinds
    ]
    return parts.select(*kept, F.concat(*each).alias(spans))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans leave nothing behind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replaced(blocks: Column, ordered: Column, ends: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            # How far the spans before this one reach.
            done = F.coalesce(F.get(ends, i - 1), F.lit(0).cast("bigint"))
            tag = F.when(span["end"] > done, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")
            return F.concat(between(blocks, done, span["start"]), tag)

        rest = between(blocks, F.get(ends, F.size(ends) - 1), F.length(text).cast("bigint"))
        return F.concat(F.array_join(F.transform(ordered, piece), ""), rest)

    masked = let(
        ordered,
        lambda own: let(
            running(F.transform(own, lambda s: s["end"]), F.greatest),
            lambda ends: let(text_blocks(text), lambda blocks: replaced(blocks, own, ends)),
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
