"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything runs as built-in DataFrame functions. Patterns are written so that no text makes them
slow: their groups never give back what they matched, and a run of characters is tried once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace(x, '[^0-9]', '')"
_MOD_97 = (
    "aggregate(sequence(1, length({0})), 0, (a, i) -> IF(substr({0}, i, 1) < 'A', "
    "(a * 10 + ascii(substr({0}, i, 1)) - 48) % 97, (a * 100 + ascii(substr({0}, i, 1)) - 55) % 97)) = 1"
)
_ACCOUNT = "replace(x, ' ', '')"


class Kind(NamedTuple):
    """How spans of one kind are proposed, confirmed and scored.

    ``hint`` is a text that every match contains; ``check`` is an SQL condition on the match ``x``.
    A span scores ``score``, and 0.3 more if one of the ``words`` stands within 40 characters before
    it; it counts from 0.5 on.
    """

    name: str
    pattern: str
    hint: str
    check: str
    score: float
    words: str


BASE_KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true", 0.7, "mail|write|contact|contacto|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", f"x rlike r'^{_OCTET}(?:\\.{_OCTET}){{3}}$'", 0.6, "ip|host|server|address|adresse|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", f"length({_DIGITS}) BETWEEN 13 AND 19 AND luhn_check({_DIGITS})", 0.7, "card|visa|mastercard|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", f"length({_DIGITS}) BETWEEN 9 AND 15", 0.7, "phone|tel|call|fax|mobile|telefon|appel|llamar"),
]
MORE_KINDS = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}(?![A-Za-z0-9]))?+(?![A-Za-z0-9])", "",
         _MOD_97.format(f"concat(substr({_ACCOUNT}, 5), left({_ACCOUNT}, 4))"), 0.7, "iban|account|konto|compte|cuenta"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-]|\.[0-9])", "", "true", 0.3, "phone|tel|call|fax|mobile|telefon|appel|llamar"),
]
KINDS = BASE_KINDS + MORE_KINDS
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def _spans(k: Kind) -> str:
    """SQL for the confirmed spans of one kind, from its matches _m and the texts between them _g."""
    score = f"{k.score}D + IF(lower(right(_g_{k.name}[i], 40)) rlike r'(?<![\\p{{L}}])(?:{k.words})(?![\\p{{L}}])', 0.3D, 0D)"
    start = f"a.at + length(_g_{k.name}[i])"
    good = f"exists(array(_m_{k.name}[i]), x -> {k.check}) AND {score} >= 0.5D"
    span = f"array(struct('{k.name}' AS kind, {start} AS start, {start} + length(_m_{k.name}[i]) AS end, {score} AS score))"
    step = f"struct({start} + length(_m_{k.name}[i]) AS at, IF({good}, concat(a.out, {span}), a.out) AS out)"
    return (
        f"CASE WHEN size(_g_{k.name}) > 1 THEN aggregate(sequence(0, size(_m_{k.name}) - 1), struct(0L AS at, CAST(array() AS {_SPAN}) AS out), (a, i) -> {step}, a -> a.out) "
        f"ELSE CAST(array() AS {_SPAN}) END AS _s_{k.name}"
    )


def _matches(k: Kind, text: str) -> str:
    """SQL for the proposed matches; an empty list unless one of them can be confirmed."""
    found = f"regexp_extract_all({text}, r'{k.pattern}', 0)"
    hint = f"contains({text}, '{k.hint}')" if k.hint else f"{text} rlike '[0-9]'"
    return f"CASE WHEN {hint} THEN {found} ELSE array() END AS _m_{k.name}"


def _between(k: Kind, text: str) -> str:
    return f"CASE WHEN exists(_m_{k.name}, x -> {k.check}) THEN split({text}, r'{k.pattern}', -1) ELSE array() END AS _g_{k.name}"


def _settled(column: str, name: str) -> str:
    """SQL that returns a computed column as a generator does. Filters on it then stay above, where
    the optimizer would otherwise repeat the whole computation inside them."""
    return f"explode(array({column})) AS {name}"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``found``, an array of (kind, start, end, score).

    Positions count code points, the end is exclusive. Spans are ordered by kind, as listed in
    ``KINDS``, then by start. Spans of the kinds beyond the base ones are left out where they
    overlap a base span. NULL and empty texts have none. Repeated rows are searched alike; other
    columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_t"))
    rows = rows.selectExpr("_id", "_t", *[_matches(k, "_t") for k in KINDS])
    rows = rows.selectExpr("_id", *[f"_m_{k.name}" for k in KINDS], *[_between(k, "_t") for k in KINDS])
    rows = rows.selectExpr("_id", *[_spans(k) for k in KINDS])
    rows = rows.selectExpr("_id", f"concat({', '.join(f'_s_{k.name}' for k in BASE_KINDS)}) AS _base", f"concat({', '.join(f'_s_{k.name}' for k in MORE_KINDS)}) AS _more")
    found = "concat(_base, filter(_more, m -> NOT exists(_base, b -> b.start < m.end AND m.start < b.end))) AS found"
    return rows.selectExpr("_id", found).withColumnRenamed("_id", id_col)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every confirmed span replaced by its kind, such as ``[email]``.

    Kinds are masked one after the other, so that data next to each other are both found. A NULL
    text stays NULL.
    """
    # names of their own keep the other columns apart from those computed here
    names = [f"_c{n}" for n in range(len(docs.columns))]
    rest = [n for n, c in zip(names, docs.columns, strict=True) if c != text_col]
    rows = docs.toDF(*["_t" if c == text_col else n for n, c in zip(names, docs.columns, strict=True)])
    for k in KINDS:
        rows = rows.selectExpr(*rest, "_t", _matches(k, "_t")).selectExpr(*rest, "_t", f"_m_{k.name}", _between(k, "_t"))
        rows = rows.selectExpr(*rest, "_t", f"_m_{k.name}", f"_g_{k.name}", _spans(k))
        part = f"concat(_g_{k.name}[i], CASE WHEN i >= size(_m_{k.name}) THEN '' WHEN exists(array(_m_{k.name}[i]), x -> {k.check}) THEN '[{k.name}]' ELSE _m_{k.name}[i] END)"
        joined = f"CASE WHEN size(_s_{k.name}) > 0 THEN array_join(transform(sequence(0, size(_g_{k.name}) - 1), i -> {part}), '') ELSE _t END AS _t"
        rows = rows.selectExpr(*rest, joined)
    rows = rows.selectExpr(*rest, _settled("_t", "_masked"))
    return rows.select(*["_masked" if c == text_col else n for n, c in zip(names, docs.columns, strict=True)]).toDF(*docs.columns)


def personal_data_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of spans per base kind, a hash of the base spans, and all spans as text."""
    listed = lambda x: f"array_join(transform({x}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = f"filter(found, s -> s.kind IN ({', '.join(repr(k.name) for k in BASE_KINDS)}))"
    counts = [f"CAST(size(filter(found, s -> s.kind = '{k.name}')) AS BIGINT) AS n_{k.name}" for k in BASE_KINDS]
    return find_personal_data(docs, id_col, text_col).selectExpr(f"`{id_col}`", *counts, f"sha2({listed(base)}, 256) AS base_sha256", f"{listed('found')} AS spans")
