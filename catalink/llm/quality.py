"""Quality rules for documents with thresholds that adapt to language and source.

Six ratios describe a text. Quantile sketches of each are built per language and source; a text is
set aside if a ratio lies far outside the middle half of its own group. Sketches are merged into one
per language, towards which the limits of small groups are drawn. Everything runs as built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.session import ensure_checkpoint_dir

#: ASCII white space as a regular expression class inside an SQL string.
_SPACES = r"[ \\t-\\r]"

#: Ratio, its expression over the counts, the least spread that its limits assume, and whether low
#: values are set aside too.
RATIOS = [
    ("word_length", "word_chars / n_words", 0.5, True),
    ("symbol_ratio", "n_symbols / n_words", 0.02, False),
    ("mark_ratio", "n_marks / n_words", 0.02, False),
    ("upper_ratio", "n_upper / word_chars", 0.02, False),
    ("duplicate_line_ratio", "n_dup_lines / n_lines", 0.25, False),
    ("repeated_word_ratio", "n_repeat_words / n_words", 0.15, False),
]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_upper", "n_lines"]


def text_counts(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the counts of every whole text; a NULL text counts as empty.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or more, the
    first occurrence included. Windows are compared by 64-bit hashes. Their places are sorted by
    hash, so the work stays near linear for long and repetitive texts.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("_t"))
    rows = rows.selectExpr(
        *[f"`{c}`" for c in keep],
        f"filter(split(_t, '{_SPACES}+'), x -> x != '') AS _w",
        f"filter(split(_t, '\\n'), x -> x rlike '[^ \\\\t-\\\\r]') AS _l",
        "_t",
    )
    rows = rows.selectExpr(
        *[f"`{c}`" for c in keep],
        "_w", "CAST(size(_w) AS BIGINT) AS n_words", "CAST(length(array_join(_w, '')) AS BIGINT) AS word_chars",
        "CAST(regexp_count(_t, '[#*$%&|<>]') AS BIGINT) AS n_symbols",
        "CAST(size(_l) - size(array_distinct(_l)) AS BIGINT) AS n_dup_lines", "CAST(size(_l) AS BIGINT) AS n_lines",
        "CAST(regexp_count(_t, '[!?]') AS BIGINT) AS n_marks", "CAST(length(_t) - length(regexp_replace(_t, '\\\\p{Lu}+', '')) AS BIGINT) AS n_upper",
    )
    rest = [c for c in rows.columns if c != "_w"]
    rows = rows.selectExpr(*[f"`{c}`" for c in rest], "CASE WHEN n_words < 4 THEN array() ELSE transform(sequence(0, int(n_words) - 3), i -> xxhash64(_w[i], _w[i + 1], _w[i + 2])) END AS _h")
    rows = rows.selectExpr(
        *[f"`{c}`" for c in rest],
        "CASE WHEN size(_h) > size(array_distinct(_h)) THEN array_sort(transform(_h, (h, i) -> struct(h, i))) ELSE array() END AS _s",
    )
    rows = rows.selectExpr(
        *[f"`{c}`" for c in rest],
        "array_sort(transform(filter(_s, (x, k) -> (k > 0 AND _s[greatest(k - 1, 0)].h = x.h) OR (k < size(_s) - 1 AND _s[least(k + 1, size(_s) - 1)].h = x.h)), x -> x.i)) AS _r",
    )
    return rows.selectExpr(*[f"`{c}`" for c in rest], "CAST(aggregate(_r, struct(-3 AS at, 0 AS n), (a, x) -> struct(x AS at, a.n + least(3, x - a.at) AS n), a -> a.n) AS BIGINT) AS n_repeat_words")


def _limits(sketch: str, least: float) -> str:
    at = lambda q: f"kll_sketch_get_quantile_double({sketch}, {q}D)"
    return f"struct({at(0.25)} - {{reach}} * greatest({at(0.75)} - {at(0.25)}, {least}D) AS low, {at(0.75)} + {{reach}} * greatest({at(0.75)} - {at(0.25)}, {least}D) AS high)"


def adaptive_limits(ratios: DataFrame, groups: list[str], broad: list[str], reach: float, borrowed: int) -> DataFrame:
    """Low and high limits of every ratio per group, drawn towards those of the broader group.

    Limits lie ``reach`` times the distance between the quartiles outside them. A group of n rows
    has the weight n, the broader group it belongs to the weight ``borrowed``.
    """
    fine = ratios.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), *[F.expr(f"kll_sketch_agg_double({name})").alias(name) for name, *_ in RATIOS]).checkpoint()
    coarse = fine.groupBy(*broad).agg(*[F.expr(f"kll_merge_agg_double({name})").alias(f"{name}_all") for name, *_ in RATIOS])
    both = fine.join(coarse, broad)
    for name, _, least, _ in RATIOS:
        both = both.withColumn("_own", F.expr(_limits(name, least).format(reach=reach))).withColumn("_all", F.expr(_limits(f"{name}_all", least).format(reach=reach)))
        for side in ("low", "high"):
            both = both.withColumn(f"{name}_{side}", (F.col("n") * F.col(f"_own.{side}") + borrowed * F.col(f"_all.{side}")) / (F.col("n") + borrowed))
    return both.select(*groups, *[f"{name}_{side}" for name, *_ in RATIOS for side in ("low", "high")])


def filter_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", reach: float = 3.0, borrowed: int = 100) -> DataFrame:
    """Judge every document: its counts, ``base_failed``, ``kept`` and the ratios that failed.

    ``base_failed`` holds for texts under 50 words and texts of which over half the words repeat.
    The others are kept unless a ratio lies outside the limits of their language and source. NULL
    and empty texts have no words and fail; NULL languages and sources are groups of their own.
    Repeated rows are judged alike. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("_lang"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"), F.col(text_col).alias("_text"))
    rows = text_counts(named, ["_id", "_lang", "_source"], "_text").withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    rows = rows.select("*", *[F.expr(f"CASE WHEN n_words > 0 THEN CAST({how} AS DOUBLE) ELSE 0D END").alias(name) for name, how, *_ in RATIOS]).checkpoint()
    limits = adaptive_limits(rows.where("NOT base_failed"), ["_lang", "_source"], ["_lang"], reach, borrowed).checkpoint()
    judged = rows.join(limits, ["_lang", "_source"], "left")
    odd = [F.when((F.col(name) > F.col(f"{name}_high")) | (F.lit(both) & (F.col(name) < F.col(f"{name}_low"))), F.lit(name)) for name, _, _, both in RATIOS]
    judged = judged.withColumn("failed_ratios", F.array_compact(F.array(*odd)))
    kept = ~F.col("base_failed") & (F.size("failed_ratios") == 0)
    return judged.select(F.col("_id").alias(id_col), *COUNTS[:5], "base_failed", kept.alias("kept"), "failed_ratios", *[name for name, *_ in RATIOS])
