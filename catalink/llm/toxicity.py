"""Toxicity by maximum-scoring segments of word scores.

Words are scored by their log-odds in toxic against other labelled texts. Rare and inflected forms
borrow from their beginnings: a prefix is a unit like a word. Each unit's odds are smoothed with a
Dirichlet prior, so that few texts never give a high score. Every other word lowers the score a little,
so a passage is a segment with a positive sum. A linear scan finds all maximal segments of a text. Extreme-value theory tells how many segments of that score a clean text of the
same length would hold by chance, and that number turns into the probability that the text is toxic.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catalink.llm.words import mix

#: Lengths of the prefixes that are units of their own, and the mark of a whole word.
PREFIXES = (4, 5, 6, 7, 8)
WHOLE = "$"
_WORD = re.compile(r"[^\W_]+")
_LONGEST = 40
#: Words whose scores a task remembers before it starts anew.
CACHED_WORDS = 400_000
#: Texts that the Dirichlet prior counts for, shared between the labels as the labelled texts are.
PRIOR = 2.0


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def units_of(word: str) -> list[str]:
    """The word itself and its prefixes, the most specific first. A hash stands for the rest of long words."""
    own = word if len(word) <= _LONGEST else word[:_LONGEST] + md5(word.encode()).hexdigest()
    return [own + WHOLE, *(word[:n] for n in reversed(PREFIXES) if n <= len(word))]


class Model(NamedTuple):
    """Unit scores, and the constants of the score distribution in clean texts."""

    scores: dict[str, float]
    drift: float
    rate: float
    constant: float
    prior: float


def segments(scores: Iterable[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score) of a sequence in which the positions given
    have these scores and all others ``-drift``.

    Candidates are kept with the running sum before and after them, and the place of the last earlier
    one with a lower sum before it. A new one is merged leftwards along these places while that gives a
    higher sum, which takes linear time in all.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, score in scores:
        total -= drift * (at - last - 1)
        last = at
        first, before, total = at, total, total + score
        if score <= 0:
            continue
        k = len(kept) - 1
        while True:
            while k >= 0 and kept[k][2] >= before:
                k = kept[k][4]
            if k < 0 or kept[k][3] >= total:
                kept.append((first, at, before, total, k))
                break
            first, _, before, _, lower = kept[k]
            del kept[k:]
            k = lower
    return [(a, b, after - before) for a, b, before, after, _ in kept]


def _sampled(labels: DataFrame, docs: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """Rows (id, label, text) of at most ``most`` labelled texts, chosen by a hash of the id."""
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "label", "text")


def _signature(words: list[str]) -> int:
    """The smallest hash of all runs of three words; near copies mostly share it."""
    h = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    if len(h) > 2:
        h = h[:-2] * np.uint64(3) + h[1:-1] * np.uint64(5) + h[2:] * np.uint64(7)
    return int(mix(h).min().view(np.int64)) if len(h) else 0


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_texts: int = 40_000, significance: float = 2.0, drift: float = 0.1) -> Model:
    """Learn unit scores from at most ``max_texts`` labelled texts.

    Groups of near copies count once, so that a text copied a thousand times does not make all its
    words suspicious. Units count once a text. Those whose odds, less ``significance`` standard errors,
    still make a text more likely toxic than not are looked at closer. Repeated rows count once; labels that
    are NULL or belong to no document are left out, and NULL texts count as empty.
    """
    sample = _sampled(labels, docs, id_col, text_col, label_col, max_texts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = [words_of(t.as_py()) for t in b.column(2)]
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array([_signature(w) for w in words], pa.int64()), pa.array([len(w) for w in words], pa.int64()), pa.array([sorted(set(w)) for w in words], pa.list_(pa.string()))], ["label", "signature", "n_words", "words"])

    texts = sample.mapInArrow(sign, "label int, signature bigint, n_words bigint, words array<string>")
    texts = texts.groupBy("label", "signature").agg(F.min(F.struct("n_words", "words")).alias("one")).select("label", "signature", "one.*").checkpoint()
    by_label = {r.label: r for r in texts.groupBy("label").agg(F.count(F.lit(1)).alias("texts"), F.sum("n_words").alias("words")).collect()}
    toxic, clean = (by_label[k].texts if k in by_label else 0 for k in (1, 0))
    if not toxic or not clean:
        return Model({}, drift, 1.0, 1.0, toxic / max(1, toxic + clean))
    own = lambda w: F.when(F.length(w) <= _LONGEST, w).otherwise(F.concat(F.substring(w, 1, _LONGEST), F.md5(w.cast("binary"))))
    of_word = lambda w: F.array(F.concat(own(w), F.lit(WHOLE)), *[F.when(F.length(w) >= n, F.substring(w, 1, n)) for n in PREFIXES])
    of_text = F.array_compact(F.array_distinct(F.flatten(F.transform("words", of_word))))
    units = texts.select("label", "signature", "n_words", F.explode(of_text).alias("unit"))
    counts = units.groupBy("unit").agg(F.count_if(F.col("label") == 1).alias("t"), F.count_if(F.col("label") == 0).alias("c")).where("t > 1")
    error = F.sqrt(1 / (F.col("t") + PRIOR) + 1 / (F.col("c") + PRIOR))
    kept = counts.where(_odds(F.col("t"), F.col("c"), toxic, clean, F.log) - significance * error >= math.log(clean / toxic) - 1e-9)
    holders = units.where("label = 1").join(kept, "unit").groupBy("unit", "c").agg(F.collect_list(F.struct("signature", "n_words")).alias("texts")).collect()
    chosen = _telling_units({r.unit: ({t.signature: t.n_words for t in r.texts}, r.c) for r in holders}, toxic, clean, significance)
    return _calibrated(chosen, drift, by_label[0].words or 1, toxic / (toxic + clean))


def _odds(t, c, toxic: int, clean: int, log):
    """Log-odds of a unit in t of the toxic and c of the clean texts, under the Dirichlet prior."""
    share = toxic / (toxic + clean)
    return log((t + PRIOR * share) / (toxic + PRIOR)) - log((c + PRIOR * (1 - share)) / (clean + PRIOR))


def _telling_units(holders: dict[str, tuple[dict[int, int], int]], toxic: int, clean: int, significance: float) -> dict[str, tuple[float, int]]:
    """Units that tell toxic texts which no better unit tells already, with their odds.

    The lower bound of a unit's odds must make a text that holds it more likely toxic than not.
    Words that merely stand beside toxic ones, as in copies of one text, are explained away: texts
    told already count once per length, in steps of a tenth, since copies are of about one length.
    """
    def bound(t: int, c: int) -> float:
        return _odds(t, c, toxic, clean, math.log) - significance * math.sqrt(1 / (t + PRIOR) + 1 / (c + PRIOR))

    even = math.log(clean / toxic)
    waiting = [(-bound(len(texts), c), -len(unit), unit) for unit, (texts, c) in holders.items()]
    heapq.heapify(waiting)
    told, chosen = set(), {}
    while waiting:
        before, size, unit = heapq.heappop(waiting)
        texts, c = holders[unit]
        lengths = {round(8 * math.log2(n + 1)) for text, n in texts.items() if text in told}
        now = -bound(len(texts.keys() - told) + len(lengths), c)
        if -now < even:
            continue
        if now > before:
            heapq.heappush(waiting, (now, size, unit))
            continue
        chosen[unit] = (_odds(len(texts), c, toxic, clean, math.log), c)
        told |= texts.keys()
    return chosen


def _calibrated(units: dict[str, tuple[float, int]], drift: float, clean_words: int, prior: float) -> Model:
    """Fix the rate and constant of ``constant * words * exp(-rate * score)``, the number of segments
    of at least that score expected in clean text, from how often the units occur there."""
    if not units:
        return Model({}, drift, 1.0, 1.0, prior)
    score, seen = (np.array(x, float) for x in zip(*units.values(), strict=True))
    share = (seen + 0.5 / len(units)) / clean_words
    low, high = 1e-6, 50.0
    for _ in range(80):
        rate = (low + high) / 2
        with np.errstate(over="ignore"):
            mean = (share * np.exp(rate * score)).sum() + (1 - min(1.0, share.sum())) * math.exp(-rate * drift)
        low, high = (rate, high) if mean < 1 else (low, rate)
    least = score.min()
    return Model({u: s for u, (s, _) in units.items()}, drift, rate, share.sum() * math.exp(min(700.0, rate * least)), prior)


def passages(text: str, model: Model, cache: dict[str, float]) -> tuple[float, list[tuple[int, int, float]], int]:
    """The probability that a text is toxic, its significant segments and its number of words."""
    words, hits = words_of(text), []
    for k, w in enumerate(words):
        s = cache.get(w)
        if s is None:
            s = cache[w] = next((model.scores[u] for u in units_of(w) if u in model.scores), 0.0)
        if s:
            hits.append((k, s))
    found, chance = [], 0.0
    size = math.log(model.constant * max(1, len(words)))
    for a, b, s in segments(hits, model.drift):
        expected = size - model.rate * s
        if expected < 0:
            found.append((a, b, s))
            chance += expected
    by_chance = -math.expm1(-math.exp(max(-700.0, chance)))
    return model.prior / (model.prior + (1 - model.prior) * by_chance) if model.prior else 0.0, found, len(words)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (probability of toxicity), ``predicted`` (1 from 0.5 on) and
    ``passages``, the significant segments as (first word, last word, score).

    NULL, empty and very short texts are scored like any other; without a scored word the result lies
    below the share of toxic texts. Repeated rows score alike; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float] = {}
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
        for b in batches:
            if len(cache) > CACHED_WORDS:
                cache = {}
            rows = [passages(t.as_py() or "", sent.value, cache) for t in b.column(1)]
            found = [[{"first": a, "last": z, "score": s} for a, z, s in r[1]] for r in rows]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([r[0] for r in rows], pa.float64()), pa.array([int(r[0] >= 0.5) for r in rows], pa.int32()), pa.array(found, kind)],
                ["id", "score", "predicted", "passages"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, score double, predicted int, passages array<struct<first:bigint,last:bigint,score:double>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below one half, with all their columns.

    NULL and empty texts hold no toxic word and stay; repeated rows stay or go alike.
    """
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float] = {}
        for b in batches:
            yield b.filter(pa.array([passages(t.as_py() or "", sent.value, cache)[0] < 0.5 for t in b.column(at)], pa.bool_()))
            if len(cache) > CACHED_WORDS:
                cache = {}

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for the rows of one of ``folds`` parts, chosen by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
