"""Toxic passages as maximum-scoring segments of token log-odds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import stored

#: Tokens are separated by ASCII characters other than letters and digits.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Letters of a stem. Words too rare to have odds of their own are scored by their stem.
STEM = 4
#: Each token that adds nothing costs this much, so passages end where toxic tokens thin out.
DRIFT = 0.5
#: Weights below this are left out: such tokens are no evidence.
LEAST = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Token weights, the rate of chance passages in clean text, and the map from surprise to score."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float = 1.0  # chance passages of score s or more: rate * exp(-decay * (s - the least)) a token
    rate: float = 1e-6
    bias: float = -5.0
    slope: float = 1.0


def segments(places: list[int], weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first token, last token, score) of a text, in linear time.

    ``places`` are the tokens with a weight; every token costs ``DRIFT``. A segment that can
    be joined to an earlier one at a gain is joined, so no reported segment touches another
    that would improve it.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before the first, sum with the last
    total, at = 0.0, -1
    for place, weight in zip(places, weights):
        total -= DRIFT * (place - at - 1)
        first, before = place, total
        total += weight - DRIFT
        at = place
        if total <= before:
            continue
        while found:
            # Segments that start above this one's start can't reach it; they stay behind for good.
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, before, total))
    return [(a, b, high - low) for a, b, low, high in found]


def passages(text: str | None, model: ToxicityModel) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of tokens of a text, and its maximal segments by token number."""
    tokens = re.split(BREAK, (text or "").lower())
    words, stems = model.words, model.stems
    hits = [(i, words[t] if t in words else stems[t[:STEM]])
            for i, t in enumerate(tokens) if t in words or t[:STEM] in stems]
    hits = [h for h in hits if h[1] > 0]
    return len(tokens), segments([i for i, _ in hits], [w for _, w in hits])


def surprise(tokens: int, scores: list[float], model: ToxicityModel) -> float:
    """How unlikely a clean text of this length holds such passages, as -ln of the chance.

    In clean text the number of segments of at least a given score is Poisson, with a mean that
    grows with length and falls exponentially with the score. The best r segments are held
    against that law for every r, so one strong passage counts, and so do many weak ones.
    """
    best = 0.0
    for r, s in enumerate(sorted(scores, reverse=True), 1):
        log_mean = log(max(tokens, 1) * model.rate) - model.decay * (s - LEAST + DRIFT)
        if log_mean < log(r):
            mean = exp(log_mean)
            best = max(best, mean - r * log_mean + lgamma(r + 1) + log1p(-mean / (r + 1)))
    return best


def _evidence(toxic: int) -> Column:
    """How often a token was seen in texts of a class, copied passages left out.

    The different left neighbours are estimated from 256 hashed flags in four longs; tokens
    that fill nearly all flags are so common that copies don't matter, and count in full.
    """
    seen = sum((F.bit_count(f"f{toxic}{i}") for i in range(4)), F.lit(0))
    return F.when(seen < 240, -256 * F.log(1 - seen / 256)).otherwise(F.greatest(F.lit(710.0), f"c{toxic}"))


def token_weights(labelled: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of words and stems that mark toxic texts (text, toxic 0/1).

    A token counts once for each different word that it follows, so a text copied a thousand
    times counts as one. The log-odds between toxic and clean texts have a Dirichlet prior in
    proportion to the token's share of all labelled text, and lose two standard errors, so
    rare tokens weigh little. Only tokens of a positive weight are returned.
    """
    tokens = F.split(F.lower("text"), BREAK)
    pairs = labelled.select("toxic", tokens.alias("t")).select(
        "toxic", F.explode(F.arrays_zip(F.col("t").alias("word"), F.concat(F.array(F.lit("")), "t").alias("left"))).alias("p")
    ).where("length(p.word) > 0").select("toxic", F.col("p.word").alias("word"),
                                         F.pmod(F.xxhash64("p.left"), F.lit(256)).cast("int").alias("flag"))

    def flags(toxic: int) -> list[Column]:
        return [F.coalesce(F.bit_or(F.when((F.col("toxic") == toxic) & (F.floor(F.col("flag") / 64) == i),
                                           F.expr("shiftleft(1L, flag % 64)"))), F.lit(0)).alias(f"f{toxic}{i}")
                for i in range(4)]

    merged = [F.bit_or(f"f{y}{i}").alias(f"f{y}{i}") for y in (0, 1) for i in range(4)]
    merged += [F.sum(f"c{y}").alias(f"c{y}") for y in (0, 1)]
    counts = [F.count_if(F.col("toxic") == y).alias(f"c{y}") for y in (0, 1)]
    words = stored(pairs.groupBy("word").agg(*flags(0), *flags(1), *counts), "tokens")
    stems = words.where(F.length("word") >= STEM).groupBy(F.substring("word", 1, STEM).alias("word")).agg(*merged)

    def weights(counted: DataFrame) -> DataFrame:
        seen = counted.select("word", *[_evidence(y).alias(f"n{y}") for y in (0, 1)])
        total = seen.agg(F.sum("n0"), F.sum("n1")).first()
        clean, toxic = (float(x or 0) + 1 for x in total)
        prior = F.lit(0.5) + (F.col("n0") + F.col("n1")) * 0.01
        in_clean, in_toxic = F.col("n0") + prior, F.col("n1") + prior
        odds = F.log(in_toxic / toxic) - F.log(in_clean / clean)
        return seen.select("word", (odds - 2 * F.sqrt(1 / in_toxic + 1 / in_clean)).alias("weight"), "n0", "n1")

    own = weights(words)
    # A frequent word keeps its own weight, be it 0, and is not judged by its stem.
    frequent = own.where(f"weight >= {LEAST} or n0 >= 3").join(
        weights(stems).where(f"weight >= {LEAST}").select(F.col("word").alias("stem")),
        F.substring("word", 1, STEM) == F.col("stem"), "left").where(f"weight >= {LEAST} or stem is not null")
    return ({r.word: max(r.weight, 0.0) if r.weight >= LEAST else 0.0 for r in frequent.collect()},
            {r.word: r.weight for r in weights(stems).where(f"weight >= {LEAST}").collect()})


def fit(docs: DataFrame, labels: DataFrame, most: int = 100_000) -> ToxicityModel:
    """Learn a model from documents (doc_id, text) and labels (doc_id, toxic 0/1).

    At most about ``most`` labelled documents are used, drawn by a hash of their id; this
    bounds the label table that is broadcast and the token weights that are collected.
    Without labels of both kinds the model finds nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(known.count(), 1))
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = docs.where("text is not null").join(F.broadcast(known), "doc_id").select("text", "toxic")
    words, stems = token_weights(labelled)
    model = ToxicityModel(words, stems)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [passages(t, model) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "tokens": [n for n, _ in each],
                                "scores": [[s for *_, s in x] for _, x in each]})

    seen = stored(labelled.mapInPandas(found, "toxic int, tokens long, scores array<double>"), "passages")
    clean = seen.where("toxic = 0").select("tokens", F.size("scores").alias("n"), F.aggregate(
        "scores", F.lit(0.0), lambda a, s: a + s - LEAST + DRIFT).alias("score")).agg(F.sum("tokens"), F.sum("n"), F.sum("score")).first()
    tokens, n, score = (float(x or 0) for x in clean)
    # What chance passages score above the least is exponential; one more, at 1, keeps the fit finite.
    decay = (n + 1) / (score + 1)
    model = ToxicityModel(words, stems, decay, (n + 1) / (tokens + 1))

    def rounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            z = [min(round(surprise(t, list(s), model) * 2), 200) for t, s in zip(batch["tokens"], batch["scores"])]
            yield pd.DataFrame({"toxic": batch["toxic"], "z": z})

    counts = seen.mapInPandas(rounded, "toxic int, z long").groupBy("toxic", "z").count().collect()
    return ToxicityModel(words, stems, decay, model.rate, *_logistic([(r.z / 2, r.toxic, r["count"]) for r in counts]))


def _logistic(rows: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Bias and slope of the logistic curve through weighted (value, label, count) rows."""
    if len({y for _, y, _ in rows}) < 2:
        return -5.0, 0.0
    z, y, n = (np.array(x, float) for x in zip(*rows))
    x, beta = np.stack([np.ones_like(z), z], 1), np.zeros(2)
    for _ in range(50):  # Newton's method; the small ridge keeps perfectly separable labels finite
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (n * (y - p)) - 1e-2 * beta
        beta = beta + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(beta[0]), max(float(beta[1]), 0.0)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, text_key (a hash of the text), score (0 to 1) and the toxic passages (first and last token, score) of every row.

    Null and empty texts have no passages and get the lowest score there is. Repeated rows
    and null ids are scored like all others.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [passages(t, model) for t in batch["text"]]
            z = np.array([surprise(n, [s for *_, s in x], model) for n, x in each])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "score": 1 / (1 + np.exp(-model.bias - model.slope * z)),
                "passages": [[{"first": a, "last": b, "score": s} for a, b, s in x] for _, x in each],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        run, f"doc_id {kind}, text_key long, score double, passages array<struct<first: int, last: int, score: double>>")
