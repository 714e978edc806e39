"""Text quality by tokeniser fertility: how well a public vocabulary fits a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import slices_of, stored
from salesframe.llm.pieces import WordPieces, read_model, word_pieces

SYMBOLS = "#*$%&|<>"
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BLANKS = " \t\n\v\f\r"
#: Words in a window; a text that repeats whole windows is boilerplate.
WINDOW = 8
_MIX = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)
#: What is measured of each text, and banded per language.
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
#: A measure is out of band beyond this many interquartile ranges from the quartiles of its language.
FENCE = 3.0
#: Different texts that a band needs; a smaller group is judged by its language's band, or by that of all texts.
FEW = 30
#: Limits that hold whatever the corpus, by the UTF-8 bytes that a script's characters take: least characters per
#: token, largest share of byte-fallback tokens. The vocabulary has few pieces of scripts beyond Latin.
OUTER = {1: (1.2, 0.2), 2: (0.3, 1.0), 3: (0.2, 1.0)}
#: Least token entropy in any script.
LEAST_ENTROPY = 0.3


def repeated_words(numbers: np.ndarray) -> int:
    """Words inside windows of 8 words that occur twice or more in the text."""
    n = len(numbers) - WINDOW + 1
    if n < 2:
        return 0
    x = numbers.astype(np.uint64) + np.uint64(1)
    hashes = sum((x[i:i + n] * _MIX[i] for i in range(WINDOW)), np.zeros(n, np.uint64))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(repeated), 1)
    np.add.at(edges, np.flatnonzero(repeated) + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measures(text: str, words: list[bytes], encoder: WordPieces) -> tuple:
    """Counts of a text, then characters per token, share of byte-fallback tokens and token entropy.

    ASCII punctuation takes tokens but doesn't count as characters, so text strewn with marks
    has few characters per token. Entropy is in bits, as a share of the most that so many
    tokens can have.
    """
    chars = len(text) - sum(map(text.count, BLANKS))
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    base = (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)))
    if not words:
        return *base, 0, None, None, None
    numbers = encoder.numbers(words)
    ids = encoder.ids(numbers)
    counts = np.bincount(ids)
    spread = counts[counts > 0] / len(ids)
    entropy = float(-(spread * np.log2(spread)).sum() / np.log2(max(len(ids), 2)))
    return *base, repeated_words(numbers), (chars - sum(map(text.count, MARKS))) / len(ids), float(encoder.fallback[ids].mean()), entropy


def measured(docs: DataFrame, language: str = "lang", model: str | None = None) -> DataFrame:
    """Counts and measures of every document's whole text (doc_id, text and a language column)."""
    data = read_model(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_pieces(data)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for a, b in slices_of(texts):
                words = [t.encode().split() for t in texts[a:b]]
                encoder.learn([w for x in words for w in x])
                rows = [measures(t, w, encoder) for t, w in zip(texts[a:b], words)]
                found = pd.DataFrame(rows, columns=[*COUNTS, *MEASURES])
                found["char_bytes"] = [sum(map(len, w)) / max(n, 1) for w, n in zip(words, found["word_chars"])]
                yield pd.concat([batch[["doc_id", "language", "text_key"]].iloc[a:b].reset_index(drop=True), found], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(language).cast("string").alias("language"), F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        run, f"doc_id {kind}, language string, text_key long, " + ", ".join([f"{c} long" for c in COUNTS] + [f"{m} double" for m in (*MEASURES, "char_bytes")]))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, language: str = "lang", model: str | None = None) -> DataFrame:
    """Which documents read like their language, as one row for every row of ``docs``.

    Texts under 20 words, or with over 30 % of their words in repeated windows, fail outright
    (``base_failed``). Of the others, ``kept`` are those whose measures all lie within the
    band of their language and within the limits of their script. The bands are the quartiles over
    the language's different texts of similar length (within a power of 2), widened by ``FENCE``
    interquartile ranges; copies count once. Groups under ``FEW`` texts take the band of their
    whole language, or of the corpus. Documents without a language form a group of their own.
    Null and empty texts fail.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = stored(measured(docs, language, model).withColumn("base_failed", failed), "fertility")
    found = found.withColumn("length", F.floor(F.log2("n_words")))
    texts = found.where("not base_failed").dropDuplicates(["language", "text_key"])
    joined = found
    for level, keys in enumerate((["language", "length"], ["language"], [])):
        bands = texts.groupBy(*[F.col(k).alias(f"{k}_{level}") for k in keys]).agg(F.count("*").alias("n"), F.struct(*[
            F.percentile_approx(m, [0.25, 0.75], 10_000).alias(m) for m in MEASURES]).alias(f"band_{level}"))
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"{k}_{level}"))
        joined = joined.join(F.broadcast(bands.where(F.col("n") >= (FEW if keys else 1)).drop("n")), same, "left")
    band = F.coalesce("band_0", "band_1", "band_2")
    checks = F.col("token_entropy") >= LEAST_ENTROPY
    for size, (least, most) in OUTER.items():
        checks &= (F.least(F.round("char_bytes"), F.lit(3)) != size) | (F.col("chars_per_token") >= least) & (F.col("fallback_share") <= most)
    for m in MEASURES:
        low, high = band[m][0], band[m][1]
        reach = FENCE * F.greatest(high - low, F.lit(0.01))
        checks &= F.col(m).between(low - reach, high + reach)
    return joined.select("doc_id", *COUNTS, "base_failed",
                         (~F.col("base_failed") & F.coalesce(checks, F.lit(False))).alias("kept"), *MEASURES)
