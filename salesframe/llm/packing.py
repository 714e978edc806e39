"""Training batches from length buckets whose boundaries waste the least padding."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import numbered, stored, text_batches
from salesframe.llm.pieces import WordLengths, kept, read_model
from salesframe.llm.transducer import SPACE, specification

#: A space between words; of several spaces the first. Those at the ends of a text stay with their words.
BETWEEN = re.compile("(?<=[^ ]) (?=.)", re.DOTALL)
#: Matches the texts that can't be cut at every space.
UNEVEN = rf"\A |  | \z|{SPACE}"


def words_of(text: str, prefix: bool = True) -> list[str]:
    """The text cut at spaces that follow another character; the pieces of the words together are those of the text.

    The library puts a space before every text it encodes if the model has such a ``prefix``; else words keep their own.
    """
    words = BETWEEN.split(text.replace(SPACE, " "))
    return words if prefix else words[:1] + [f" {w}" for w in words[1:]]


def token_lengths(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every row of ``docs`` (doc_id, text).

    Tokens are the pieces of the whole text, white space included, in a public SentencePiece
    vocabulary. Null and empty texts have none.
    """
    data = read_model(model)
    prefix = specification(data).normalizer_spec.add_dummy_prefix

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = kept("lengths", data, lambda: WordLengths(data))

        def pieces(words: pa.ListArray) -> np.ndarray:
            different = words.flatten().dictionary_encode()
            sizes = lengths.of(different.dictionary.to_pylist())[different.indices.to_numpy()]
            return np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(words.value_lengths().to_numpy()))])

        for batch in text_batches(batches, 4_000_000):
            texts = batch["text"].fill_null("")
            plain = pc.invert(pc.match_substring_regex(texts, UNEVEN)) if prefix else pa.array([False] * len(texts))
            counts, single = np.zeros(len(texts), np.int64), plain.to_numpy(zero_copy_only=False)
            counts[single] = pieces(pc.split_pattern(texts.filter(plain), " "))
            counts[~single] = pieces(pa.array([words_of(t, prefix) for t in texts.filter(pc.invert(plain)).to_pylist()], pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts)], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least padding over a histogram.

    Dynamic programming over the different lengths in ascending order: the best cut of the
    first j lengths into k buckets extends the best cut of some first i lengths into k - 1.
    Padding a bucket to its longest text costs rows * longest, so that sum is minimised.
    """
    order = np.argsort(lengths)
    size, rows = np.array(lengths, float)[order], np.append(0, np.cumsum(np.array(counts, float)[order]))
    n = len(size)
    cost = np.append(0, np.full(n, np.inf))
    cuts = []
    for _ in range(min(buckets, n)):
        extended = np.full(n + 1, np.inf)
        cut = np.zeros(n + 1, int)
        for j in range(1, n + 1):
            options = cost[:j] + (rows[j] - rows[:j]) * size[j - 1]
            cut[j] = int(options.argmin())
            extended[j] = options[cut[j]]
        cuts.append(cut)
        cost = extended
    bounds, j = [], n
    for cut in reversed(cuts):
        bounds.append(int(size[j - 1]))
        j = cut[j]
    return bounds[::-1]


def pack(lengths: DataFrame, context: int = 8192, buckets: int = 16, budget: int = 65536) -> DataFrame:
    """Deal sequences into batches of at most ``budget`` tokens, padding included.

    ``lengths`` has doc_id and n_tokens. A text longer than ``context`` tokens makes several
    sequences: ``start`` is the first token of each and ``length`` its tokens, so every token
    is trained on once. ``bucket`` is the length that its batch is padded to, ``batch`` the
    batch's number in the bucket and ``place`` the sequence's row in the batch. Batches mix
    documents from everywhere and are full but for each bucket's last one.

    The histogram over which the boundaries are chosen has ``context`` different lengths at
    most, however many documents there are. Texts without tokens (null lengths included)
    return one row without bucket, batch and place: there is nothing to train on. Repeated
    rows are packed as often as they occur.
    """
    pieces = F.greatest(F.ceil(F.coalesce("n_tokens", F.lit(0)) / context), F.lit(1)).cast("int")
    sequences = lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
                               F.explode(F.sequence(F.lit(0), pieces - 1)).alias("part"))
    sequences = sequences.select("doc_id", (F.col("part").cast("long") * context).alias("start"),
                                 F.least(F.lit(context), F.col("n_tokens") - F.col("part") * context).cast("int").alias("length"))
    histogram = sequences.where("length > 0").groupBy("length").count().collect()
    bounds = best_boundaries([r.length for r in histogram], [r["count"] for r in histogram], buckets) if histogram else []
    bucket = F.array_min(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<int>"), lambda b: b >= F.col("length")))
    full = sequences.where("length > 0").withColumn("bucket", bucket)
    placed = numbered(full, ["doc_id", "start"], [F.col("doc_id"), F.col("start")], "_number", ["bucket"],
                      rows=sum(r["count"] for r in histogram))
    rows = F.floor(F.lit(max(budget, context)) / F.col("bucket"))
    packed = placed.select("doc_id", "start", "length", "bucket", F.floor(F.col("_number") / rows).cast("long").alias("batch"),
                           (F.col("_number") % rows).cast("int").alias("place"))
    empty = sequences.where("length <= 0").select("doc_id", "start", "length", *[
        F.lit(None).cast(t).alias(c) for c, t in (("bucket", "int"), ("batch", "long"), ("place", "int"))])
    return packed.unionByName(empty)


def pack_documents(docs: DataFrame, model: str | None = None, **limits: int) -> DataFrame:
    """``pack`` for documents (doc_id, text), their texts measured once."""
    return pack(stored(token_lengths(docs, model), "lengths"), **limits)
