"""Personal data, and the words around it that give it away all the same."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import possible, stored, text_batches, unused

KINDS = ("email", "ip", "card", "phone")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits that starts no address is passed over whole, so long runs cost no more than their length.
ADDRESS = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Where a term stands in a text, and its hash.
PLACE = np.dtype([("start", np.int32), ("end", np.int32), ("term", np.int64)])
#: Terms are separated by ASCII characters other than letters and digits.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A term must have shared texts with an entity in so many different surroundings to be judged.
SUPPORT = 3
#: How far from chance the texts that a term shares with an entity must be, as -log of its probability.
EVIDENCE = 12
#: Share of an entity's information that a term may disclose before it is generalised, and before it is removed.
GENERALISE, REMOVE = 0.6, 0.9


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = at = 0  # what lies before belongs to an earlier match or holds an earlier @
    while (at := text.find("@", at)) >= 0:
        before = text[free:at]
        size = len(before) - len(before.rstrip(LOCAL))
        match = DOMAIN.match(text, at) if size else None
        if match:
            yield at - size, match.end()
        at = free = match.end() if match else at + 1


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all personal data in a text, by start."""
    found = []
    if "@" in text:
        found += [(a, 0, b) for a, b in _emails(text)]
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[1].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _signed(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode(), 42)
    return value - (value >> 63 << 64)


def entity_of(text: str, start: int, kind: int, end: int) -> int:
    """A hash of whom or what a piece of personal data stands for, however it is written."""
    value = text[start:end].lower()
    return _signed(KINDS[kind] + ":" + (value if kind < 2 else re.sub("[^0-9]", "", value)))


def base_findings(docs: DataFrame) -> DataFrame:
    """Counts and places of the personal data of every row (doc_id, text), and whom or what it stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            found = [personal_data(t) for t in texts]
            counts = np.array([[sum(k == kind for _, k, _ in f) for kind in range(len(KINDS))] for f in found], np.int64)
            base = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in f] for f in found]
            entities = [list({entity_of(t, *x) for x in f}) for t, f in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([_signed(t) for t in texts]), *[pa.array(c) for c in counts.T],
                 pa.array(base, SPANS), pa.array(entities, pa.list_(pa.int64()))],
                ["doc_id", "text_key", *[f"n_{k}" for k in KINDS], "base", "entities"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text_key long, " + "".join(
        f"n_{k} long, " for k in KINDS) + "base array<struct<start: int, kind: string, end: int>>, entities array<long>")


def companions(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """(entity, term): terms that share texts with an entity in at least ``SUPPORT`` different surroundings.

    The term may stand anywhere in the text. Its surroundings are the terms 5 to 8 places before and after it,
    so a signature counts wherever it is put. Copies of a text, with some words changed, are one source: they
    leave most surroundings alike, so terms with fewer surroundings than half their texts aren't judged.
    Entities in too few texts can't have such terms, which leaves few texts to read.
    """
    owned = findings.select("text_key", F.explode("entities").alias("entity")).distinct()
    shared = stored(owned.join(owned.groupBy("entity").agg(F.count("*").alias("n")).where(F.col("n") >= SUPPORT), "entity")
                    .groupBy("text_key").agg(F.collect_list("entity").alias("entities")), "shared")
    texts = possible(docs.select("text", F.xxhash64("text").alias("text_key")), "text_key", shared) \
        .groupBy("text_key").agg(F.first("text").alias("text")).join(shared, "text_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            for text, entities in zip(batch["text"].to_pylist(), batch["entities"].to_pylist()):
                terms = np.array([_signed(t) for t in TERM.findall(text.lower())], np.int64)
                padded = np.concatenate([np.zeros(8, np.int64), terms, np.zeros(8, np.int64)])
                around = np.zeros(len(terms), np.int64)
                for shift in (0, 1, 2, 3, 13, 14, 15, 16):
                    around = around * 0x5851F42D4C957F2D + padded[shift : shift + len(terms)]
                found, first = np.unique(terms, return_index=True)
                contexts = around[first]
                for entity in entities:
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), entity)), pa.array(found), pa.array(contexts)],
                                                     ["entity", "term", "context"])

    return texts.select("text", "entities").mapInArrow(run, "entity long, term long, context long") \
        .groupBy("entity", "term", "context").agg(F.count("*").alias("n")) \
        .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("n").alias("texts")) \
        .where(f"contexts >= {SUPPORT} and 2 * contexts >= texts").select("entity", "term")


def words_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, text_key and term for each different word of every row that is among the terms ``wanted``."""
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(F.split(F.lower("text"), BREAK))).alias("word"))
    return possible(words.select("doc_id", "text_key", F.xxhash64("word").alias("term")), "term", wanted).join(wanted, "term")


def disclosures(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(term, share): terms that disclose at least ``GENERALISE`` of an entity's information; and the texts that hold them.

    The share is the pointwise mutual information of term and entity over the entity's own
    information, -log p(entity): 1 if the entity always is in the text when the term is, 0 if
    the term says nothing. Probabilities are shares of all documents, and a document counts
    wherever in it the two stand. Terms that meet an entity no more often than chance explains
    disclose nothing.
    """
    near = stored(companions(docs, findings), "companions")
    entities = findings.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    terms = stored(words_of(docs, near.select("term").distinct()).groupBy("term").agg(F.count("*").alias("n_term")), "terms")
    total = float(max(findings.count(), 2))
    own = F.log(F.lit(total) / F.col("n_entity"))

    def share(both):
        return F.when(own > 0, 1 + F.log(F.least(both / F.col("n_term"), F.lit(1.0))) / own).otherwise(0.0)

    # Terms in so many texts that they can't reach the share are common words; the others are few.
    judged = stored(near.join(entities, "entity").join(terms, "term").where(share(F.col("n_entity")) >= GENERALISE), "judged")
    held = stored(words_of(docs, judged.select("term").distinct()).groupBy("doc_id", "text_key", "term").agg(F.count("*").alias("n")), "held")
    owners = findings.where("size(entities) > 0").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "entities").distinct()
    together = held.join(owners, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))) \
        .join(judged.groupBy("term").agg(F.collect_set("entity").alias("near")), "term") \
        .select("term", "n", F.explode(F.array_intersect("near", "entities")).alias("entity")).groupBy("entity", "term").agg(F.sum("n").alias("both"))
    part, usual = F.least(F.col("both") / F.col("n_term"), F.lit(1.0)), F.col("n_entity") / total
    apart = F.col("n_term") * (part * F.log(part / usual) + F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - usual))).otherwise(0.0))
    telling = judged.join(together, ["entity", "term"]).where((usual < 1) & (apart >= EVIDENCE)).select("term", share(F.col("both")).alias("share")) \
        .where(F.col("share") >= GENERALISE).groupBy("term").agg(F.max("share").alias("share"))
    return telling, held


def places(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, hash) of all terms of a text outside personal data."""
    found, at, reach = personal_data(text), 0, 0
    for m in TERM.finditer(text):
        while at < len(found) and found[at][0] < m.end():
            reach, at = max(reach, found[at][2]), at + 1
        if reach <= m.start():
            yield m.start(), m.end(), _signed(m[0].lower())


def placed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """_id, _key, start, end and term for all ``places`` of the texts in ``batches`` (_id, _key, text).

    A worker holds three numbers for each term of a few texts, never their terms as Python objects.
    """
    for batch in text_batches(batches, 250_000):
        found = [np.fromiter(places(t or ""), PLACE) for t in batch["text"].to_pylist()]
        owner, spans = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])), np.concatenate(found)
        yield pa.RecordBatch.from_arrays(
            [batch["_id"].take(owner), batch["_key"].take(owner), *[pa.array(np.ascontiguousarray(spans[c])) for c in PLACE.names]],
            ["_id", "_key", *PLACE.names])


def telling_terms(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """_id, _key and the spans (``added``) of disclosing terms for every text that holds some.

    Texts are read where they lie; only the places of such terms are shuffled.
    """
    telling, held = disclosures(docs, findings)
    telling = stored(telling.select("term", F.when(F.col("share") >= REMOVE, "remove").otherwise("general").alias("kind")), "telling")
    told = held.join(telling, "term", "left_semi").select(F.col("text_key").alias("_key")).distinct()
    texts = possible(docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), "text"), "_key", told)
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = texts.select("_id", "_key", "text").mapInArrow(placed_terms, f"_id {kind}, _key long, start int, end int, term long")
    return possible(spans, "term", telling).join(telling, "term").groupBy("_id", "_key") \
        .agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))


def find(docs: DataFrame) -> DataFrame:
    """All spans to be masked in every row of ``docs`` (doc_id, text).

    Returns doc_id, text_key (a hash of the text), n_email, n_ip, n_card, n_phone, base (the
    personal data itself) and spans: base and, by the corpus's own statistics, the terms that
    give an entity away, wherever they stand in any text, of kind ``general`` (to be
    generalised) or ``remove``. Null and empty texts have no spans. Repeated rows all return,
    with the same spans.
    """
    findings = stored(base_findings(docs), "findings")
    added = stored(telling_terms(docs, findings), "added")
    joined = findings.join(added, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    kinds = F.array(*[F.lit(k) for k in (*KINDS, "general", "remove")])
    ranked = F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["kind"], s["end"]))
    ordered = F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return joined.select("doc_id", "text_key", *[f"n_{k}" for k in KINDS], "base",
                         F.when(F.col("added").isNull(), F.col("base")).otherwise(ordered).alias("spans"))


def masked(text: str, spans: list[dict]) -> str:
    """The text with its spans replaced: personal data by its kind, telling terms by a general word or nothing."""
    out, at = [], 0
    for s in spans:
        if s["end"] <= at:
            continue
        term = text[s["start"]:s["end"]]
        general = "number" if term.isdigit() else "name" if term[:1].isupper() else "word"
        start = max(at, s["start"])
        out += [text[at:start], {"remove": "", "general": f"<{general}>"}.get(s["kind"], f"<{s['kind']}>") if start == s["start"] else ""]
        at = s["end"]
    return "".join([*out, text[at:]])


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with the same rows and columns, personal data and telling terms masked in ``text``."""
    own, key, found = unused(docs, "_id", "_key", "_spans")
    spans = find(docs).where("size(spans) > 0").select(F.col("doc_id").alias(own), F.col("text_key").alias(key), F.col("spans").alias(found)) \
        .dropDuplicates([own, key])
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col(own)) & (F.xxhash64("text") == F.col(key)), "left")

    @F.pandas_udf("string")
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else masked(t, s) for t, s in zip(texts, found)], dtype=object)

    return joined.withColumn("text", mask("text", found)).select(*docs.columns)


def digest(spans: str = "base"):
    """Spans as text, kind:start:end by start and then kind in the order of ``KINDS``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
