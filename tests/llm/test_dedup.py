"""Near-duplicate documents and repeated lines, held against brute force over small rows."""

import os
import random
import uuid

import numpy as np
import pytest
import xxhash

from salesframe.llm import common, lines, simhash
from salesframe.llm.components import connected_components

DOCS = "doc_id long, text string, fingerprint string"


def brute_classes(pairs, nodes):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def slow_fingerprint(text, shingle=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .translate({i: 32 for i in range(9, 14)}).split(" ") if w]
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_cycles(spark):
    pairs = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = brute_classes(pairs, {n for p in pairs for n in p})
    assert found.keys() == expected.keys()
    assert len(set(found.values())) == 3
    assert all((found[a] == found[b]) == (expected[a] == expected[b]) for a in found for b in (0, 100, 200))


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("text", ["", None, " \t\n", "one", "One two", "a b c", "É x y Z " * 40, "w\x0bv\fu t"])
def test_fingerprint_by_definition(text):
    assert simhash.fingerprint(text, 3) == slow_fingerprint(text)


def test_documents_link_within_three_bits(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    base = [[rng.choice(words) for _ in range(120)] for _ in range(12)]
    texts = [None, "", " ", "short"]
    for b in base:
        texts += [" ".join(b), " ".join(b), " ".join([*b[:-1], "end"]), " ".join([*b[:60], "x", *b[60:]])]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "short", "clash")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = brute_classes(links, prints)
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    kept = simhash.first_of_each(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert kept.columns == ["doc_id", "text", "fingerprint"]


def test_pivots_lose_no_pair():
    rng = random.Random(5)
    import numpy as np
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values]
    array = np.array(values, np.uint64)
    table = np.bitwise_count(array[:, None] ^ simhash.PIVOTS).astype(np.int8)
    near = [(i, j) for i in range(80) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    found = simhash.spanning_links(array, table, 3)
    assert brute_classes(found, range(80)) == brute_classes(near, range(80))
    masks = simhash.block_masks(3)
    assert all(any((values[i] ^ values[j]) & m == 0 for m in masks) for i, j in near)


def test_similar_lines_stay_once(spark):
    rng = random.Random(6)
    line = [" ".join(rng.choice("abcdefgh") * rng.randint(2, 9) for _ in range(60)) for _ in range(20)]
    variant = [x[:100] + "#" + x[101:] for x in line]
    rows = [(1, "\n".join(line), "x"), (2, "\n".join(variant), "x"), (3, "own\n\n" + line[0] + "\nown", "x"),
            (4, None, "x"), (5, "", None), (6, "own", "x"), (6, "own", "x"), (None, "no id\n" + variant[3], "x")]
    found = lines.deduplicated(spark.createDataFrame(rows, "doc_id long, text string, repeats string"))
    assert found.columns == ["doc_id", "text", "repeats"]
    texts = sorted(((r.doc_id or 0, r.text) for r in found.collect()), key=str)
    first = "\n".join(x for i, x in enumerate(line) if i != 3)  # the row without an id comes first and keeps that line
    assert texts == sorted([(0, "no id\n" + variant[3]), (1, first), (2, ""), (3, "own\n"), (4, None), (5, ""), (6, ""), (6, "")], key=str)


def test_short_lines_with_one_change_are_the_same(spark):
    rng = random.Random(9)

    def line(size):
        return "".join(rng.choice("abcdefghijklmnop ") for _ in range(size - 2)).join("<>")

    character, word = [line(90) for _ in range(10)], [line(115) for _ in range(10)]
    changed = [x[:45] + "#" + x[46:] for x in character] + [x[:50] + "WORD" + x[54:] for x in word]
    docs = spark.createDataFrame([(1, "\n".join(character + word)), (2, "\n".join(changed))], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in lines.deduplicated(docs).collect()}
    assert texts == {1: "\n".join(character + word), 2: ""}


def test_all_alike_lines_of_a_mixed_band_are_linked(spark):
    rng = random.Random(10)
    first = ["".join(rng.choice("abcdefghijklmnop ") for _ in range(100)) for _ in range(40)]
    second = [x[:50] + "#" + x[51:] for x in first]
    docs = spark.createDataFrame([(1, "\n".join(first + second))], "doc_id long, text string")
    signed = spark.createDataFrame([(lines.line_key(x), [1]) for x in first + second], "line long, bands array<long>")
    root = {r.node: r.root for r in lines.same_lines(signed, docs).collect()}
    assert all(root[lines.line_key(a)] == root[lines.line_key(b)] for a, b in zip(first, second))
    assert len(set(root.values())) == 40


def test_lines_that_share_several_bands_meet_once(spark):
    rng = random.Random(12)
    first = ["".join(rng.choice("abcdefghijklmnop ") for _ in range(600)) for _ in range(5)]
    second = [x[:300] + "#" + x[301:] for x in first]
    docs = spark.createDataFrame([(1, "\n".join(first + second))], "doc_id long, text string")
    keys = [lines.line_key(x) for x in first + second]
    texts = lines.contents(docs, spark.createDataFrame([(k,) for k in keys], "line long"))
    placed = spark.createDataFrame([(band, k, k) for band in (3, 1, 2) for k in keys], "band long, line long, root long")
    found = sorted(sorted(p) for p in lines.remaining_pairs(placed, texts).collect())
    assert found == sorted(sorted(p) for p in zip(keys[:5], keys[5:]))


def test_large_bands_are_compared_as_small_ones(spark, monkeypatch):
    monkeypatch.setattr(lines, "LARGE", 10)
    test_all_alike_lines_of_a_mixed_band_are_linked(spark)


def test_variants_that_are_not_alike_are_ruled_out_before_their_texts_meet(spark):
    rng = random.Random(11)
    base = [rng.choices("abcdefghijklmnop ", k=320) for _ in range(2)]
    variants = []
    for i in range(60):  # each has lost five places of its own, so two of them share less than 0.7 of their shingles
        text = list(base[i % 2])
        for at in rng.sample(range(10, 310, 12), 5):
            text[at] = "#"
        variants.append("".join(text))
    keys = [lines.line_key(x) for x in variants]
    docs = spark.createDataFrame([(1, "\n".join(variants))], "doc_id long, text string")
    texts = lines.contents(docs, spark.createDataFrame([(k,) for k in keys], "line long"))
    found = {frozenset(p) for p in lines.close_pairs(spark.createDataFrame([(k, k) for k in keys], "line long, root long"), texts).collect()}
    alike = {frozenset((a, b)) for i, a in enumerate(keys) for j, b in enumerate(keys[:i]) if lines.alike(variants[i], variants[j])}
    assert alike <= found and len(found) < len(alike) + 60


def test_no_documents_no_lines(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lines.deduplicated(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_parities_never_exceed_the_shingles_that_differ():
    rng = random.Random(6)
    for _ in range(50):
        a = "".join(rng.choices("abcd ", k=rng.choice([3, 40, 200])))
        b = a[:len(a) // 2] + "".join(rng.choices("abcd ", k=rng.choice([0, 1, 30]))) + a[len(a) // 2:]
        owner, _, _, _, odd = lines.rare_shingles([a, b], np.zeros(8, np.int64))
        one, other = odd[owner == 0][0], odd[owner == 1][0]
        assert np.bitwise_count((one ^ other).view(np.uint64)).sum() <= len(lines.shingles(a) ^ lines.shingles(b))


def test_only_the_repeats_stay_stored(spark, monkeypatch, workdir):
    monkeypatch.setattr(common, "fresh_dir", lambda _, label: f"{workdir}/{label}-{uuid.uuid4().hex}")
    text = "a line that two documents share, long enough to count"
    docs = spark.createDataFrame([(1, text), (2, f"{text}\nand one more")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.deduplicated(docs).collect()} == {1: text, 2: "and one more"}
    assert [name.split("-")[0] for name in os.listdir(workdir)] == ["repeats"]
