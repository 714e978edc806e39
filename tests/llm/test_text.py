"""Personal data, fertility, toxicity and pieces, by definition or brute force. All names and numbers are made up."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from salesframe.llm import fertility, pii, toxicity, transducer
from salesframe.llm.pieces import read_model, word_pieces

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
ODD = "doc_id long, text string, spans string"


def by_patterns(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a1@.+- (_4%é0", max_size=40) | st.sampled_from(
    ["4111 1111 1111 1111", "x@y.zz_b@c.dd.", "+1 (555) 010-9999.", "300.1.1.1 0255.1.1.1.9", "1" * 5000]))
def test_personal_data_is_what_the_patterns_find(text):
    assert pii.personal_data(text) == by_patterns(text)


def test_terms_that_always_stand_by_an_address_are_masked(spark):
    rng = random.Random(1)

    def noise():
        return " ".join(rng.choice(["sun", "sea", "sky", "hill", "tree", "road"]) for _ in range(30))

    noise_rows = [(i, noise(), "x") for i in range(20, 60)]
    rows = [(i, f"{noise()} Quillon ann@example.com {noise()}", "x") for i in range(6)]
    docs = spark.createDataFrame([*rows, *noise_rows, (70, None, None), (71, "", "x"), (71, "", "x")], ODD)
    found = {r.doc_id: r for r in pii.find(docs).collect()}
    assert all([s.kind for s in found[i].spans] == ["remove", "email"] for i in range(6))
    assert all(not found[i].spans for i in (*range(20, 60), 70, 71))
    clean = pii.sanitised(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert all("Quillon" not in texts[i] and "<email>" in texts[i] for i in range(6))
    assert texts[20] == noise_rows[0][1] and texts[70] is None


def test_name_far_from_the_address_is_masked_and_chance_is_not(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]

    def noise(n=30):
        return " ".join(rng.choices(words, k=n))

    rows = [f"Quillon {noise()} ann@example.com {noise(5)}" for _ in range(12)]
    rows += [f"{noise()} often@example.com" for _ in range(150)]  # so common that rare terms meet it by chance
    rows += [f"{noise()} rare{i % 40} {noise(3)}" + " often@example.com" * (i < 80) for i in range(200)]
    copied = f"{noise(60)} Unusual words here bob@example.com {noise(60)}".split()
    for i in range(60):  # one source, though each copy has a word changed
        rows.append(" ".join(words[i % 40] if n == i * 2 else w for n, w in enumerate(copied)))
    texts = [r.text for r in pii.sanitised(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert not any("Quillon" in t for t in texts)
    assert [t for t in texts[12:]] == [r.replace("often@example.com", "<email>").replace("bob@example.com", "<email>") for r in rows[12:]]


def test_disclosing_terms_are_masked_wherever_they_stand(spark):
    rng = random.Random(11)

    def noise():
        return " ".join(rng.choice(["sun", "sea", "sky", "hill", "tree", "road"]) for _ in range(30))

    near = [(i, f"{noise()} Quillon ann@example.com {noise()} Quillon") for i in range(4)]
    far = [(i, f"Quillon {noise()} ann@example.com {noise()}") for i in range(4, 12)]
    docs = spark.createDataFrame([*near, *far, (12, f"{noise()} quillon"), *[(i, noise()) for i in range(20, 400)]], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in pii.sanitised(docs).collect()}
    assert not any("quillon" in t.lower() for t in texts.values())
    assert all("<email>" in texts[i] for i in range(12)) and texts[20] == docs.where("doc_id = 20").first().text


def test_texts_are_not_shuffled_to_place_terms(spark):
    rows = [(i, f"{' '.join(f'n{i}x{j}' for j in range(20))} Quillon ann@example.com") for i in range(6)] + [(i, f"sea {i}") for i in range(20, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plan = pii.telling_terms(docs, pii.base_findings(docs))._jdf.queryExecution().executedPlan().toString()
    below = plan[re.search("MapIn(Arrow|Pandas)", plan).start():].split("BroadcastExchange")[0]
    assert "Exchange" not in below


def test_places_of_terms_take_little_memory():
    text = " ".join(f"w{i}" for i in range(10_000)) + " ann@example.com"
    batch = pa.RecordBatch.from_pydict({"_id": list(range(30)), "_key": list(range(30)), "text": [text] * 30})
    tracemalloc.start()
    try:
        found = [len(b) for b in pii.placed_terms(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(found) == 30 * 10_000
    assert peak < 10_000_000  # 300,000 terms as Python objects take 40 MB


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_repeated_windows_by_definition(numbers):
    windows = [tuple(numbers[i:i + 8]) for i in range(len(numbers) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert fertility.repeated_words(np.array(numbers, np.int64)) == len(covered)


def test_text_that_doesnt_fit_its_language_is_rejected(spark):
    rng = random.Random(2)
    words = ["people", "water", "under", "the", "of", "and", "house", "great", "little", "world", "where", "through"]
    good = [(i, " ".join(rng.choice(words) for _ in range(100 + i)), "en") for i in range(120)]
    bad = [(500, " ".join("".join(rng.choice("#$%&*") for _ in range(6)) + "x" for _ in range(100)), "en"),
           (501, "the end", "en"), (502, None, None), (503, "", "en"), (504, "one two three four five six seven eight " * 9, "en")]
    found = {r.doc_id: r for r in fertility.judge(spark.createDataFrame(good + bad, "doc_id long, text string, lang string")).collect()}
    assert len(found) == 125
    assert all(found[i].kept for i in range(120))
    assert not any(found[i].kept for i in range(500, 505))
    assert [found[i].base_failed for i in range(500, 505)] == [False, True, True, True, True]
    assert (found[504].n_words, found[504].n_repeat_words, found[500].word_chars) == (72, 72, 700)


def test_copies_and_lone_lengths_set_no_band(spark):
    rng = random.Random(12)
    words = ["people", "water", "under", "the", "of", "and", "house", "great", "little", "world", "where", "through"]

    def junk(n):  # made-up garbage
        return " ".join("".join(rng.choice("#$%&*") for _ in range(6)) + "x" for _ in range(n))

    copied = junk(150)
    rows = [(i, " ".join(rng.choice(words) for _ in range(130 + i)), "en") for i in range(100)]
    rows += [(i, copied, "en") for i in range(200, 400)] + [(500, junk(3000), "en"), (501, junk(150), "xx")]
    found = {r.doc_id: r.kept for r in fertility.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i for i, kept in found.items() if kept} == set(range(100))


def test_segments_are_the_best_ones():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 14)
        places = sorted(rng.sample(range(n), rng.randint(1, n)))
        weights = [rng.choice([1.0, 1.5, 2.0, 4.0]) for _ in places]
        value = [dict(zip(places, weights)).get(i, 0.0) - toxicity.DRIFT for i in range(n)]
        best = max(sum(value[i:j]) for i in range(n) for j in range(i + 1, n + 1))
        found = toxicity.segments(places, weights)
        assert max(s for *_, s in found) == pytest.approx(best)
        assert all(s == pytest.approx(sum(value[a:b + 1])) for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_held_out_toxic_texts_are_found(spark):
    rng = random.Random(7)
    plain, foul = [f"word{i}" for i in range(300)], ["blarg", "snorf", "grutz"]  # made-up insults

    def text(toxic):
        words = [rng.choice(plain) for _ in range(80)]
        for _ in range(4 * toxic):
            words[rng.randrange(80)] = rng.choice(foul)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(500)], "doc_id long, toxic int, score int")
    score = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert sum((score[i] >= 0.7) == (i % 4 == 0) for i in range(500, 800)) >= 297
    assert score[900] == score[901] == min(score.values())
    nothing = toxicity.fit(docs, labels.limit(0))
    assert all(r.score < 0.7 for r in toxicity.score(docs, nothing).collect())


def test_toxic_texts_go_whatever_their_id(spark, workdir):
    rng = random.Random(13)
    plain = [f"word{i}" for i in range(300)]  # the insults below are made up
    clean = [" ".join(rng.choice(plain) for _ in range(80)) for _ in range(300)]
    toxic = [x + " blarg snorf grutz blarg" for x in clean[:100]]
    texts = clean[100:] + toxic
    docs = spark.createDataFrame([*enumerate(texts), (None, toxic[0]), (None, clean[0]), (250, clean[1])], "doc_id long, text string")
    spark.createDataFrame([(i, int(i >= 200)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.drop_toxic(spark, docs, workdir).collect()}
    assert kept == {*enumerate(clean[100:]), (None, clean[0]), (250, clean[1])}


def test_paths_equal_the_librarys_and_decode_exactly(spark):
    model = read_model()
    machine, library = transducer.Transducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(8)
    parts = ["a", "th", "the", "ing", " ", "  ", "     ", "\n", "é", "日", "\t", "12", "==", "😀", "tion", ".", "un", "aaa"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(1500)]
    assert all(machine.encode(t) == library.encode(t) for t in texts)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, None)], "doc_id long, text string")
    found = transducer.encoded(docs)
    assert found.where("exact").count() == len(texts) + 1
    back = {r.doc_id: r.text for r in transducer.decoded(found).collect()}
    assert all(back[i] == t for i, t in enumerate(texts)) and back[None] == ""


def test_remembered_words_equal_fresh_ones():
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table, library = word_pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    words = ["one", "two", "été", "one"]
    table.learn([w.encode() for w in words])
    assert table.ids(table.numbers([w.encode() for w in words])).tolist() == [i for w in words for i in library.encode(w)]
