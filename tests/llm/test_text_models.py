import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD
from tillsight.llm import language_id, quality, toxicity


def made_languages(count, seed):
    """Texts of two made-up languages."""
    rng = random.Random(seed)
    parts = {"aa": ["the", "ing", "tion", "er", "th"], "bb": ["ción", "que", "llo", "ñar", "os"]}
    rows = []
    for _ in range(count):
        lang = rng.choice(sorted(parts))
        rows.append((" ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang))
    return rows


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = language_id.new_network(["a", "b"], 3, rng)
    codes, target = rng.integers(0, 256, (6, 4)), np.array([0, 1, 1, 0])
    _, grads = language_id.gradients(net, codes, target)
    for weights, grad in zip(net.weights, grads, strict=True):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        held = weights[at]
        losses = []
        for step in (0.01, -0.01):
            weights[at] = held + step
            losses.append(language_id.gradients(net, codes, target)[0])
        weights[at] = held
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(grad[at], rel=0.05, abs=1e-4)


def test_languages_are_told_apart(spark, texts):
    rows = made_languages(120, 1)
    net = language_id.train_network([t for t, _ in rows], [y for _, y in rows], steps=80)
    fresh = made_languages(60, 2)
    found = language_id.identify_languages(texts([t for t, _ in fresh]), net).orderBy("doc_id").collect()
    assert np.mean([r.lang_pred == y for r, (_, y) in zip(found, fresh, strict=True)]) > 0.95
    odd = language_id.identify_languages(texts(ODD), net).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, True, False, False, False]
    assert odd[3].score == odd[5].score and all(0 <= r.score <= 1 for r in odd)
    assert language_id.identify_languages(texts([]), net).count() == 0


def test_quality_on_held_out_texts(spark, texts):
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices(["ta", "re", "mi", "so", "lu"], k=3)) for _ in range(n)]
    good = [" ".join(words(40)) for _ in range(150)]
    bad = [" ".join(w + "###" for w in words(40)) for _ in range(75)] + [" ".join(words(1) * 40) for _ in range(75)]
    model = quality.train_model(good[:100] + bad[:50] + bad[75:125], [1] * 100 + [0] * 100, passes=40)
    kept = quality.score_quality(texts(good[100:] + bad[50:75] + bad[125:]), model).orderBy("doc_id").collect()
    right = [(r.score >= 0.3) == (k < 50) for k, r in enumerate(kept)]
    assert all(right[:50]) and np.mean(right) >= 0.95
    odd = quality.score_quality(texts(ODD), model).orderBy("doc_id").collect()
    assert all(0 <= r.score <= 1 for r in odd) and odd[3].score == odd[5].score and odd[0].score == odd[1].score


def test_automaton_agrees_with_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(4)
    terms = sorted({"".join(rng.choices("abc", k=rng.randint(3, 7))) for _ in range(12)})
    automaton = toxicity.build_automaton(terms)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(3000)]
    found = {start: code for _, start, _, code in toxicity.find_terms(automaton, [" ".join(words)])}
    at = 0
    for word in words:
        near = [distance(word, t) for t in terms]
        near = [d if d == 0 or len(t) >= toxicity.FUZZY_LENGTH else 9 for d, t in zip(near, terms, strict=True)]
        assert (found[at] % 2 if at in found else 9) == (min(near) if min(near) <= 1 else 9), word
        at += len(word) + 1


def test_toxic_texts_and_quotations(spark, texts):
    rng = random.Random(5)
    plain = lambda: ["".join(rng.choices(["ta", "re", "mi", "so", "lu"], k=3)) for _ in range(30)]
    toxic = [" ".join([*plain(), rng.choice(["grobnak", "flumper"]), *plain()]) for _ in range(80)]  # made-up insults
    clean = [" ".join(plain()) for _ in range(80)]
    model = toxicity.train_toxicity(toxic + clean, [1] * 80 + [0] * 80)
    rows = ["you flumper " + clean[0], "you flumpr grobnakk flunper " + clean[1], clean[2], 'they wrote "flumper" there ' + clean[3]]
    scores = [r.score for r in toxicity.score_toxicity(texts(rows), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 and scores[1] > 0.5 and scores[2] < 0.5 and scores[3] < scores[0]
    odd = toxicity.score_toxicity(texts(ODD), model).orderBy("doc_id").collect()
    assert all(r.score < 0.5 for r in odd)


def test_toxic_stem_of_rare_forms():
    rng = random.Random(6)
    plain = lambda: ["".join(rng.choices(["ta", "re", "mi", "so", "lu"], k=3)) for _ in range(30)]
    forms = ["".join(rng.choices("aeioklmn", k=3)) for _ in range(60)]
    insults = lambda: ["grobnak" + f for f in rng.sample(forms, 3)]  # made-up insults
    toxic = [" ".join([*plain(), *insults(), *plain()]) for _ in range(20)]
    clean = [" ".join(plain()) for _ in range(80)]
    model = toxicity.train_toxicity(toxic + clean, [1] * 20 + [0] * 80)
    scores = model.scores(["you grobnakuzz grobnakyp " + clean[0], clean[1], "grob " + clean[2]])
    assert scores[0] > 0.5 and scores[1] < 0.5 and scores[2] < 0.5
    copies = toxicity.learn_terms([toxic[0]] * 20 + clean, np.array([1] * 20 + [0] * 80))
    assert copies == []


def test_terms_of_any_script():
    rng = random.Random(9)
    automaton = toxicity.build_automaton([chr(0x4E00 + 2 * k) + chr(0x4E01 + 2 * k) for k in range(300)])  # 600 letters
    assert [found for *_, found in toxicity.find_terms(automaton, [chr(0x4E00 + 400) + chr(0x4E01 + 400)])] == [2 * 200]
    plain = lambda: ["".join(rng.choices(["ता", "रे", "मि", "सो", "लु"], k=3)) for _ in range(30)]
    insult = "ग्रोब्नाकि"  # made up; it has marks that combine with letters
    toxic, clean = ([" ".join([*plain(), *extra, *plain()]) for _ in range(60)] for extra in ([insult], []))
    scores = toxicity.train_toxicity(toxic + clean, [1] * 60 + [0] * 60).scores([f"{insult} {clean[0]}", clean[1]])
    assert scores[0] > 0.5 > scores[1]


def test_models_without_documents_to_learn_from(spark, texts):
    none, rows = texts([]).withColumn("lang", F.lit("en")), texts(["some words", None])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    net = language_id.learn_languages(none)
    assert [(r.lang_pred, r.score) for r in language_id.identify_languages(rows, net).collect()] == [("und", 0.0)] * 2
    assert [r.score for r in quality.score_quality(rows, quality.learn_quality(none, labels)).collect()] == [0.5] * 2
    assert max(r.score for r in toxicity.score_toxicity(rows, toxicity.learn_toxicity(none, labels)).collect()) < 0.01
    assert language_id.identify_languages(none, net).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_toxic_texts_of_every_language_are_found(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    known = known.join(spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1"), "doc_id")
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(known, "doc_id")
    shares = {r.lang: r.share for r in found.groupBy("lang").agg(F.avg("predicted").alias("share")).collect()}
    assert {"en", "es", "fr"} <= shares.keys() and min(shares.values()) > 0.8, shares
