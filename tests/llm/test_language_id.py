"""Held-out accuracy on invented languages, and texts without letters."""

import random

from reelstat.llm.language_id import fit_language_model, identify_language


def invented(rng, sounds, n):
    """Prose of an invented language: words made of its own syllables."""
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    sounds = {"aa": ["th", "er", "on", "an"], "bb": ["en", "er", "ch", "ei"], "cc": ["ou", "é", "que", "on"]}
    rows = [(i, invented(rng, sounds[lang], rng.randint(5, 80)), lang) for i in range(300) for lang in sounds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 5 > 0"), per_language=100)
    got = identify_language(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.98 * len(got)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_texts_without_letters_are_unknown(spark, documents, no_documents):
    model = fit_language_model(documents)
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 ²! \n", "x"), ("a\nb", "x"), ("é", None)], "text string, score string")
    got = identify_language(odd, model).collect()
    assert [r["lang_pred"] for r in got] == ["und"] * 3 + ["en"] * 2
    assert identify_language(no_documents, model).count() == 0
    none = fit_language_model(no_documents)
    assert {r["lang_pred"] for r in identify_language(odd, none).collect()} == {"und"}
