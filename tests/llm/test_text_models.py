"""Toxicity, quality and language models on held-out rows, and their odd inputs.

All texts with insults or disguised spelling are made up for the tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import attention, jobs, language, quality, toxicity
from dimforge.llm.deobfuscate import CharacterModel, count_trigrams, plain_word, spaced_words
from dimforge.llm.pieces import PieceModel

ODD = [(1, None), (1, None), (2, ""), (3, " \n\t "), (4, "123 ... 456"), (None, "the word"), (5, "word " * 60_000), (6, "x" * 100_000)]
ODD_FIELDS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def odd_rows(spark):
    return spark.createDataFrame([(i, t, 0.5) for i, t in ODD], f"{ODD_FIELDS}, score double")


def test_disguised_words_are_restored():
    words = dict.fromkeys("the idiot stupid trash of loser and with on in that was moron letters".split(), 50)
    model = CharacterModel(count_trigrams(words))
    for written, meant in [("1d10t", "idiot"), ("stuuuupid", "stupid"), ("tr@sh", "trash"), ("l0s3r!!", "loser"), ("$tupid", "stupid"), ("letters", "letters")]:
        assert plain_word(written, model) == meant
    assert spaced_words("what an i d i o t he was", model) == ["idiot"]
    assert spaced_words("a b or c", model) == []


def test_every_disguise_that_the_lattice_covers_is_restored():
    words = dict.fromkeys("the idiot stupid trash of loser and with shit ass dumb was moron letters all good".split(), 50)
    model = CharacterModel(count_trigrams(words))
    for written, meant in [("1d107", "idiot"), ("sh!+", "shit"), ("a$$", "ass"), ("l" + "o" * 60 + "ser", "loser"), ("idioot", "idiot"), ("letters", "letters"), ("класс", "класс")]:
        assert plain_word(written, model) == meant
    for written, meant in [("an a s s here", "ass"), ("so d u m b.", "dumb"), ("he (i d i o t) was", "idiot")]:
        assert spaced_words(written, model) == [meant]


def test_insults_are_found_anywhere_in_a_token():
    model = CharacterModel(count_trigrams(dict.fromkeys("total idiot said idiota".split(), 50)))
    lexicon = toxicity.Lexicon({"idiot": (50, 0), "笨蛋": (50, 0)}, 100, 100, model)
    for text in ["total-idiot", "said—idiot", "¡idiota!", "你真的是一个大笨蛋啊"]:
        assert lexicon.hits(text)[0] > toxicity.LEAST_SCORE and lexicon.hits(text)[1] == 0
    assert "笨蛋啊" in {s for w in toxicity.words_in("你真的是一个大笨蛋啊", model) for s in toxicity.stems(w)}


def test_toxicity_on_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.score_toxicity(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.93
    assert rows.predicted[rows.toxic == 0].mean() < 0.05


def test_toxicity_of_odd_rows(spark):
    documents = odd_rows(spark)
    model = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    scored = toxicity.score_documents(documents, model)
    assert scored.columns == ["doc_id", "score"] and scored.count() == len(ODD)
    assert {r.score for r in scored.collect()} == {0.5}
    assert toxicity.drop_toxic(documents, model, threshold=0.6).columns == documents.columns
    assert toxicity.score_documents(documents.limit(0), model).count() == 0


def test_quality_on_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = jobs.score_quality(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_quality_of_odd_rows(spark):
    documents = odd_rows(spark)
    model = quality.fit(documents, spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1), (3, None)], "doc_id long, quality int"))
    scores = [r.score for r in quality.score_documents(documents, model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(3)
    x, starts, y = rng.normal(size=(12, 4)), np.array([0, 3, 4, 9]), np.array([1.0, 0.0, 0.0, 1.0])
    w = {"encode": rng.normal(size=(4, 5)), "encode_0": rng.normal(size=5), "view": rng.normal(size=(5, 3)), "gate": rng.normal(size=(5, 3)), "attend": rng.normal(size=3), "out": rng.normal(size=5), "out_0": rng.normal(size=1)}

    def loss():
        p = attention._forward(x, starts, w)["p"]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    for name, gradient in attention._gradients(x, starts, y, w).items():
        flat, at = w[name].reshape(-1), 0
        before = flat[at]
        flat[at] = before + 1e-6
        high = loss()
        flat[at] = before - 1e-6
        assert gradient.reshape(-1)[at] == pytest.approx((high - loss()) / 2e-6, abs=1e-6)
        flat[at] = before


def test_forward_sum_equals_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba"]
    p = np.array([[0.1], [0.2], [0.3], [0.15], [0.25]])
    value = dict(zip(pieces, p[:, 0], strict=True))

    def total(word):
        return 1.0 if not word else sum(value[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in value)

    words = ["a", "ab", "aba", "babab", "abaab"]
    assert np.exp(PieceModel(pieces, p).log_probabilities(words)[:, 0]) == pytest.approx([total(w) for w in words])
    counts = PieceModel(pieces, p).expected_counts(["ab"], np.ones((1, 1)))[:, 0]
    assert counts == pytest.approx([0.02 / 0.32, 0.02 / 0.32, 0.3 / 0.32, 0, 0])


def test_language_on_held_out_documents(spark, tables):
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = jobs.identify_languages(spark, tables).join(truth, "doc_id").where("held_out")
    assert rows.where(F.col("lang") == F.col("lang_pred")).count() > 0.98 * rows.count()


def test_language_of_odd_rows(spark):
    known = spark.createDataFrame([("the word and the letter", "en"), ("das Wort und der Brief", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language.fit(known, jobs.vocabulary_file(jobs.LANGUAGE_VOCABULARY))
    found = [(r.doc_id, r.lang_pred) for r in language.identify(odd_rows(spark), model).collect()]
    assert found[:5] == [(1, "und"), (1, "und"), (2, "und"), (3, "und"), (4, "und")]
    assert {name for _, name in found[5:]} <= {"en", "de"}
    assert language.keep_identified(odd_rows(spark), model, least_score=0.0).count() == 3
    nothing = language.fit(known.limit(0), jobs.vocabulary_file(jobs.LANGUAGE_VOCABULARY))
    assert {r.lang_pred for r in language.identify(odd_rows(spark), nothing).collect()} == {"und"}


def test_fractions_and_roman_numerals_are_no_letters():
    assert not language.words_of("½ ² Ⅷ 7_")
    assert language.words_of("m² Été") == {"m": 1, "été": 1}
