"""Language identification by its accuracy on made-up languages that it did not learn from."""

from __future__ import annotations

import random

import numpy as np

from basketry.llm.language_id import _calibrated, fit, identify

ROW = "doc_id long, text string, lang string, score string"  # an extra column named like a result
SYLLABLES = {"aa": "ka lo mi ta ne su".split(), "bb": "ška žu ře dlo vý ost".split(), "cc": "ung sch ein der icht ka".split()}


def _texts(seed, n):
    rng = random.Random(seed)
    word = lambda s: "".join(rng.choice(s) for _ in range(rng.randint(1, 4)))
    return [(i, " ".join(word(SYLLABLES[lang]) for _ in range(rng.randint(4, 60))), lang, "clash")
            for i in range(n) for lang in [rng.choice(list(SYLLABLES))]]


def test_languages_of_texts_not_learned_from(spark):
    known = _texts(1, 400) + [(None, None, "aa", None), (1, "no language here", None, None), (1, "12 34", "bb", None)]
    copies = [(9, "ka lo ka", "aa", None)] * 300
    model = fit(spark.createDataFrame(known + copies, ROW), most_texts=250)
    assert model.languages == ["aa", "bb", "cc"]
    new = _texts(2, 500)
    got = {r.doc_id: r for r in identify(spark.createDataFrame(new, ROW), model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang, _ in new]
    assert len(got) == 500 and np.mean(right) > 0.98
    assert abs(np.mean([r.score for r in got.values()]) - np.mean(right)) < 0.05


def test_texts_without_letters_are_unknown_and_long_ones_are_read_whole(spark):
    model = fit(spark.createDataFrame(_texts(1, 300), ROW))
    long = "ka " * 50_000 + "ška žu ře dlo vý ost " * 50_000
    rows = [(1, None, None, None), (2, "", None, None), (3, "12 #!", None, None), (None, "lo mi ta", None, None), (5, long, "aa", None),
            (5, long, "aa", None), (6, "中文", None, None)]
    got = identify(spark.createDataFrame(rows, ROW), model).collect()
    assert [(r.lang_pred, r.score, r.sure) for r in got[:3]] == [("und", 0.0, False)] * 3
    assert [r.lang_pred for r in got[3:6]] == ["aa", "bb", "bb"] and got[6].lang_pred in model.languages


def test_without_anything_to_learn_from_all_is_unknown(spark):
    empty = spark.createDataFrame([], ROW)
    model = fit(empty)
    assert identify(empty, model).count() == 0
    assert tuple(identify(spark.createDataFrame([(1, "ka", "aa", None)], ROW), model).first()) == (1, "und", 0.0, False)


def test_scores_below_which_predictions_fail_are_rejected():
    guesses = np.array([[9.0, 0], [0, 8.0], [7.0, 0], [0.5, 0], [0.4, 0]])
    _, trusted = _calibrated(guesses, np.array([0, 1, 0, 1, 1]), right=0.99)
    temperature, least = _calibrated(guesses, np.array([0, 1, 0, 0, 0]), right=0.99)
    assert 0.5 < trusted < 1 and least == 0 and temperature < 1
