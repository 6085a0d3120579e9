"""Tests for the language and toxicity classifiers. All languages and insults are synthetic."""

import random

import pytest

from barframe.llm import saved_models
from barframe.llm.language import train_language_model
from barframe.llm.toxicity import train_toxicity_model
from barframe.sources.literals import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

INSULTS = ("grubwit", "flooze", "sqwamp")
# The last language uses two scripts, which a single centroid could not represent.
LANGUAGE_SYLLABLES = [
    ("aa", ("ba", "ko", "ri", "mu", "tel")),
    ("bb", ("sch", "ung", "ei", "pf", "ri")),
    ("cc", ("zo", "vy", "xa", "qi", "ju")),
    ("cc", ("до", "жи", "ла", "ну", "ше")),
]


def _make_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id BIGINT, toxic INT")


def _make_comment(seed, is_toxic):
    rng = random.Random(seed)
    words = random_text(seed, 20 + seed % 200).split()
    for _ in range(2 * is_toxic):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "!"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [(i, _make_comment(i, i % 8 == 0)) for i in range(600)] + [
        (None, "no id"),
        (600, None),
    ] * 2
    labels = [(i, int(i % 8 == 0)) for i in range(600)] * 2 + [
        (None, 1),
        (1, None),
        (600, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "toxic", "id")
    return train_toxicity_model(
        docs, _make_labels_df(spark, labels), max_training_rows=500
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (
            i,
            random_text(i, 60, LANGUAGE_SYLLABLES[i % 4][1]),
            LANGUAGE_SYLLABLES[i % 4][0],
        )
        for i in range(800)
    ]
    rows += [(None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None)]
    rows += [(3, "hhh hhhh", "hh")] * 500
    docs = with_conflicting_columns(documents(spark, rows), "rank", "vector")
    return train_language_model(docs, max_rows_per_language=40)


def test_toxicity_classifies_unseen_comments(spark, toxicity):
    docs = documents(
        spark, [(i, _make_comment(i, i % 2).upper()) for i in range(1000, 1200)]
    )
    rows = toxicity.score(docs).collect()
    assert sum((row.score >= 0.5) == row.doc_id % 2 for row in rows) >= 196


def test_toxicity_handles_edge_cases_and_insults_at_end_of_long_text(spark, toxicity):
    long_text = random_text(0, 50_000)
    texts = [
        None,
        "",
        "?!",
        "grubwit",
        "grubwit",
        long_text,
        f"{long_text} {' '.join(INSULTS * 200)}",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "score")
    rows = toxicity.score(docs).orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in rows] == [False] * 3 + [True, True, False, True]
    assert 0 < rows[0].score == rows[1].score and rows[3].score == rows[4].score <= 1
    assert_extra_columns_preserved(rows)
    assert toxicity.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(1, 0)], 0, 0.1), ([(1, 1)], 0.9, 1)]
)
def test_toxicity_trains_with_fewer_than_two_classes(spark, labels, low, high):
    docs = documents(spark, [(1, "some text")])
    (row,) = (
        train_toxicity_model(docs, _make_labels_df(spark, labels)).score(docs).collect()
    )
    assert low <= row.score <= high


def test_detects_language_of_unseen_texts_in_either_script(spark, languages):
    rows = [
        (i, random_text(i, 25, LANGUAGE_SYLLABLES[i % 4][1]), "misleading")
        for i in range(1000, 1200)
    ]
    for row in languages.predict(documents(spark, rows)).collect():
        assert row.language == row.nearest_lang == LANGUAGE_SYLLABLES[row.doc_id % 4][0]
        assert 0.8 < row.score <= 1
    assert set(languages.languages) == {"aa", "bb", "cc", "hh"}


def test_language_is_undetermined_for_dissimilar_texts_and_texts_without_letters(
    spark, languages
):
    digit_prefixed_text = "1 " * 500_000 + random_text(0, 50, LANGUAGE_SYLLABLES[1][1])
    texts = [
        None,
        "",
        "12 😀 ́",
        "αβγ δεζ ηθι κλμ ba",
        digit_prefixed_text,
        digit_prefixed_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "match"
    )
    rows = languages.predict(docs).orderBy("doc_id").collect()
    assert [row.language for row in rows] == ["und"] * 4 + ["bb"] * 2
    assert [(row.nearest_lang, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].nearest_lang == "aa" and rows[4].score == rows[5].score
    assert_extra_columns_preserved(rows)
    assert languages.predict(documents(spark, [])).collect() == []


def test_rejects_unknown_language_but_accepts_short_text(spark, languages):
    unknown_language_text = random_text(0, 200, ("fa", "we", "do", "lin", "ty"))
    docs = documents(
        spark,
        [(0, unknown_language_text), (1, random_text(0, 2, LANGUAGE_SYLLABLES[0][1]))],
    )
    assert [row.language for row in sorted(languages.predict(docs).collect())] == [
        "und",
        "aa",
    ]


def test_language_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    (row,) = model.predict(documents(spark, [(1, "words")])).collect()
    assert (row.nearest_lang, row.score, row.language) == ("und", 0, "und")


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )


def test_language_model_save_load_round_trip(spark, languages, tmp_path):
    docs = documents(
        spark,
        [(i, random_text(i, 25, LANGUAGE_SYLLABLES[i][1])) for i in range(4)]
        + [(4, None)],
    )
    path = str(tmp_path / "languages.npz")
    for model in (languages, train_language_model(documents(spark, []))):
        saved_models.save_language_model(spark, model, path)
        loaded_model = saved_models.load_language_model(spark, path)
        assert sorted(loaded_model.predict(docs).collect()) == sorted(
            model.predict(docs).collect()
        )


def test_toxicity_model_save_load_round_trip(spark, toxicity, tmp_path):
    docs = documents(
        spark, [(i, _make_comment(i, i % 2)) for i in range(4)] + [(4, None)]
    )
    path = str(tmp_path / "toxicity.npz")
    with pytest.raises(FileNotFoundError):
        saved_models.load_toxicity_model(spark, path)
    saved_models.save_toxicity_model(spark, toxicity, path)
    loaded_model = saved_models.load_toxicity_model(spark, path)
    assert sorted(loaded_model.score(docs).collect()) == sorted(
        toxicity.score(docs).collect()
    )
