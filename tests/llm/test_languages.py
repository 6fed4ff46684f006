import zlib

import pytest

from routehealth.llm.languages import fit_language_model, identify_languages
from routehealth.llm.queries import read_corpus_table, document_languages
from tests.helpers import make_df, tuples
from tests.llm.corpus import make_documents, generate_text, with_colliding_columns

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka lo mi ne ru sa".split(),
    "bb": "sch ung ver tz ei ße".split(),
    "cc": "до ра ми ну ке то".split(),
}


def generate_language_text(lang, num_words, seed=1):
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, generate_language_text(lang, 2000, seed=0)) for lang in SYLLABLES]
    rows += [(None, "unlabelled"), ("empty", None), ("digits", "123")]
    return fit_language_model(
        with_colliding_columns(make_df(spark, rows, "lang string, text string"))
    )


def test_recovers_mixture_proportions_and_ignores_single_outlier_word(spark, model):
    word_counts = [
        {"aa": 700, "bb": 300},
        {"cc": 50, "bb": 30, "aa": 20},
        {"bb": 99, "cc": 1},
    ]
    texts = [
        " ".join(generate_language_text(*lang_count) for lang_count in counts.items())
        for counts in word_counts
    ]
    predictions = sorted(
        identify_languages(make_documents(spark, enumerate(texts)), model).collect()
    )
    assert [dict(row.mixture) for row in predictions] == [
        pytest.approx({"aa": 0.7, "bb": 0.3}, abs=0.02),
        pytest.approx({"cc": 0.5, "bb": 0.3, "aa": 0.2}, abs=0.02),
        {"bb": 1.0},
    ]
    assert [row.lang_pred for row in predictions] == ["aa", "cc", "bb"]
    assert [row.score for row in predictions] == pytest.approx(
        [0.7, 0.5, 1.0], abs=0.02
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(SYLLABLES)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € …"),
        (4, generate_language_text("cc", 100_000)),
        (None, "KALOMI"),
    ]
    rows += [(5, "verschung")] * 2
    predictions_df = identify_languages(make_documents(spark, rows), model)
    assert tuples(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score, 1)")
    ) == [
        *[(None, "aa", 1), (1, "und", 0), (2, "und", 0), (3, "und", 0), (4, "cc", 1)],
        *[(5, "bb", 1), (5, "bb", 1)],
    ]
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_handles_empty_training_set_and_tied_languages(spark):
    docs_df = make_documents(spark, [(1, "word")])
    for training_rows, expected in [
        ([], ("und", 0)),
        ([("y", "word"), ("x", "word")], ("x", 0.5)),
    ]:
        fitted_model = fit_language_model(
            make_df(spark, training_rows, "lang string, text string")
        )
        assert tuples(
            identify_languages(docs_df, fitted_model), "lang_pred", "score"
        ) == [expected]


def test_held_out_accuracy(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = document_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100
