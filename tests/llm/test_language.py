import numpy as np
import pytest

from cartloom.llm import language, queries
from cartloom.storage.tables import create_local_relation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
)

ALPHABETS = {
    "aa": "abcdef",
    "bb": "defghi",
    "cc": "jklmno",
    "el": "αβγδεζ",
    "ja": "あいうえおか",
    "ru": "абвгде",
}


@pytest.mark.parametrize("count", [4, 5, 12, 100])
def test_decode_corrects_single_bit_error(count):
    codebook = language.codewords(count)
    model = language.LanguageModel(
        tuple(map(str, range(count))), codebook, np.zeros(0), np.ones(codebook.shape)
    )
    for bit in range(codebook.shape[1]):
        margins = 3.0 * codebook
        margins[:, bit] *= -1
        assert model.decode(margins).argmax(axis=1).tolist() == list(range(count))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).join(
        queries.read_corpus(spark, sample_dir), "doc_id"
    )
    held_out = (
        predictions_df.where("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert (
        sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out) > 100
    )
    assert all(0 <= row.score <= 1 for row in held_out)


def test_uses_full_text_scores_mixed_text_lower_and_flags_non_alphabetic_text(spark):
    examples = [
        (generate_text(i, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(12)
    ]
    examples += [
        (None, "aa"),
        ("123", "none"),
        (generate_text(0, 40), None),
        examples[0],
    ]
    model = language.fit(
        with_colliding_columns(
            create_local_relation(spark, examples, "text string, lang string")
        ),
        10,
        steps=30,
    )
    assert model.languages == tuple(ALPHABETS)

    monolingual_texts = [
        generate_text(77, 8, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    mostly_greek_text = f"{generate_text(1, 2000, ALPHABETS['ru'])} {generate_text(1, 20_000, ALPHABETS['el'])}"
    evenly_mixed_text = f"{generate_text(1, 500, ALPHABETS['ru'])} {generate_text(1, 500, ALPHABETS['el'])}"
    predictions = language.identify_language(
        with_colliding_columns(
            documents(
                spark,
                [
                    *monolingual_texts,
                    mostly_greek_text,
                    evenly_mixed_text,
                    *EDGE_CASE_TEXTS,
                ],
            )
        ),
        model,
    ).collect()
    assert [(row.lang_pred, row.ambiguous) for row in predictions[:7]] == [
        (lang, False) for lang in [*ALPHABETS, "el"]
    ]
    assert (
        predictions[7].lang_pred in ("el", "ru")
        and predictions[7].score < predictions[6].score
    )
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS]
    assert [
        (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
        for row in predictions[8:]
    ] == has_no_letters


@pytest.mark.parametrize(
    "filler", ["'abc def'", "string(id)"], ids=["copies", "letterless"]
)
def test_duplicates_and_non_alphabetic_texts_do_not_affect_training_sample(
    spark, filler
):
    examples = [
        (generate_text(i, 20, ALPHABETS[lang]), lang)
        for lang in ("aa", "cc")
        for i in range(30)
    ]
    baseline_df = create_local_relation(
        spark, [*examples, ("abc def", "aa")], "text string, lang string"
    )
    noisy_df = baseline_df.union(spark.range(50_000).selectExpr(filler, "'aa'"))
    expected, actual = (language.fit(df, 10, steps=5) for df in (baseline_df, noisy_df))
    assert actual.languages == ("aa", "cc") and np.array_equal(
        actual.weights, expected.weights
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    model = language.fit(documents(spark, []))
    assert (
        language.identify_language(documents(spark, ["some words"]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert language.identify_language(documents(spark, []), model).collect() == []
