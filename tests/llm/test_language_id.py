"""Test rank-order n-gram profiles against a pure-Python reference implementation, using synthetic languages."""

from collections import Counter
from itertools import groupby
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.helpers import assert_rows_equal, make_dataframe, save_tables
from tests.llm.samples import LONG_TEXT, documents, generate_text
from wardlake.llm import jobs
from wardlake.llm.language_id import identify_languages, keep_languages, learn_profiles
from wardlake.sources.datasets import read_table

ALPHABETS = {"soft": "aeioulmn", "hard": "aéüßkpt"}
TRAINING_ROWS = [
    (generate_text(seed, 300, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(3)
]


def reference_profile(text: str, size: int) -> list[str]:
    words = (
        f"_{''.join(chars)}_"
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    )
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {"_"}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


@pytest.fixture(scope="module")
def profiles(scattered):
    rows = [
        *TRAINING_ROWS,
        (None, "soft"),
        ("no label", None),
        ("123", "letterless"),
        (LONG_TEXT, "long"),
    ]
    return learn_profiles(
        make_dataframe(scattered, rows, "text string, lang string").repartition(3),
        profile_size=400,
    )


def test_profiles_rank_ngrams_across_all_texts_per_language(profiles):
    texts = {
        lang: " ".join(text for text, label in TRAINING_ROWS if label == lang)
        for lang in ALPHABETS
    } | {"long": LONG_TEXT}
    assert profiles == {
        lang: reference_profile(text, 400) for lang, text in texts.items()
    }


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    texts = [
        *(
            generate_text(seed, 1 + seed % 40, "aeioulmnéüßkpt"[seed % 9 :]).title()
            for seed in range(700)
        ),
        LONG_TEXT,
        "qqq",
    ]

    def predict_language(text: str) -> tuple[str, float]:
        doc_profile = reference_profile(text, 300)
        ranks_by_lang = {
            lang: {ngram: rank for rank, ngram in enumerate(profile)}
            for lang, profile in profiles.items()
        }
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 400
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ranks in ranks_by_lang.items()
        )
        return lang, pytest.approx(1 - distance / (400 * len(doc_profile)))

    predictions = (
        identify_languages(documents(spark, list(enumerate(texts)), 1), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == list(
        map(predict_language, texts)
    )


def test_texts_without_letters_are_undetermined_and_rejected(
    odd_docs, no_docs, profiles
):
    predictions = identify_languages(odd_docs, profiles)
    assert_rows_equal(
        predictions.filter("lang_pred = 'und'").select("doc_id", "score"),
        [(n, 0.0) for n in (1, 2, 3, 4, None)],
    )
    assert_rows_equal(
        keep_languages(odd_docs, profiles, min_score=0.1),
        odd_docs.filter(col("text").rlike("[a-z]")),
    )
    assert keep_languages(
        odd_docs.filter("doc_id = 6"), profiles, wanted=["soft"]
    ).isEmpty()
    assert identify_languages(no_docs, profiles).isEmpty()


def test_texts_in_an_unknown_language_are_rejected(spark, profiles):
    texts = [
        generate_text(9, 30, alphabet)
        for alphabet in (ALPHABETS["hard"], "жшщяю", "qxzjvwya")
    ]
    assert_rows_equal(
        keep_languages(documents(spark, list(enumerate(texts))), profiles).select(
            "doc_id"
        ),
        [(0,)],
    )


def test_all_documents_are_undetermined_and_kept_without_labels(odd_docs):
    profiles = learn_profiles(odd_docs.withColumn("lang", lit(None)))
    assert_rows_equal(
        identify_languages(odd_docs, profiles).select("lang_pred", "score").distinct(),
        [("und", 0.0)],
    )
    assert_rows_equal(keep_languages(odd_docs, profiles), odd_docs)


def test_held_out_documents_are_identified_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = read_table(spark, data_dir, "documents")
    masked_docs = docs.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 3 = 1, 'leaked', lang)")
    )
    predictions = (
        jobs.document_languages(spark, save_tables(tmp_path, documents=masked_docs))
        .join(docs, "doc_id")
        .collect()
    )
    assert len(predictions) == docs.count()
    assert (
        mean(row.lang_pred == row.lang for row in predictions if row.held_out) >= 0.95
    )
