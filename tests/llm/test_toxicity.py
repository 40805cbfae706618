"""Test the string-kernel SVM toxicity classifier. All sentences and insults are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.helpers import assert_rows_equal, make_dataframe, save_tables
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from wardlake.llm import jobs, toxicity
from wardlake.llm.string_kernel import KernelSVM, SubsequenceKernel
from wardlake.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from wardlake.sources.datasets import read_table

INSULTS = ["numbskull", "blockhead", "nitwit"]
CLEAN_WORDS = [
    *generate_text(1, 400).split(),
    "number",
    "skill",
    "block",
    "ahead",
    "with",
]


def encode_utf32(words: list[str]) -> pa.Array:
    return pa.array([word.encode("utf-32-le") for word in words])


def reference_kernel(left_word: str, right_word: str) -> float:
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for indices in (
            indices
            for length in (3, 4)
            for indices in combinations(range(len(padded)), length)
        ):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.7**gaps
        return weights

    left = extract_features(left_word)
    right = extract_features(right_word)
    return sum(left[feature] * right[feature] for feature in left) / (
        math.hypot(*left.values()) * math.hypot(*right.values())
    )


def test_kernel_and_svm_margins_match_brute_force_reference():
    words = ["a", "nitwit", "nitxwit", "banana", "bandana", "明天明天"]
    landmarks = ["nitwit", "banana", "明天"]
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    assert SubsequenceKernel().matrix(
        encode_utf32(words), encode_utf32(landmarks)
    ) == pytest.approx(expected, abs=1e-6)
    svm = KernelSVM(
        SubsequenceKernel(), encode_utf32(landmarks), np.array([2.0, -1.0, 0.5]), -0.25
    )
    assert svm.margin_function()(encode_utf32(words)) == pytest.approx(
        expected @ svm.coefficients - 0.25, abs=1e-6
    )


@pytest.fixture(scope="module")
def sentences(spark):
    rng = random.Random(0)
    rows = [(None, 1), ("unlabelled nitwit", None)]
    for i in range(900):
        words = rng.choices(CLEAN_WORDS, k=8) + [rng.choice(INSULTS)] * (i % 6 == 0)
        rows.append((" ".join(rng.sample(words, len(words))) + ".", int(i % 6 == 0)))
    return make_dataframe(spark, rows, "text string, toxic int")


@pytest.fixture(scope="module")
def model(sentences):
    return train_toxicity(sentences, TrainingConfig(landmarks=128))


def test_detects_obfuscated_insults_in_texts_of_any_length(spark, model):
    filler = " ".join(random.Random(1).choices(CLEAN_WORDS, k=50_000))
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nitwiit",
        "nitxwit",
        "numbskuull",
        "block-head",
        "blckhead",
    ]
    texts = [
        *(f"with {insult} ahead" for insult in obfuscated),
        f"{filler} nitwit",
        filler,
        "Block ahead, with skill.",
    ]
    scored = (
        score_toxicity(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1] * 9 + [0] * 2


def test_detects_insults_split_by_spaces(spark, model):
    split_insults = [
        f"{insult[:i]} {insult[i:]}"
        for insult in INSULTS
        for i in range(1, len(insult))
    ]
    texts = [
        f"with {insult} ahead"
        for insult in (*split_insults, "ni tw it", "nu mb sk ul l")
    ]
    assert (
        score_toxicity(documents(spark, list(enumerate(texts))), model)
        .filter("predicted = 0")
        .collect()
        == []
    )


def test_learns_toxic_phrases_without_flagging_benign_word_sequences(spark):
    rng = random.Random(2)
    phrases = ["pond scum", "waste of space"]
    benign_words = [*CLEAN_WORDS[:40], *" ".join(phrases).split(), "ni tw it"]
    rows = []
    for i in range(900):
        words = rng.sample(benign_words, 8) + [rng.choice([*phrases, "nitwit"])] * (
            i % 4 == 0
        )
        rows.append((" ".join(rng.sample(words, len(words))) + ".", int(i % 4 == 0)))
    model = train_toxicity(
        make_dataframe(spark, rows, "text string, toxic int"),
        TrainingConfig(landmarks=128),
    )
    texts = [
        "such pond scum",
        "a waste of space",
        "nitwit",
        "scum of pond",
        "a pond. Scum",
        "space waste",
        "ni tw it",
    ]
    scored = (
        score_toxicity(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1] * 3 + [0] * 4


def test_edge_case_rows_are_scored_and_preserved(spark, odd_docs, no_docs, model):
    scored = score_toxicity(odd_docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.text for row in scored if row.score == 0} == {
        None,
        "",
        " \t\r\n\v\f",
        "12 34 !?",
    }
    short_rows = [row for row in EDGE_CASE_ROWS if row[0] != 6]
    assert_rows_equal(
        drop_toxic(documents(spark, [*short_rows, (7, "nitwit")]), model),
        documents(spark, short_rows),
    )
    assert drop_toxic(no_docs, model).isEmpty()


@pytest.mark.parametrize("usable", ["toxic = 0", "toxic = 1", "false"])
def test_flags_nothing_unless_trained_on_both_classes(sentences, usable):
    assert (
        score_toxicity(sentences, train_toxicity(sentences.filter(usable)))
        .filter("predicted = 1")
        .isEmpty()
    )


def test_training_sample_respects_limits_regardless_of_partitioning(sentences):
    labelled = sentences.dropna().withColumn("toxic", col("toxic") == 1)
    config = TrainingConfig(max_texts=100, max_bytes=5500)
    sample = toxicity._sample_training_texts(labelled.union(labelled), config)
    assert sample == toxicity._sample_training_texts(labelled.repartition(5), config)
    totals = (
        sample.group_by("toxic")
        .aggregate([("size", "count"), ("size", "sum")])
        .sort_by("toxic")
        .to_pydict()
    )
    assert (
        totals["size_count"][0] == 100 > totals["size_count"][1]
        and max(totals["size_sum"]) <= 5500
    )


def test_held_out_documents_are_scored_without_label_leakage(
    spark, data_root, tmp_path
):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    scores = jobs.toxicity_scores(
        spark, save_tables(tmp_path, documents=docs, labels=flipped)
    )
    held_out = scores.join(labels, "doc_id").filter("held_out").collect()
    assert mean(row.predicted for row in held_out if row.toxic) >= 0.85
    assert mean(row.predicted for row in held_out if not row.toxic) <= 0.01


def test_learns_from_small_training_set(spark):
    templates = [
        "you are a {}",
        "what a {} they are",
        "that {} again",
        "go away, {}",
        "{} of the year",
    ]
    word_labels = dict.fromkeys(INSULTS, 1) | dict.fromkeys(
        ["friend", "genius", "neighbour"], 0
    )
    rows = [
        (template.format(word), label)
        for template in templates
        for word, label in word_labels.items()
    ]
    model = train_toxicity(make_dataframe(spark, rows, "text string, toxic int"))
    scored = score_toxicity(
        documents(spark, [(1, "such a nitwiit"), (0, "such a friend")]), model
    )
    assert_rows_equal(scored.select("doc_id", "predicted"), [(1, 1), (0, 0)])
