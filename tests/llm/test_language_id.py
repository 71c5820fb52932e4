"""Test language identification against exact n-gram naive Bayes and on held-out documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import collect_by_doc_id, make_documents_df
from tests.support import make_df
from tillhouse.llm import language_id
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.queries import document_languages, read_table

# Training examples for two synthetic languages.
LABELLED = [
    ("aba abba, baé", "aa"),
    *[("Aba bab", "aa")] * 2,
    ("ÉCO cob 12 coco", "cc"),
]


def train(spark, rows):
    return train_language_model(make_df(spark, rows, "text string, lang string"))


def ngrams(text: str) -> list[str]:
    normalised = "^^" + "".join(
        f"{word} " for word in re.findall("[a-zé]+", text.lower())
    )
    return [
        normalised[end - n : end]
        for end in range(3, len(normalised) + 1)
        for n in (1, 2, 3)
    ]


def brute_force(text: str) -> tuple[str, float]:
    vocabulary = {gram for train_text, _ in LABELLED for gram in ngrams(train_text)}
    joint = {}
    for label, num_docs in Counter(lang for _, lang in LABELLED).items():
        counts = Counter(
            gram
            for train_text, lang in LABELLED
            if lang == label
            for gram in ngrams(train_text)
        )
        smoothed_total = counts.total() + 0.1 * len(vocabulary)
        joint[label] = num_docs * math.prod(
            (counts[g] + 0.1) / smoothed_total for g in ngrams(text) if g in vocabulary
        )
    best_label = max(joint, key=joint.get)
    return best_label, pytest.approx(joint[best_label] / sum(joint.values()), rel=1e-4)


def test_posteriors_match_brute_force(spark):
    model = train(spark, [*LABELLED, (None, "zz"), ("123", "zz"), ("coco", None)])
    texts = ["b", "É", "cab", "abco ob", "xyz", "bo, ba!"]
    predictions_df = identify_languages(
        make_documents_df(spark, texts, "score", "LANG_PRED"), model
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "score") == list(
        map(brute_force, texts)
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(spark):
    texts = [None, "", "12 -- 📦", "aba " * 100_000 + "coco " * 400_000]
    predictions_df = identify_languages(
        make_documents_df(spark, texts), train(spark, LABELLED)
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "score") == [
        *[("und", 0)] * 3,
        ("cc", 1),
    ]


def test_breaks_ties_alphabetically(spark):
    model = train(spark, [("same", "yy"), ("same", "xx")])
    predictions_df = identify_languages(make_documents_df(spark, ["same"]), model)
    assert collect_by_doc_id(predictions_df, "lang_pred", "score") == [("xx", 0.5)]


def test_handles_empty_inputs(spark):
    model = train(spark, [])
    assert collect_by_doc_id(
        identify_languages(make_documents_df(spark, ["aba"]), model), "lang_pred"
    ) == ["und"]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train(spark, LABELLED)


def test_held_out_accuracy(spark, sample_folder):
    labels_df = read_table(spark, sample_folder, "documents").select("doc_id", "lang")
    held_out_df = document_languages(spark, sample_folder).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows) > 100
