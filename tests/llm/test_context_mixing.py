"""Test that the context mixing model is normalised and learns, and the word baseline is exact."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    random_words,
    words_of,
)
from tillhouse.llm import bit_mixer
from tillhouse.llm.bit_mixer import code_lengths, initial_parameters, predict
from tillhouse.llm.context_mixing import score_texts, train_mixing_model
from tillhouse.llm.word_baseline import count_words, score_documents

VOCABULARY = random_words(random.Random(1), 300)


def random_sentences(seed: int, count: int, num_words: int = 200) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(VOCABULARY, k=num_words)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    return train_mixing_model(
        make_documents_df(spark, [*random_sentences(2, 60), None]), table_bits=20
    )


def reference_code_length(model, text: str | None) -> float:
    """Compute the code length of a text in bits, processing one bit at a time."""
    data = b"\xff" * 4 + (text or "").encode().lower() + b"\xff"
    windows = [int.from_bytes(data[i : i + 5], "little") for i in range(len(data) - 4)]
    bits, log_odds, _, features = predict(model, np.array(windows, np.uint64))
    total_bits = 0.0
    for byte_pos in range(len(windows)):
        if byte_pos % bit_mixer.SEGMENT_BYTES == 0:
            adapted_weights = np.array([[1.0, 0.0]] * 8)
        if byte_pos % bit_mixer.BLOCK_BYTES == 0:
            weights = adapted_weights.copy()
        for bit_pos, bit in enumerate(bits[byte_pos]):
            inputs = np.array(
                [log_odds[byte_pos, bit_pos], features[1, byte_pos, bit_pos]]
            )
            prob_one = 1 / (1 + math.exp(-weights[bit_pos] @ inputs))
            total_bits -= math.log2(prob_one if bit else 1 - prob_one)
            adapted_weights[bit_pos] += (
                bit_mixer.ADAPTATION_RATE * (bit - prob_one) * inputs
            )
    return total_bits


def test_scores_match_bitwise_reference(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_sentences(3, 2, 30),
        *random_sentences(4, 1, 700),
    ]
    scored_df = score_texts(make_documents_df(spark, texts, "score"), model)
    for text, (score, bits_per_byte) in zip(
        texts, collect_by_doc_id(scored_df, "score", "bits_per_byte")
    ):
        bits = reference_code_length(model, text)
        assert score == pytest.approx(-bits * math.log10(2), rel=1e-3)
        assert bits_per_byte == pytest.approx(
            bits / (len((text or "").encode()) + 1), rel=1e-3
        )


@pytest.mark.parametrize("context", [b"abca", b"\xff\xff\xff\xff", b"?!?!"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    bits, log_odds, _, _ = predict(model, np.array(windows, np.uint64))
    probabilities = 1 / (1 + np.exp(-log_odds * (2 * bits - 1)))
    assert probabilities.prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


def test_training_reduces_held_out_loss_and_noise_has_higher_loss(model):
    def bits_per_byte(scorer, text: str) -> float:
        bits, symbol_counts = code_lengths(scorer, pa.array([text]))
        return bits[0] / symbol_counts[0]

    (held_out,), untrained = random_sentences(9, 1), replace(
        model, parameters=initial_parameters()
    )
    assert bits_per_byte(model, held_out) < 0.9 * bits_per_byte(untrained, held_out)
    assert (
        bits_per_byte(model, held_out) < 2 < 3 < bits_per_byte(model, make_long_text())
    )


def test_untrained_model_predicts_uniform_bits(spark):
    untrained = train_mixing_model(make_documents_df(spark, []), table_bits=10)
    assert collect_by_doc_id(
        score_texts(make_documents_df(spark, ["abc", None]), untrained), "bits_per_byte"
    ) == [8, 8]
    assert score_texts(make_documents_df(spark, []), untrained).isEmpty()


def test_context_counts_are_exact_and_zero_when_unseen(model):
    def extract_windows(text: str | None) -> list[bytes]:
        data = b"\xff" * 4 + (text or "").encode() + b"\xff"
        return [data[i : i + 5] for i in range(len(data) - 4)]

    counts = Counter(
        (window[4 - order : 4], f"{window[4]:08b}"[: bit_pos + 1])
        for text in [*random_sentences(2, 60), None]
        for window in extract_windows(text)
        for order in range(5)
        for bit_pos in range(8)
    )

    def log_odds(window: bytes, order: int, bit_pos: int) -> float:
        context = window[4 - order : 4]
        prefix = f"{window[4]:08b}"[:bit_pos]
        return math.log(
            (counts[context, prefix + "1"] + 0.4)
            / (counts[context, prefix + "0"] + 0.4)
        )

    windows = extract_windows(
        " ".join(
            [*random_sentences(6, 1, 40), *random_words(random.Random(7), 40, "abxyzé")]
        )
    )
    packed_windows = np.array(
        [int.from_bytes(window, "little") for window in windows], np.uint64
    )
    expected = [
        [
            [log_odds(window, order, bit_pos) for bit_pos in range(8)]
            for window in windows
        ]
        for order in range(5)
    ]
    np.testing.assert_allclose(
        predict(model, packed_windows).features[:5], expected, atol=1e-5
    )


@pytest.mark.parametrize("table_bits", [0, 10])
def test_scores_are_independent_of_broadcast_size(spark, model, table_bits):
    split_model = train_mixing_model(
        make_documents_df(spark, [*random_sentences(2, 60), None]), table_bits
    )
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, *random_sentences(8, 5), make_long_text()],
        "score",
        "part",
        "a.b",
    )
    scored_df, expected_df = (
        score_texts(docs.union(docs), scorer) for scorer in (split_model, model)
    )
    np.testing.assert_allclose(
        collect_by_doc_id(scored_df, "score", "bits_per_byte"),
        collect_by_doc_id(expected_df, "score", "bits_per_byte"),
        1e-6,
    )
    assert scored_df.dtypes == expected_df.dtypes
    assert collect_by_doc_id(scored_df, "text", "part", "`a.b`") == collect_by_doc_id(
        expected_df, "text", "part", "`a.b`"
    )
    assert score_texts(make_documents_df(spark, []), split_model).isEmpty()
    assert len(split_model.counts.grams) <= 2**table_bits < len(model.counts.grams)
    with pytest.raises(ValueError, match="not been fetched"):
        code_lengths(split_model, pa.array(["abc"]))


@pytest.mark.parametrize(
    ("trained", "broadcast_words"), [(0, 10), (12, 0), (12, 60), (12, 9999)]
)
def test_word_baseline_is_exact_for_any_broadcast_size(spark, trained, broadcast_words):
    texts = [*EDGE_CASE_TEXTS, "ONE one", *random_sentences(5, 8, 60), "unseen " * 3]
    counts = Counter(
        word for text in texts[:trained] for word in [*words_of(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected(text: str | None) -> tuple:
        token_counts = [counts[word] for word in [*words_of(text), None]]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(score),
        )

    docs = make_documents_df(spark, texts, "n_tokens", "row_no")
    word_counts = count_words(
        make_documents_df(spark, texts[:trained]), broadcast_words
    )
    scored_df = score_documents(docs.union(docs), word_counts)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score")
    assert collect_by_doc_id(scored_df, *columns) == [
        compute_expected(text) for text in texts for _ in range(2)
    ]
