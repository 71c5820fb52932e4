"""Compare the automata with Python regular expressions. All credentials are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
)
from tillhouse.llm.automata import compile_match
from tillhouse.llm.queries import document_secrets, read_table
from tillhouse.llm.secret_scan import RULES, compile_rules, find_secrets, redact_secrets

TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "secreT",
    "=",
    ":",
    " ",
    '"',
    "abc",
    "é",
    "📦",
    "\n",
]
TEXT_FRAGMENTS += [
    "AKIA",
    "A1B2C3D4",
    "0123456789ab",
    "ghp_",
    "xoxb-",
    "AIza",
    "sk_live_",
    "eyJa.",
    ".",
]
TEXT_FRAGMENTS += [
    "Bearer ",
    "://",
    "u:p@",
    "\u212a",
    " " * 150,
    "-----BEGIN RSA PRIVATE KEY-----",
]
TEXT_FRAGMENTS += ["-----END RSA PRIVATE KEY-----", "f" * 140]


@pytest.fixture(scope="module")
def scanner():
    return compile_rules(RULES)


def brute_force(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if re.fullmatch(rule.confirm, match[0], re.ASCII)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_spans_match_regex_reference(scanner):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))) for _ in range(6000)
    ]
    actual = scanner.spans(pa.array(texts)).to_pylist()
    expected = list(map(brute_force, texts))
    assert [[tuple(span.values()) for span in spans] for spans in actual] == expected
    assert {span[0] for spans in expected for span in spans} == set(scanner.kinds)


def test_vectorized_states_match_sequential_scan(scanner):
    data = np.frombuffer(b"x token" + b" " * 1000 + b"= abcdef " + b"0" * 300, np.uint8)
    states = [0]
    for byte in data:
        states.append(scanner.search.transitions[states[-1], byte])
    assert scanner.search.states(data).tolist() == states[1:]


@pytest.mark.parametrize(
    "pattern",
    ["(a|b)*abb", "a{2,3}b?", "(?i:A)[^a]+", "(ab?|c)+a", r"(a*b)*\w", "a(|b).c*"],
)
def test_automaton_accepts_same_strings_as_regex(pattern):
    forward = compile_match(pattern)
    backward = compile_match(pattern, backwards=True)
    for text in (
        bytes(word) for size in range(1, 6) for word in product(b"abc", repeat=size)
    ):
        is_match = bool(re.fullmatch(pattern.encode(), text))
        assert (forward.longest_match(text) == len(text)) == is_match
        assert (backward.longest_match(text[::-1]) == len(text)) == is_match


def test_automata_are_minimal():
    # Four states, plus a dead state for all other bytes.
    assert len(compile_match("(a|b)*abb|(a|b)*aabb").transitions) == 5


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "(?=a)a", r"\ba"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_match(pattern)


def test_detection_and_redaction_handle_edge_cases_and_unconfirmed_matches(spark):
    long_text = make_long_text()
    texts = [*EDGE_CASE_TEXTS, "token=token:abcdefgh"]
    texts += [f"é token = '{'ab' * 12}' ok", f"{long_text} passwd:hunter2"]
    docs = make_documents_df(spark, texts, "secrets")
    secrets = collect_by_doc_id(find_secrets(docs), "secrets")
    assert secrets[:-2] == [[]] * (len(EDGE_CASE_TEXTS) + 1)
    assert secrets[-2] == [("assign", 2, 35), ("hex", 11, 35)]
    redacted = collect_by_doc_id(redact_secrets(docs), "text")
    assert redacted == [*texts[:-2], "é [REDACTED]' ok", f"{long_text} [REDACTED]"]
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    spans = list(
        map(
            brute_force,
            collect_by_doc_id(read_table(spark, sample_folder, "documents"), "text"),
        )
    )
    expected = [
        (
            sum(kind == "hex" for kind, *_ in doc_spans),
            ",".join("%s:%d:%d" % span for span in doc_spans),
        )
        for doc_spans in spans
    ]
    assert any(spans)
    assert (
        collect_by_doc_id(document_secrets(spark, sample_folder), "n_hex", "spans")
        == expected
    )
