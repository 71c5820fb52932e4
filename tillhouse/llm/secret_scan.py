"""Detect and redact credentials using a single search automaton for all rules.

One pass over the bytes finds the earliest match end for any rule, so the scan cost does not grow
with the number of rules. Per-rule automata run only at those candidate positions, to resolve the
start and end of each match. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillhouse.llm.arrays import list_array
from tillhouse.llm.automata import Automaton, compile_match, compile_search
from tillhouse.llm.frames import broadcast_model
from tillhouse.llm.text import (
    to_code_point_positions,
    separated_bytes,
    struct_array,
    make_text_udf,
)

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule: a match of `pattern` is a secret if it also fully matches `confirm`.

    A match that fails `confirm` is discarded, and the search resumes after it.
    """

    kind: str
    pattern: str
    confirm: str = r"(?s).+"


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

# Secrets identified by their context or character set.
BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT + "[A-Za-z0-9+/_.=-]+",
        _ASSIGNMENT + "[A-Za-z0-9+/_.=-]{6,}",
    ),
    Rule("access", "AKIA[A-Z0-9]+", ".{20,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Publicly documented token and key formats.
FORMAT_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", ".{40,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", ".{15,}"),
    Rule("google", r"AIza[\w-]+", ".{39,}"),
    Rule("stripe", "[rs]k_(live|test)_[A-Za-z0-9]+", ".{24,}"),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    Rule("bearer", r"Bearer [\w.~+/=-]+", ".{27,}"),
    Rule("url_login", r"://[\w.%-]+:[\w.%!$*+=~-]+@"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `secrets` column with the kind, start and end of each match in `text`.

    Matches are sorted by start, then by rule. Positions are zero-based code point offsets with
    exclusive ends. Matches of the same rule never overlap: the earliest-ending match is selected
    and extended to its leftmost start and furthest end. Matches of different rules may overlap.
    Null and empty texts get an empty list. All rows are preserved, and an existing `secrets`
    column is replaced.
    """
    scanner = broadcast_model(docs.sparkSession, compile_rules(rules))
    spans_udf = make_text_udf(
        lambda texts: scanner.value.spans(texts),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn("secrets", spans_udf("text"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, merging overlapping matches.

    Null texts, texts without secrets and all other columns are unchanged.
    """
    scanner = broadcast_model(docs.sparkSession, compile_rules(rules))
    redact_udf = make_text_udf(
        lambda texts: scanner.value.redacted(texts, placeholder), "string"
    )
    return docs.withColumn("text", coalesce(redact_udf("text"), "text"))


def compile_rules(rules: Sequence[Rule]) -> Scanner:
    """Compile the rules into a `Scanner`."""
    return Scanner(
        kinds=[rule.kind for rule in rules],
        search=compile_search([rule.pattern for rule in rules]),
        backward=[compile_match(rule.pattern, backwards=True) for rule in rules],
        forward=[compile_match(rule.pattern) for rule in rules],
        confirm=[compile_match(rule.confirm) for rule in rules],
    )


@dataclass(frozen=True)
class Scanner:
    """A combined search automaton, plus per-rule automata that delimit and confirm matches."""

    kinds: list[str]
    search: Automaton
    backward: list[Automaton]
    forward: list[Automaton]
    confirm: list[Automaton]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the list of secret spans for each text."""
        data, offsets = separated_bytes(texts)
        starts, rule_ids, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        text_start, start, end = to_code_point_positions(
            data, np.stack((text_starts, starts, ends))
        )
        kinds = pa.array(self.kinds, pa.string()).take(rule_ids)
        spans = struct_array(kind=kinds, start=start - text_start, end=end - text_start)
        return list_array(np.searchsorted(starts, offsets), spans)

    def redacted(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Return each text with its secrets redacted, or null if it contains none."""
        redacted_texts = [
            _replace_spans(text.as_py(), spans, placeholder) if spans else None
            for text, spans in zip(texts, self.spans(texts).to_pylist())
        ]
        return pa.array(redacted_texts, pa.string())

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, rule_id, end)` for each confirmed match, using byte offsets."""
        states = self.search.states(data)
        accept_positions = np.flatnonzero((self.search.accepted != 0)[states])
        rule_masks = self.search.accepted[states[accept_positions]]
        view = memoryview(data)
        for rule_id in range(len(self.kinds)):
            end = 0
            for candidate_end in (
                accept_positions[rule_masks >> rule_id & 1 == 1] + 1
            ).tolist():
                if candidate_end <= end:
                    continue
                if length := self.backward[rule_id].longest_match(
                    view[end:candidate_end][::-1]
                ):
                    start = candidate_end - length
                    end = start + self.forward[rule_id].longest_match(view[start:])
                    if (
                        self.confirm[rule_id].longest_match(view[start:end])
                        == end - start
                    ):
                        yield start, rule_id, end


def _replace_spans(text: str, spans: list[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], placeholder]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
