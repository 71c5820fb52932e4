"""A chat template that delimits turns and reversibly escapes control strings in Spark SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    decode,
    encode,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format in which each turn is `opening`, the role, `separator`, the text and `closing`.

    Any of these markers or `reserved` strings in a role or text is escaped by inserting a backslash
    after its first character. An occurrence that already has backslashes there gets one more, so
    escaping is always reversible. All other text is unchanged.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        first_chars = {control[0] for control in self.controls}
        if any(first_chars & set(control[1:]) for control in self.controls) or any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may be able to start inside another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, none of which can appear in escaped text."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape the control strings in a text."""
        return regexp_replace(text, self._any_control(r"{head}(?=\\*+{tail})"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(
            text, self._any_control(r"\\(?<={head}\\)(?=\\*+{tail})"), ""
        )

    def header(self, role: Column) -> Column:
        """Build a turn header from the opening marker, the escaped role and the separator."""
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            parts = split(
                substr(turn, lit(len(self.opening) + 1)), re.escape(self.separator)
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_span(utf32: Column, span: Column) -> Column:
            # Include the preceding character so that a leading U+FEFF is not stripped as a BOM.
            span_bytes = utf32.substr(
                4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
            )
            return self.unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

        def concat_spans(utf32: Column) -> Column:
            return array_join(
                transform(loss_spans, lambda span: extract_span(utf32, span)), ""
            )

        # Indexing UTF-8 by code point takes a linear scan, which is quadratic over many spans. Use
        # fixed-width UTF-32 instead, bound to a lambda argument so that it is encoded only once.
        return transform(array(encode(formatted, "UTF-32")), concat_spans)[0]

    def _any_control(self, regex_template: str) -> str:
        return "|".join(
            regex_template.format(
                head=re.escape(control[0]), tail=re.escape(control[1:])
            )
            for control in self.controls
        )
