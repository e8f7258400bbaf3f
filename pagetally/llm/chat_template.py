"""Chat template grammar, with column expressions to render and parse turns."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

# Level 0 escapes nothing, level 1 escapes control strings, and level 2 also escapes ampersands.
ESCAPE_LEVELS = range(3)


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }


@dataclass(frozen=True)
class Template:
    """The control strings that delimit each role's turns. None may be a prefix of another.

    Roles not in `markers` are rendered as `other[0] + role + other[1] + text + other[2]`.
    Content is escaped by replacing the first character of a control string with a numeric character
    reference, as in `&#91;INST]`.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    @property
    def controls(self) -> list[str]:
        """The distinct control strings, sorted."""
        return sorted(
            {
                *self.other,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def render(self, turns: Column, level: int) -> Column:
        """Render an array of (`role`, `text`) structs as a string at the given escape level."""
        prefix, separator, suffix = self.other

        def render_turn(turn: Column) -> Column:
            role = turn["role"]
            header = concat(lit(prefix), self._escape(role, level), lit(separator))
            opener, closer = (self._marker(role, index) for index in (0, 1))
            text = self._escape(turn["text"], level)
            return concat(coalesce(opener, header), text, coalesce(closer, lit(suffix)))

        return array_join(transform(turns, render_turn), "")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns, stopping at the first syntax error.

        Each turn has its unescaped `role` and `text`, plus the lengths of its opening delimiter
        (`head`), escaped text (`body`) and closing delimiter (`tail`).
        """
        prefix, separator, suffix = self.other

        def parse_turn(turn: Column) -> Column:
            known_role = _case_when(
                (turn.startswith(pair[0]), role) for role, pair in self.markers.items()
            )
            opener, closer = (self._marker(known_role, index) for index in (0, 1))
            header = substring_index(turn, separator, 1)
            head_len = coalesce(length(opener), length(header) + len(separator))
            tail_len = coalesce(length(closer), lit(len(suffix)))
            body_len = length(turn) - head_len - tail_len
            role = coalesce(
                known_role, self.unescape(substr(header, lit(len(prefix) + 1)))
            )
            text = self.unescape(substr(turn, head_len + 1, body_len))
            fields = {
                "role": role,
                "text": text,
                "head": head_len,
                "body": body_len,
                "tail": tail_len,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(
            regexp_extract_all(formatted, lit(self._turn_pattern()), 0), parse_turn
        )

    def unescape(self, content: Column) -> Column:
        """Unescape content that was escaped at any level."""
        for character in [*sorted({control[0] for control in self.controls}), "&"]:
            content = replace(content, lit(_char_reference(character)), lit(character))
        return content

    def _escape(self, content: Column, level: int) -> Column:
        reserved_strings = ([], self.controls, ["&", *self.controls])[level]
        for reserved in reserved_strings:
            escaped = _char_reference(reserved[0]) + reserved[1:]
            content = replace(content, lit(reserved), lit(escaped))
        return content

    def _turn_pattern(self) -> str:
        """Build a regex for the next contiguous turn. Content ends at the first control string."""
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        content = (
            f"(?>.*?(?=[{first_chars}])(?={'|'.join(map(re.escape, self.controls))}))"
        )
        delimiters = (
            map(re.escape, group) for group in (*self.markers.values(), self.other)
        )
        return rf"(?s)\G(?:{'|'.join(map(content.join, delimiters))})"

    def _marker(self, role: Column, index: int) -> Column:
        return _case_when(
            (role == name, pair[index]) for name, pair in self.markers.items()
        )


def _case_when(branches: Iterable[tuple[Column, str]]) -> Column:
    """Return the value of the first branch whose condition is true, or null if none match."""
    return coalesce(*(when(*branch) for branch in branches), lit(None).cast("string"))


def _char_reference(character: str) -> str:
    return f"&#{ord(character)};"
