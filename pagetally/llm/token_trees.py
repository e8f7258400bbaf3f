"""A segment tree of character and token counts over the pre-tokens of one text.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across them. Each leaf spans
whole pre-tokens, so leaf token counts sum to the text's token count, and an edit can only affect
overlapping or adjacent leaves.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_CHARS = 256

# Positions that are pre-token boundaries regardless of context: the end of a word or, for text
# without spaces, between a Latin letter, digit, kana or ideograph and the punctuation after it.
_SAFE_TOKEN_BOUNDARY = (
    r'(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ん一-龥])(?=[!"(),./:;<=>?、。，])'
)
_LEAF = re.compile(rf".{{1,{LEAF_CHARS}}}.*?(?:{_SAFE_TOKEN_BOUNDARY}|\Z)", re.DOTALL)


class TokenTree(NamedTuple):
    """Subtree sums in heap order: node 1 is the root, and the second half holds the leaves."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_text(cls, text: str, count_fn: Callable[[str], int]) -> "TokenTree":
        leaves = _LEAF.findall(text)
        return cls(
            _build_sum_tree(list(map(len, leaves))),
            _build_sum_tree(list(map(count_fn, leaves))),
        )

    @property
    def total(self) -> int:
        """The token count of the whole text."""
        return int(self.tokens[1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf node at `position` (clamped to the last character) and its start offset."""
        node, start = 1, 0
        position = min(position, self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def with_leaves(
        self, first: int, last: int, text: str, count_fn: Callable[[str], int]
    ) -> "TokenTree":
        """Return a copy with leaf nodes `first` to `last` replaced by `text`, encoding only `text`."""
        leaves = _LEAF.findall(text)
        if len(leaves) > 1 and len(leaves[-1]) < LEAF_CHARS:
            leaves[-2:] = [leaves[-2] + leaves[-1]]
        chars = _replace_leaves(self.chars, first, last, list(map(len, leaves)))
        return TokenTree(
            chars,
            _replace_leaves(self.tokens, first, last, list(map(count_fn, leaves))),
        )


def edit_text(
    text: str, tree: TokenTree, edits: list[dict], count_fn: Callable[[str], int]
) -> tuple[str, TokenTree, int]:
    """Apply edits in order and return the new text, its tree and the re-encoded character count."""
    reencoded_chars = 0
    for edit in edits:
        start = min(max(edit["start"], 0), len(text))
        end = min(start + max(edit["length"] or 0, 0), len(text))
        # Include one character of context per side so both ends remain safe pre-token boundaries.
        first_leaf, region_start = tree.leaf_at(max(start - 1, 0))
        last_leaf, region_end = tree.leaf_at(end)
        region_end += int(tree.chars[last_leaf])
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        text = text[:region_start] + region + text[region_end:]
        tree = tree.with_leaves(first_leaf, last_leaf, region, count_fn)
        reencoded_chars += len(region)
    return text, tree, reencoded_chars


def _build_sum_tree(leaves: list[int]) -> np.ndarray:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = np.zeros(2 * capacity, np.int32)
    sums[capacity : capacity + len(leaves)] = leaves
    return _update_ancestors(sums, capacity, 2 * capacity - 1)


def _replace_leaves(
    sums: np.ndarray, first: int, last: int, leaves: list[int]
) -> np.ndarray:
    """Replace a leaf range and update its ancestors, or rebuild the tree if `leaves` do not fit."""
    free_slots = last - first + 1 - len(leaves)
    if free_slots < 0:
        all_leaves = [*sums[len(sums) // 2 : first], *leaves, *sums[last + 1 :]]
        return _build_sum_tree([value for value in all_leaves if value])
    sums = sums.copy()
    sums[first : last + 1] = leaves + [0] * free_slots
    return _update_ancestors(sums, first, last)


def _update_ancestors(sums: np.ndarray, first: int, last: int) -> np.ndarray:
    while first > 1:
        first, last = first // 2, last // 2
        children = sums[2 * first : 2 * last + 2]
        sums[first : last + 1] = children[::2] + children[1::2]
    return sums
