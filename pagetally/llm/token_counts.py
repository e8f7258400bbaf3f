"""Exact token counts, updated incrementally on edits without re-encoding whole documents.

`count_tokens` encodes a corpus once and stores a segment tree with each document (see
`pagetally.llm.token_trees`). The result can be persisted and passed to `apply_edits` any number of
times. Neither function triggers a shuffle.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from pagetally.llm.arrays import counts_to_offsets, text_slices
from pagetally.llm.corpus import configure_arrow_batch_size, with_struct_fields
from pagetally.llm.token_trees import PRE_TOKEN_PATTERN, TokenTree, edit_text

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

_TOKEN_COUNTS_SCHEMA = (
    "n_tokens bigint, token_tree struct<chars: array<int>, tokens: array<int>>"
)
_LONG_TEXT_CHARS = 10_000
# Unlike Python, the tokenizer does not treat the separators U+001C to U+001F as whitespace.
_END_OF_SPACE = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read BPE merge ranks from a local tiktoken file, located in TOKENIZER_DIR by default."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = (line.split() for line in vocab_path.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def count_tokens(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Add `n_tokens` and the `token_tree` required for incremental updates.

    Special tokens are treated as ordinary text, and null text has 0 tokens. Rows are counted
    independently; see `pagetally.llm.corpus` for how extra columns and empty tables are handled.
    """

    @arrow_udf(_TOKEN_COUNTS_SCHEMA)
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = _make_token_counter(vocabulary)
        for texts in batches:
            yield _trees_to_struct(
                [TokenTree.of_text(text.as_py() or "", count_fn) for text in texts]
            )

    configure_arrow_batch_size(documents.sparkSession)
    return with_struct_fields(
        documents, count_tokens_udf.asNondeterministic()(make_valid_utf8("text"))
    )


def apply_edits(
    documents: DataFrame, edits: Column, vocabulary: dict[bytes, int]
) -> DataFrame:
    """Edit `text`, update `n_tokens` and `token_tree`, and report the cost in `reencoded_chars`.

    `documents` must come from `count_tokens` or `apply_edits` with the same vocabulary. `edits` is
    an array of (`start`, `length`, `replacement`) structs with zero-based code point offsets. Edits
    apply sequentially, each to the previous result, and are clamped to the text bounds. A null
    array or start is a no-op; a null length, replacement or text is treated as empty. The job fails
    if a tree's character count does not match the length of its text.
    """

    @arrow_udf(f"{_TOKEN_COUNTS_SCHEMA}, text string, reencoded_chars bigint")
    def apply_edits_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        count_fn = _make_token_counter(vocabulary)
        for texts, trees, edit_lists in batches:
            slices = (row_slice for row_slice, _ in text_slices(texts))
            yield pa.concat_arrays(
                [
                    _edit_batch(texts[s], trees[s], edit_lists[s], count_fn)
                    for s in slices
                ]
            )

    configure_arrow_batch_size(documents.sparkSession)
    valid_edits = F.filter(edits, lambda edit: edit["start"].isNotNull())
    result = apply_edits_udf.asNondeterministic()(
        make_valid_utf8("text"), "token_tree", valid_edits
    )
    return with_struct_fields(documents, result)


def _make_token_counter(vocabulary: dict[bytes, int]) -> Callable[[str], int]:
    """Build a token counter that avoids regex stack overflow on long whitespace runs.

    Such a run, excluding its last character, is one pre-token. Long texts are split there, and an
    extra regex alternative matches each chunk's trailing whitespace without backtracking.
    """
    encode = tiktoken.Encoding(
        "corpus",
        pat_str=rf"\s++$|{PRE_TOKEN_PATTERN}",
        mergeable_ranks=vocabulary,
        special_tokens={},
    ).encode_ordinary

    def count_text_tokens(text: str) -> int:
        if len(text) < _LONG_TEXT_CHARS:
            return len(encode(text))
        return sum(len(encode(chunk)) for chunk in _END_OF_SPACE.split(text))

    return count_text_tokens


def _edit_batch(
    texts: pa.Array,
    trees: pa.StructArray,
    edit_lists: pa.Array,
    count_fn: Callable[[str], int],
) -> pa.StructArray:
    token_trees = map(
        TokenTree, *(_iter_list_values(trees.field(name)) for name in TokenTree._fields)
    )
    results = []
    for text, tree, edits in zip(
        texts.to_pylist(), token_trees, edit_lists.to_pylist()
    ):
        if list(tree.chars[1:2]) != [len(text or "")]:
            raise ValueError(
                "a text was changed without its token tree; count it again"
            )
        results.append(
            edit_text(text or "", tree, edits, count_fn) if edits else (text, tree, 0)
        )
    new_texts, new_trees, reencoded_chars = zip(*results)
    return _trees_to_struct(
        new_trees,
        text=pa.array(new_texts, pa.string()),
        reencoded_chars=pa.array(reencoded_chars),
    )


def _iter_list_values(lists: pa.ListArray) -> Iterator[np.ndarray]:
    values = lists.values.to_numpy()
    return (values[start:end] for start, end in pairwise(lists.offsets.to_pylist()))


def _trees_to_struct(
    trees: list[TokenTree], **extra_fields: pa.Array
) -> pa.StructArray:
    offsets = counts_to_offsets([len(tree.chars) for tree in trees])
    sums = [
        pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
        for arrays in zip(*trees)
    ]
    fields = {
        "n_tokens": pa.array([tree.total for tree in trees]),
        "token_tree": pa.StructArray.from_arrays(sums, TokenTree._fields),
        **extra_fields,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
