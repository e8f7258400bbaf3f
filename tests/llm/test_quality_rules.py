"""Test the quality rules against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict

from pagetally.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    rule_verdicts,
)
from pagetally.llm.text_statistics import COUNTS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_stored_rows,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_filter(texts, hosts):
    """Yield each text's non-boilerplate word count and whether it passes the default thresholds."""

    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(split_words(line))).lower()

    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for text, host in zip(texts, hosts):
        for line in filter(None, map(normalize_line, (text or "").split("\n"))):
            texts_by_host_line[host, line].add(text)
            texts_by_host[host].add(text)
    for text, host in zip(texts, hosts):
        max_doc_freq = max(2, min(20, 0.1 * len(texts_by_host[host])))
        lines = (text or "").split("\n")
        n_remaining = sum(
            len(split_words(x))
            for x in lines
            if len(texts_by_host_line[host, normalize_line(x)]) <= max_doc_freq
        )
        n_words, *_, n_repeated = plain_counts(text)
        yield n_remaining, n_words >= 50 and 2 * n_repeated <= n_words and n_remaining >= max(
            25, 0.3 * n_words
        )


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents")
    texts = [row["text"] for row in rows]
    hosts = [row["source"] for row in rows]
    actual = collect_by_id(
        rule_verdicts(spark, sample_dir), *COUNTS, "n_words_left", "kept"
    )
    assert [row[:-2] for row in actual] == list(map(plain_counts, texts))
    assert [row[-2:] for row in actual] == list(reference_quality_filter(texts, hosts))


def test_counts_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n \n \nx\nx \nx",
        "<é> #1\r\n",
        random_text(1, 150_000),
    ]
    result_df = apply_quality_rules(make_documents(spark, texts))
    assert collect_by_id(result_df, *COUNTS) == list(map(plain_counts, texts))
    assert collect_by_id(result_df, "text") == [(text,) for text in texts]


def test_line_frequency_counts_distinct_texts_per_host(spark, no_broadcasts):
    menu = random_text(0, 60)
    bodies = [random_text(seed, 70) for seed in range(1, 6)]
    texts = [
        f"{menu} 1\n\n{bodies[0]}",
        f"{bodies[1]}\n {menu.upper()}\t 2024",
        f"{menu} 3\nlittle else",
        f"{menu} 4\n{bodies[2]}",
        *[bodies[3]] * 4,
    ]
    hosts = [None, None, None, "other", None, None, None, None]
    result_df = apply_quality_rules(
        make_documents(spark, texts, hosts),
        limits=QualityThresholds(max_line_documents=2),
    )
    assert collect_by_id(result_df, "text", "depleted", "kept") == [
        (f"\n{bodies[0]}", False, True),
        (bodies[1], False, True),
        ("little else", True, False),
        *((text, False, True) for text in texts[3:]),
    ]
