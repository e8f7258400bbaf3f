"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from pagetally.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "é 😀  x\x00",
    "\n\n\n\n",
    "a" * 5000,
]
# Names that the operators use for their own intermediate columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "count",
    "spans",
    "bytes",
    "lines",
    "first",
    "origin",
    "given_2",
    "a.b c",
)


def random_text(seed, num_words):
    """Generate random lowercase words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "nu",
        "ré",
        "so",
        "ti",
        "va",
        "wen",
        "zor",
        "bel",
        "dü",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text, seed, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark, texts, sources=None, ids=None):
    """Build a documents DataFrame, with IDs starting at 0 unless `ids` is given."""
    rows = zip(ids or range(len(texts)), texts, sources or ["web"] * len(texts))
    return spark.createDataFrame(
        [(doc_id, text, None, source, None) for doc_id, text, source in rows],
        SCHEMAS["documents"],
    )


def read_stored_rows(data_dir, name):
    """Read the rows of a Parquet table in `data_dir`, sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def collect_by_id(df, *columns):
    """Collect the given columns as tuples, sorted by `doc_id`."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [tuple(row[1:]) for row in sorted_rows]


def split_words(text):
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]
