"""Small tables covering the edge cases their schemas allow. All rows are synthetic."""

import random
from datetime import datetime, timedelta

LANGUAGES = [
    "en",
    "en",
    "en",
    "EN",
    "en.b",
    "en.m.d",
    ".x",
    "af",
    "es",
    "",
    " de",
    None,
]
TITLES = [
    *(f"Page_{number}" for number in range(14)),
    *(
        "Main_Page",
        "Main_Page",
        "main_page",
        "Main Page",
        "",
        " padded ",
        "null",
        "0042",
        "#hash",
    ),
    *(
        "Paris,_Texas",
        '"Quoted"',
        'a"b',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "A:B\u2028C",
    ),
    *(
        "Special:Search",
        "Spezial:Suche",
        "Alien:_Saga",
        "404_error/x",
        "Talk%3AX",
        "Talk%253AX",
    ),
    *(
        "Café",
        "Cafe\u0301",
        "Caf%C3%A9",
        "Caf%c3%a9",
        "Caf%E9",
        "100%",
        "%-1",
        "a+b",
        "a%20b",
    ),
    *("\uffee", "\U0001f600", "%EF%BF%BD", "\ufffd%FF", "x" * 5000),
]
IMPOSSIBLE_STAMPS = [
    "20111301-000000",
    "20120230-040000",
    "20120101-240000",
    "00000101-000000",
]
# A leap day, both DST transitions in Los Angeles, and a second timestamp within the same hour.
RARE_STAMPS = [
    "20120229-230000",
    "20120311-020000",
    "20121104-010000",
    "20120101-020001",
]
# Deliberately malformed dump lines.
EDGE_CASE_LINES = [
    *("", "  ", "\t", "en", "en Short 5", "en Long 5 50 extra", "en Trailing 5 50 "),
    *("en  5 50", " NoLanguage 5 50", "en Two Words 5 50", "en\tTabs\t5\t50"),
    *(
        'en "Quoted" 5 50',
        'en "Two Words" 5 50',
        'en "" 5 50',
        'en "Open 5 50',
        'en Q "5" 50',
    ),
    *(
        "en Signed +5 -0",
        "en Negative -5 50",
        "en Huge 9223372036854775808 1",
        "en Half 1.5 2e3",
    ),
    *(
        "en Wide \uff15 50",
        "en Padded \t5 50\t",
        "en Rich 9007199254740993 9007199254740992999",
    ),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    files = _make_dump_files(rng)
    languages = [lang for lang in LANGUAGES if lang is not None]
    pages = sorted({(lang, name) for lang in languages for name in TITLES})
    return {
        "page_views": _make_page_views(rng),
        "dump_lines": _make_dump_lines(rng, [path for path, _ in files[2:]]),
        "dump_files": files[:-1],
        "namespace_prefixes": [
            *(
                ("en", "Special:", kind)
                for kind in ("special", "special", "other_kind")
            ),
            *(("en", "Page_1", None), ("en", "Page_", "page"), ("af", "Talk%", "talk")),
            *(("es", "", "everything"), ("EN", "P_ge", "no_wildcard")),
        ],
        "page_redirects": [
            (*page, rng.choice([*TITLES, None])) for page in rng.sample(pages, 330)
        ],
        "language_links": [
            (*rng.choice(pages), rng.choice(languages), rng.choice([*TITLES, None]))
            for _ in range(220)
        ],
        "page_reviews": [
            (review_id, *rng.choice(pages), rng.choice([True, False, None]))
            for review_id in range(-9, 99)
        ],
    }


def _make_page_views(rng: random.Random) -> list[tuple]:
    start = datetime(2011, 12, 28)
    hours = (
        start + timedelta(days=d, hours=h)
        for d in range(12)
        for h in (0, 1, 2, 5, 18, 23)
    )
    stamps = [f"{hour:%Y%m%d-%H}0000" for hour in hours if hour.day != 6]
    stamps += IMPOSSIBLE_STAMPS + RARE_STAMPS
    counts = [1, 1, 1, 1, 2, 3, 25, 60, 400, 0, -4, None, 2**40]
    rows = []
    for _ in range(3000):
        stamp = rng.choice(stamps)
        page = rng.choice(LANGUAGES), rng.choice(TITLES)
        row = (
            *page,
            *rng.choices(counts, k=2),
            stamp[:4],
            stamp[4:6],
            stamp[6:8],
            stamp[9:],
        )
        rows += (
            [row] * rng.choice([1, 1, 1, 2]) * (3 if stamp.endswith("050000") else 1)
        )
    time_fields = ("2012", "01", "01", "010000")
    return [
        *rows,
        ("nulls", "Only_nulls", None, None, *time_fields),
        ("single", "Main_Page", None, 5, *time_fields),
        ("vast", "Beyond_doubles", 2**62 + 1, 2**61 + 1, *time_fields),
        ("vast", "Beside_it", 3, 1, *time_fields),
    ]


def _make_dump_files(rng: random.Random) -> list[tuple]:
    """Build a file listing. The caller leaves the first two files empty and the last unlisted."""
    stamps = [
        "20120101-000000",
        "20120101-030000",
        "20120101-010000",
        "20120101-010001",
    ]
    stamps += ["20120109-000000", "20120109-040000", *IMPOSSIBLE_STAMPS[:2]]
    paths = [
        f"{folder}pagecounts-{stamp}.gz"
        for folder in ("a/", "Z z/")
        for stamp in stamps
    ]
    paths += [
        "notes.txt",
        "pagecounts-20120101-000000/part.gz",
        "b/Pagecounts-20120101-000000",
    ]
    paths += ["_held/.pagecounts", "é:/pagecounts-20120102-000000.bz2"]
    paths += [
        "b/pagecounts-20120101-0200007 [1]+100%.bak",
        "b/pagecounts-20120110-000000",
    ]
    return [
        (path, datetime(2012, 1, 9, rng.randrange(6), microsecond=1)) for path in paths
    ]


def _make_dump_lines(rng: random.Random, paths: list[str]) -> list[tuple]:
    titles = [title for title in TITLES if title and not {" ", "\n"} & set(title)]
    lines = [(rng.choice(paths[::2]), line) for line in EDGE_CASE_LINES]
    lines += [("blank/pagecounts-20120103-000000", " \t "), ("blank/notes", "")]
    for _ in range(900):
        page = f"{rng.choice(LANGUAGES[:9])} {rng.choice(titles)}"
        counts = f"{rng.choice([1, 1, 2, 9])} {rng.choice([7, 2000])}"
        lines.append((rng.choice(paths), f"{page} {counts}"))
    return [(3 * index, *line) for index, line in enumerate(lines)]
