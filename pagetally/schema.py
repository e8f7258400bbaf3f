"""Column groups and schemas shared by all jobs."""

# A page is keyed by its exact language code and title; a null language is a distinct key value.
PAGE_KEY = ("lang", "name")
# The same key reordered for sorting, which is fastest with the high-cardinality column first.
PAGE_KEY_TITLE_FIRST = ("name", "lang")
DUMP_COLUMNS = (*PAGE_KEY, "views", "bytes")

# A stamp is the timestamp in a dump's file name, stored as digit strings. The hour is HHMMSS.
DAY_COLUMNS = ("year", "month", "day")
STAMP_COLUMNS = (*DAY_COLUMNS, "hour")
STORE_COLUMNS = (*DUMP_COLUMNS, *STAMP_COLUMNS)

REPORT_COLUMNS = (*PAGE_KEY, "views")

REPORT_SCHEMA = "lang string, name string, views bigint"
DUMP_SCHEMA = f"{REPORT_SCHEMA}, bytes bigint"
DAY_SCHEMA = "year string, month string, day string"
STORE_SCHEMA = f"{DUMP_SCHEMA}, {DAY_SCHEMA}, hour string"

MAIN_PAGE = "Main_Page"
TOP_K = 10
