"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Matching is case-sensitive and ``contains`` is a plain
substring test, as the platform's own filters were.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timeline ranks: at equal client time, rows of these kinds are applied in this order.
KIND_RANK = {"keystroke": 0, "app_event": 1, "visit": 2, "query": 3, "bookmark": 4}

# Published metric types (topic names), in the order the service declared them.
METRIC_TYPES = [
    "totalcover", "bmrelevant", "writingtime", "precision", "pagestay",
    "totalpagestay", "ifquotes", "firstquerytime", "challengestarted",
]

# Search-page navigation: the page that starts the first-query timer and the
# url fragment of result pages that stop it.
SEARCH_PAGE = "/session/search"
RESULT_FRAGMENT = "search-result"

# Application event types that count as a challenge start.
CHALLENGE_TYPES = ["ChallengeStarted", "FirstChallengeStarted"]

PAGE_ENTER = "PageEnter"
PAGE_EXIT = "PageExit"
BOOKMARK = "Bookmark"
UNBOOKMARK = "Unbookmark"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: str | Column) -> Column:
    """Milliseconds since the epoch of a timestamp column."""
    return F.unix_millis(col_or(ts))


def floor_div(value: str | Column, width: int) -> Column:
    """Exact integer floor division of a long column by a positive width."""
    v = col_or(value)
    return ((v - F.pmod(v, F.lit(width))) / F.lit(width)).cast("long")


def is_page_url(url: str | Column) -> Column:
    """Document pages: the url holds ``page`` (so ``/homepage`` counts, ``/Page/x`` not)."""
    return col_or(url).contains("page")


def is_search_url(url: str | Column) -> Column:
    """Urls on which typing counts as writing a query."""
    return col_or(url).contains("search")


def is_search_start(url: str | Column) -> Column:
    return col_or(url) == F.lit(SEARCH_PAGE)


def is_search_result(url: str | Column) -> Column:
    return col_or(url).contains(RESULT_FRAGMENT)


def has_quotes(text: str | Column) -> Column:
    """1.0 when the text holds an ASCII double quote or apostrophe, else 0.0."""
    t = col_or(text)
    return F.when(t.contains('"') | t.contains("'"), F.lit(1.0)).otherwise(F.lit(0.0))


def guarded_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, or 0.0 when either side is zero."""
    n, d = col_or(num).cast("double"), col_or(den).cast("double")
    return F.when((n == 0) | (d == 0), F.lit(0.0)).otherwise(n / d)


def order_struct(*cols: str | Column) -> Column:
    """A struct whose natural ordering is the lexicographic order of the columns."""
    return F.struct(*[col_or(c) for c in cols])


def window_label(user: str | Column, start_ms: str | Column) -> Column:
    """``user@start`` label of a windowed store entry."""
    return F.concat(col_or(user), F.lit("@"), col_or(start_ms).cast("string"))
