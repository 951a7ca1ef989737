"""Text normalisation and null-token handling for raw policy values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Marks removed outright: zero-width non-joiner, left-to-right mark, right-to-left mark.
INVISIBLE_MARKS = "[\u200c\u200e\u200f]"

# Unicode white space as Python's str.isspace() sees it, including the
# information separators U+001C..U+001F. Written as a literal class so the
# same pattern works in Java regexes and in RE2.
WHITESPACE_CLASS = ("[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\u1680\u2000-\u200a"
                    "\u2028\u2029\u202f\u205f\u3000]")
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# Null-like tokens: the lower-case set, its upper-case forms, and the
# defaults that a pandas CSV reader turns into missing values.
NULL_TOKENS = (
    "", "na", "n/a", "none", "null", "nan", "?", "-", "--",
    "NA", "N/A", "NONE", "NULL", "NAN",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "NaN", "None",
)

# Numeric sentinels that stand for "missing", compared as exact text.
SENTINEL_TOKENS = ("-100", "-999", "999999", "-1000000000")

MISSING = "Missing"


def normalize_text(c: Column) -> Column:
    """Delete zero-width marks, turn NBSP and white-space runs into one space, trim."""
    no_marks = F.translate(c, INVISIBLE_MARKS[1:-1], "")
    # After collapsing, every white-space run is one ASCII space, which trim removes.
    tidy = F.trim(F.regexp_replace(no_marks, WHITESPACE_RUN, " "))
    return F.when(c.rlike("[^!-~]"), tidy).otherwise(c)  # visible ASCII alone has nothing to change


def null_if_token(c: Column, tokens=NULL_TOKENS + SENTINEL_TOKENS) -> Column:
    """Null a value that equals one of ``tokens`` exactly (case-sensitive)."""
    return F.when(~c.isin(*tokens), c)


def standardize_value(c: Column) -> Column:
    """normalize_text followed by exact null-token and sentinel matching."""
    return null_if_token(normalize_text(c))


def header_key(name_col: Column) -> Column:
    """Normal form of a column name for alias matching."""
    return F.trim(F.regexp_replace(F.lower(normalize_text(name_col)), "[_\\-" + WHITESPACE_CLASS[1:-1] + "]+", " "))
