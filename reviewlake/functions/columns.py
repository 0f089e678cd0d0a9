"""Column expressions shared by the readers and the analyses.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp written exactly as ``yyyy-MM-dd HH:mm:ss``; ``\z`` so that a
# trailing newline does not slip through as ``$`` would allow.
EXACT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
EXACT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text; anything else, or an impossible
    calendar time such as Feb 30 or 25:61, gives null."""
    c = col_(c)
    return F.when(c.rlike(EXACT_TS_PATTERN), c.try_cast("timestamp_ntz"))


def exact_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date, null when malformed or unreal."""
    c = col_(c)
    return F.when(c.rlike(EXACT_DATE_PATTERN), c.try_cast("date"))


def decimal_text(c: str | Column) -> Column:
    """Read numeric text as a double; empty, null or non-numeric text is null."""
    t = F.trim(col_(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def half_up(c: str | Column, scale: int) -> Column:
    """Round half up on the value's decimal form (Spark's ``round``), as a double."""
    return F.round(col_(c), scale).cast("double")


def exact_mean(c: str | Column, scale: int) -> Column:
    """Mean of values already rounded to ``scale`` places. They are summed as
    decimals, so the order doesn't matter, and divided once, without rounding."""
    c = col_(c)
    return F.sum(c.cast(f"decimal(20,{scale})")).cast("double") / F.count(c)


def category_list(c: str | Column) -> Column:
    """Packed ``a, b, c`` text to a list: items trimmed, empty ones dropped,
    later repeats dropped, first-seen order kept; null text gives []."""
    items = F.filter(F.transform(F.split(col_(c), ","), lambda x: F.trim(x)), lambda x: x != "")
    return F.coalesce(F.array_distinct(items), F.array().cast("array<string>"))


def elite_year_list(c: str | Column) -> Column:
    """Elite text to sorted distinct years. Items are split on commas and
    trimmed; two consecutive items ``20`` and ``20`` stand for 2020; whole
    numbers from 2004 to 2030 are years. ``None``, empty and null give []."""
    joined = F.array_join(F.transform(F.split(col_(c), ","), lambda x: F.trim(x)), ",")
    merged = F.regexp_replace(joined, r"(?<![^,])20,20(?![^,])", "2020")
    years = F.transform(F.split(merged, ","), lambda x: x.try_cast("int"))
    kept = F.filter(years, lambda y: y.between(2004, 2030))
    return F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<int>"))


def friend_count(c: str | Column) -> Column:
    """Number of non-blank comma-separated ids; ``None`` and null give 0."""
    c = col_(c)
    n = F.size(F.filter(F.split(c, ","), lambda x: F.trim(x) != ""))
    return F.when(c.isNull() | (F.trim(c) == "None"), F.lit(0)).otherwise(n).cast("int")


def friend_ids(c: str | Column, own: str | Column) -> Column:
    """Distinct ids in packed friends text; blank items, ``None`` and the user's own id drop out, null gives []."""
    listed = F.transform(F.split(col_(c), ","), lambda f: F.trim(f))
    kept = F.filter(F.array_distinct(listed), lambda f: (f != "") & (f != "None") & (f != col_(own)))
    return F.coalesce(kept, F.array().cast("array<string>"))


def contains_any(c: str | Column, words, ignore_case: bool = False) -> Column:
    """True when the text contains any of ``words`` as a substring."""
    c = col_(c)
    if ignore_case:
        c = F.lower(c)
        words = [w.lower() for w in words]
    out = F.lit(False)
    for w in words:
        out = out | F.coalesce(c.contains(w), F.lit(False))
    return out


# --- tokenisers -----------------------------------------------------------


def tokens_delete(text: str | Column) -> Column:
    """Lower-case, delete every character but ASCII letters and spaces, split
    on single spaces, drop empty items. Words joined by a newline or hyphen
    glue together, as the word-count analyses expect."""
    cleaned = F.regexp_replace(F.lower(col_(text)), "[^a-z ]", "")
    toks = F.filter(F.split(cleaned, " "), lambda x: x != "")
    return F.coalesce(toks, F.array().cast("array<string>"))


def tokens_space(text: str | Column) -> Column:
    """Lower-case, turn every non ASCII letter into a space, split on runs of
    spaces, drop empty items."""
    cleaned = F.regexp_replace(F.lower(col_(text)), "[^a-z]+", " ")
    toks = F.filter(F.split(cleaned, " "), lambda x: x != "")
    return F.coalesce(toks, F.array().cast("array<string>"))


def tokens_unicode(text: str | Column) -> Column:
    """Lower-case, split on white space, keep only Unicode letters of each
    item, drop empty items. Removing non-letters that are not white space
    before splitting gives the same items in one regex pass."""
    cleaned = F.regexp_replace(F.lower(col_(text)), r"(?U)[^\p{L}\s]", "")
    toks = F.filter(F.split(cleaned, r"(?U)\s+"), lambda x: x != "")
    return F.coalesce(toks, F.array().cast("array<string>"))


def adjacent_pairs(tokens: str | Column) -> Column:
    """``[a, b, c]`` to ``["a b", "b c"]``; fewer than two tokens give []."""
    t = col_(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.when(
        n > 0,
        F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat_ws(" ", a, b)),
    ).otherwise(F.array().cast("array<string>"))


# --- repeatable sampling ----------------------------------------------------


def sample_score(key: str | Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5(seed || key) as an unsigned 32-bit integer.
    A function of the key alone, so a sample does not move with file layout."""
    digest = F.md5(F.concat(F.lit(str(seed)), col_(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_sample(key: str | Column, fraction: float, seed: int = 42) -> Column:
    return sample_score(key, seed) < F.lit(float(fraction) * 4294967296.0)
