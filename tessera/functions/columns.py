"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a hashed key, so (1, NULL) and
# (NULL, 1) hash to different, non-NULL keys.  It is the sentinel of the
# common warehouse surrogate-key macro, so keys with NULL parts equal the
# keys that macro builds.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"

# Floor used by high-water marks when a table holds no change time yet.
WATERMARK_FLOOR = "1900-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column, sentinel: str = NULL_KEY_SENTINEL) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-'.

    NULL parts are replaced by ``sentinel`` first: ``concat_ws`` would skip
    them and make (1, NULL) collide with (NULL, 1).
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(sentinel)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def change_time(update_col: str | Column = "update_dt",
                load_col: str | Column = "load_dt") -> Column:
    """When a feed row changed: its update time, or its load time for a first
    version that has none."""
    return F.coalesce(_col(update_col), _col(load_col))


def watermark_floor() -> Column:
    return F.lit(WATERMARK_FLOOR).cast("timestamp_ntz")


# Unicode categories of upper case, lower case and digits, and what hides them.
MASKS = [(r"\p{Lu}", "X"), (r"\p{Ll}", "x"), (r"\p{Nd}", "n")]


def mask_text(c: str | Column) -> Column:
    """Mask a text value character by character, keeping its length.

    Upper-case letters become 'X', lower-case letters 'x' and decimal digits
    'n' (Unicode general categories Lu, Ll and Nd, matched per code point, so
    letters outside the basic plane count too); every other character,
    white space included, is kept.  NULL stays NULL.
    """
    masked = _col(c)
    for category, letter in MASKS:
        masked = F.regexp_replace(masked, category, letter)
    return masked


def mask_text_sql(column: str) -> str:
    """``mask_text`` as SQL text, for the definition of a view."""
    for category, letter in MASKS:
        column = f"regexp_replace({column}, r'{category}', '{letter}')"
    return column


def as_date(text: str | Column, fmt: str | None = None) -> Column:
    """Text to date (ISO ``yyyy-MM-dd`` unless ``fmt`` is given)."""
    return F.to_date(_col(text), fmt) if fmt else F.to_date(_col(text))


def add_days(date: str | Column, days: int | Column) -> Column:
    """A date plus a number of days (negative goes back)."""
    return F.date_add(_col(date), days if isinstance(days, Column) else F.lit(days))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as an int (negative when
    ``later`` is before ``earlier``); unlike ``-`` on dates, not an interval."""
    return F.datediff(_col(later), _col(earlier)).cast("int")


def today() -> Column:
    """The session's current date; keep it out of repeatable results."""
    return F.current_date()
