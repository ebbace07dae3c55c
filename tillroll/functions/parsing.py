"""Column expressions that turn raw text into typed values.

Every parser is a ``Column -> Column`` function built only from Spark's
built-in expressions, so it stays inside whole-stage codegen and gives the
same result whether ``spark.sql.ansi.enabled`` is on or off: text that does
not have the expected shape becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number: optional sign, digits, optionally '.' and digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The whole-number part of a value of that shape.
WHOLE_PART_PATTERN = r"^([+-]?[0-9]+)"
# Strict calendar date: four-digit year, two-digit month and day.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Lenient calendar date: year, optional month and day of one or two digits,
# optionally followed by a space or 'T' and anything (such as a time of day).
LENIENT_DATE_PATTERN = r"^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?$"

MONEY_TYPE = "decimal(18,2)"


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def key_text(c: Column | str) -> Column:
    """A surrogate key, id or free text as a string; integers become decimal text."""
    return _text(c)


def parse_int(c: Column | str) -> Column:
    """Trimmed numeric text to int: the fraction is dropped, junk or overflow is NULL."""
    t = F.trim(_text(c))
    whole = F.regexp_extract(t, WHOLE_PART_PATTERN, 1)
    return F.when(t.rlike(NUMBER_PATTERN), whole.try_cast("int")).cast("int")


def parse_money(c: Column | str) -> Column:
    """Trimmed numeric text to decimal(18,2), rounded half away from zero; junk is NULL."""
    t = F.trim(_text(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(MONEY_TYPE)).cast(MONEY_TYPE)


def parse_double(c: Column | str) -> Column:
    """Trimmed numeric text to double; junk such as 'medium' is NULL."""
    t = F.trim(_text(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")).cast("double")


def parse_date_strict(c: Column | str) -> Column:
    """Text read strictly as yyyy-MM-dd; any other shape or an impossible date is NULL."""
    t = _text(c)
    return F.when(t.rlike(STRICT_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd")).cast("date")


def parse_date_lenient(c: Column | str) -> Column:
    """Trimmed text read leniently as year[-month[-day]] with optional trailing time.

    A missing month or day is 1; an impossible date or any other text is NULL.
    """
    t = F.trim(_text(c))
    return F.when(t.rlike(LENIENT_DATE_PATTERN), t.try_cast("date")).cast("date")


def date_from_parts(day: Column | str, month: Column | str, year: Column | str) -> Column:
    """Birth date from its parts: day and month left-padded to two characters, then the year,
    read strictly as ddMMyyyy. A NULL part or an impossible date gives NULL."""
    text = F.concat(F.lpad(_text(day), 2, "0"), F.lpad(_text(month), 2, "0"), _text(year))
    return F.try_to_date(text, "ddMMyyyy")


def key_number(c: Column | str) -> Column:
    """A text key compared as a number, for ordering and date arithmetic."""
    return F.trim(_text(c)).try_cast("bigint")
