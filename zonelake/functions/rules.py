"""Column rules of the trusted zone, as JVM-side Spark expressions.

Every rule is a plain ``Column`` builder so it stays inside whole-stage codegen;
none of them needs Python at run time.

The feed is dirty: dates mix ISO text, day-first text and junk; ages hold
fractions, padding and words. The rules below are lenient: a value they cannot
read becomes NULL instead of failing the job, whatever the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.schema import RECOVERED

# An integer with optional sign and a dropped decimal fraction, outer white space allowed.
_LENIENT_INT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
# A fraction without digits before the point, which counts as 0.
_BARE_FRACTION = r"^\s*[+-]?\.\d*\s*$"
# A date as text: four-digit year, then optional month and day, a time part only after a full date.
_DATE_SHAPE = r"(?s)^\s*\d{4}(-\d{1,2}(-\d{1,2}([ T].*)?)?)?\s*$"
# A day-first date, a time part allowed after a space.
_DAY_FIRST = r"(?s)^\s*(\d{1,2})/(\d{1,2})/(\d{4})( .*)?\s*$"
# The text a municipality code becomes after cleaning: digits only.
_DIGITS = r"^\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c: Column | str, formats: tuple[str, ...] = ()) -> Column:
    """Text to date: ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` (missing parts 1).

    A full date may be followed by a space or ``T`` and any text (a time part);
    outer white space is ignored. Anything else, or an impossible date, is NULL.
    The shape check keeps years to four digits without a sign; the rest is
    Spark's own string-to-date cast in its non-failing form.

    ``formats`` adds datetime patterns tried in order when the rule gives NULL,
    for a feed known to use another layout (for example ``"d/M/yyyy H:mm:ss"``).
    The trusted rules use none.
    """
    text = _col(c)
    parsed = F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text))
    if not formats:
        return parsed
    trimmed = F.trim(text)
    return F.coalesce(parsed, *[F.try_to_date(trimmed, fmt) for fmt in formats])


def day_first_date(c: Column | str) -> Column:
    """Text ``d/M/yyyy`` to date, alone or before a space and any text; NULL for anything else."""
    text = _col(c)
    return F.when(text.rlike(_DAY_FIRST), F.try_to_date(F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1")))


def lenient_int(c: Column | str) -> Column:
    """Text to int: optional sign, digits, an optional ``.fraction`` dropped toward zero.

    Outer white space is ignored. The point needs no digits on either side: ``42.``
    gives 42, ``.5`` and ``.`` give 0. Exponents, commas, words, empty text and
    values beyond the 32-bit range give NULL.
    """
    text = _col(c)
    return (F.when(text.rlike(_BARE_FRACTION), F.lit(0))
            .otherwise(F.regexp_extract(text, _LENIENT_INT, 1).try_cast("int")))


def age_in_years(age: Column, unit: Column) -> Column:
    """An int age in years, given its unit: ``1`` years, ``2`` months, ``3`` days. Negative ages give NULL."""
    return F.when(age >= 0, F.when(unit == F.lit("1"), age.cast("double"))
                  .when(unit == F.lit("2"), age / F.lit(12.0))
                  .when(unit == F.lit("3"), age / F.lit(365.0)))


def department_name(c: Column | str) -> Column:
    """Lower-case, then strip outer U+0020 spaces; tabs and accents stay."""
    return F.trim(F.lower(_col(c)))


def code_text(c: Column | str) -> Column:
    """A municipality code as text; both sides of the enrichment join use it."""
    return _col(c).cast("string")


def clean_code(c: Column | str) -> Column:
    """Suggested repair of a municipality code.

    Removes outer white space, one trailing ``.0`` and leading zeros; NULL when
    what is left is not a non-empty run of digits.
    """
    stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    no_suffix = F.regexp_replace(stripped, r"\.0$", "")
    no_zeros = F.regexp_replace(no_suffix, r"^0+", "")
    return F.when(no_zeros.rlike(_DIGITS), no_zeros)


def day_span(end: Column | str, start: Column | str) -> Column:
    """Signed days from ``start`` to ``end`` after lenient date parsing."""
    return F.datediff(lenient_date(end), lenient_date(start))


def recovery_days(recovery: Column | str = "fecha_recuperacion",
                  diagnosis: Column | str = "fecha_diagnostico") -> Column:
    """Illness duration: recovery date minus diagnosis date, in days."""
    return day_span(recovery, diagnosis)


def counted_recovery_days(outcome: Column | str = "recuperado",
                          recovery: Column | str = "fecha_recuperacion",
                          diagnosis: Column | str = "fecha_diagnostico") -> Column:
    """The duration where the outcome is exactly ``Recuperado``, else NULL."""
    return F.when(_col(outcome) == F.lit(RECOVERED), recovery_days(recovery, diagnosis))


def count_where(condition: Column) -> Column:
    """Rows for which ``condition`` is true (NULL counts as false); never NULL."""
    return F.count(F.when(condition, F.lit(1)))


def age_band(age: Column | str) -> Column:
    """Ten-year band of an int age: '00-09' ... '80-89', '90+', 'invalida' or 'desconocida'."""
    a = _col(age)
    lower = (F.floor(a / 10) * 10).cast("int")
    return (F.when(a.isNull(), F.lit("desconocida"))
            .when(a < 0, F.lit("invalida"))
            .when(a >= 90, F.lit("90+"))
            .otherwise(F.format_string("%02d-%02d", lower, lower + 9)))


def monday_of(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def ingest_stamp(instant: Column | str) -> Column:
    """A UTC ``timestamp_ntz`` as yyyyMMdd_HHmmss, which sorts in time order as text."""
    return F.date_format(_col(instant), "yyyyMMdd_HHmmss")


def json_record(*columns: str) -> Column:
    """Each row as one JSON object keyed by column name, NULLs written as null."""
    fields = [F.col(c) for c in columns] if columns else [F.col("*")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
