"""Column expressions that decode the raw text of daily sales exports.

Every function here takes and returns a ``pyspark.sql.Column`` built only from
Spark built-ins, so the decoding runs inside whole-stage code generation on the
executors and never calls back into Python.

Lenient and strict decoding
---------------------------
Each parser accepts ``on_error``:

* ``"null"`` (lenient, default): malformed text becomes null.
* ``"raise"`` (strict): the first malformed, non-null text fails the job with a
  message naming the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (the very end of the text): $ would also match before a
# final line break, letting "12\n" pass as a number.
# Localized day text: four-digit year, 年, one- or two-digit month, 月,
# one- or two-digit day, 日, ASCII digits only.
CN_DATE_PATTERN = r"^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日\z"
# Receipt open time: yyyy/MM/dd HH:mm with two-digit fields.
TICKET_TIME_PATTERN = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"
# Signed whole number in ASCII digits.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# Decimal number as written in price lists.
DECIMAL_BODY = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = f"^{DECIMAL_BODY}\\z"
# Temperature unit sign removed before the number is read.
CELSIUS = "℃"
# White space stripped from labels: ASCII white space and the ideographic space.
LABEL_SPACE = " \t\n\r\f\u000b　"
# Marker value a header line leaves in the date column.
HEADER_DATE_TEXT = "date"

_ON_ERROR = ("null", "raise")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_mode(on_error: str) -> None:
    if on_error not in _ON_ERROR:
        raise ValueError(f"on_error must be one of {_ON_ERROR}, got {on_error!r}")


def _strict(text: Column, parsed: Column, on_error: str, what: str) -> Column:
    """Return ``parsed``, or fail on non-null text that did not parse."""
    _check_mode(on_error)
    if on_error == "null":
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)),
    ).otherwise(parsed)


def parse_cn_date(text: Column | str, on_error: str = "null") -> Column:
    """``2019年2月5日`` → DATE.

    Accepts one- or two-digit month and day (zero padding allowed) and rejects
    anything else: impossible days, full-width digits, spaces, ISO text. The
    result is a plain date, so it does not depend on the session time zone.
    """
    t = _col(text)
    parsed = F.when(t.rlike(CN_DATE_PATTERN), F.try_to_date(t, "yyyy年M月d日"))
    return _strict(t, parsed, on_error, "date")


def parse_signed_int(text: Column | str, unit: str = CELSIUS, on_error: str = "null",
                     type_name: str = "int") -> Column:
    """Remove every ``unit`` sign, then read an optional minus and ASCII digits.

    ``-4℃`` → -4; ``4.5℃``, ``12°C``, ``12 ℃`` and ``--`` → null. Values outside
    the target type's range are null as well.
    """
    t = _col(text)
    rest = F.replace(t, F.lit(unit), F.lit("")) if unit else t
    parsed = F.when(rest.rlike(SIGNED_DIGITS), rest.try_cast(type_name))
    return _strict(t, parsed, on_error, "number")


def parse_grouped_long(text: Column | str, on_error: str = "null") -> Column:
    """Remove every ``,`` and read a signed 64-bit whole number.

    The grouping is not checked: ``1,234`` and ``1,2,34`` both give 1234.
    """
    t = _col(text)
    rest = F.replace(t, F.lit(","), F.lit(""))
    parsed = F.when(rest.rlike(SIGNED_DIGITS), rest.try_cast("bigint"))
    return _strict(t, parsed, on_error, "amount")


def trim_label(text: Column | str) -> Column:
    """Strip outer ASCII white space and ideographic spaces; keep case."""
    return F.btrim(_col(text), F.lit(LABEL_SPACE))


def month0(day: Column | str) -> Column:
    """Zero-based month: January 0 … December 11."""
    return F.month(_col(day)) - 1


def weekday0(day: Column | str) -> Column:
    """Sunday-based weekday: Sunday 0, Monday 1 … Saturday 6."""
    return F.dayofweek(_col(day)) - 1


def dish_id_from_path(path: Column | str) -> Column:
    """The number after ``dish_`` in a per-dish file path, as BIGINT."""
    return F.regexp_extract(_col(path), r"dish_([0-9]+)", 1).try_cast("bigint")


def store_id_from_path(path: Column | str) -> Column:
    """The number after ``store_id=`` in a file path, as BIGINT."""
    return F.regexp_extract(_col(path), r"store_id=([0-9]+)", 1).try_cast("bigint")


def parse_ticket_time(text: Column | str, on_error: str = "null") -> Column:
    """``yyyy/MM/dd HH:mm`` with two-digit fields → TIMESTAMP_NTZ (wall clock).

    Built from the parsed fields, so the value never moves with the session
    time zone and impossible date-times become null. Once the pattern has
    matched, every field sits at a fixed position and is cut out directly.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    parsed = F.when(
        t.rlike(TICKET_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)),
    )
    return _strict(t, parsed, on_error, "time")


def split_pieces(text: Column | str, separator_regex: str) -> Column:
    """Split on a regular expression and drop trailing empty pieces.

    Leading and inner empty pieces are kept: ``a;;b;;`` → [a, "", b],
    ``;a`` → ["", a], ``;;`` → []. Null stays null.
    """
    t = _col(text)
    pieces = F.split(t, separator_regex, -1)
    # 1-based position of the last non-empty piece, counted from the end.
    from_end = F.array_position(F.transform(F.reverse(pieces), lambda p: p != F.lit("")), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(pieces) - from_end + 1)
    return F.slice(pieces, F.lit(1), keep)


def list_pieces(text: Column | str, separator: str = ";") -> tuple[Column, Column]:
    """``(stripped, pieces)`` of a list packed in text with a one-character ``separator``.

    ``stripped`` is the text without trailing separators; ``pieces`` splits
    it, so trailing empty pieces are dropped and leading or inner ones kept
    (``a;;b;;`` → [a, "", b], ``;;`` → []). Unlike :func:`split_pieces` this
    uses no lambda functions, so it stays inside generated code; the
    stripped text lets a caller check the whole list with one pattern.
    """
    t = _col(text)
    sep = re.escape(separator)
    stripped = F.regexp_replace(t, f"(?:{sep})++\\z", "")
    pieces = F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(stripped, sep, -1))
    return stripped, pieces


def id_list(text: Column | str, separator: str = ";") -> Column:
    """The ids of a packed id list, or null unless every piece is ASCII digits forming a 64-bit id.

    An empty list gives an empty array. The list is checked with one pattern,
    possessive so that a list of any length needs no stack for going back,
    and cast as a whole; a piece beyond the 64-bit range casts to null and
    fails the list.
    """
    stripped, pieces = list_pieces(text, separator)
    sep = re.escape(separator)
    ids = pieces.try_cast("array<bigint>")
    whole = stripped.rlike(f"^[0-9]++(?:{sep}[0-9]++)*+\\z") & (F.size(F.array_compact(ids)) == F.size(pieces))
    return F.when((stripped == F.lit("")) | whole, ids)


def ids_in_list(text: Column | str, separator: str = ";") -> Column:
    """The pieces of a packed list that are ASCII-digit 64-bit ids, in order; other pieces are skipped."""
    stripped, _ = list_pieces(text, separator)
    sep = re.escape(separator)
    found = F.regexp_extract_all(stripped, F.lit(f"(?:^|{sep})([0-9]+)(?={sep}|\\z)"), 1)
    return F.array_compact(found.try_cast("array<bigint>"))


def decimal_list(text: Column | str, separator: str = ";") -> Column:
    """A packed list of decimal numbers as DOUBLE; null when the list is null, empty or has a bad piece."""
    stripped, pieces = list_pieces(text, separator)
    sep = re.escape(separator)
    return F.when(stripped.rlike(f"^{DECIMAL_BODY}(?:{sep}{DECIMAL_BODY})*+\\z"), pieces.try_cast("array<double>"))


def day_list(text: Column | str, separator: str = ";") -> Column:
    """A packed list of ``yyyy-MM-dd`` days as DATE; null when the list is null or a piece is not a real day.

    An empty list gives an empty array.
    """
    stripped, pieces = list_pieces(text, separator)
    sep = re.escape(separator)
    day = "[0-9]{4}-[0-9]{2}-[0-9]{2}"  # ISO calendar day, two-digit month and day
    days = pieces.try_cast("array<date>")
    whole = stripped.rlike(f"^{day}(?:{sep}{day})*+\\z") & (F.size(F.array_compact(days)) == F.size(pieces))
    return F.when((stripped == F.lit("")) | whole, days)


def parse_decimal(text: Column | str) -> Column:
    """A decimal number such as ``2.5`` or ``3`` → DOUBLE, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_header_row(date_text: Column | str) -> Column:
    """True for a header line read as data (its date cell holds ``date``)."""
    return F.coalesce(_col(date_text) == F.lit(HEADER_DATE_TEXT), F.lit(False))
