"""Column expressions shared by the loaders and reports.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the UUID epoch (1582-10-15 00:00 UTC) and the Unix epoch,
# in 100-nanosecond ticks, as fixed by RFC 4122.
UUID_EPOCH_OFFSET_TICKS = 122192928000000000

_V1_UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split text at every comma and drop trailing empty fields.

    This is the classic "split on a delimiter" rule of line-oriented loaders:
    no quoting, no trimming, leading and inner empty fields kept.
    ``'a,b,,'`` -> ``[a, b]``; ``',a,,b'`` -> ``['', a, '', b]``; ``',,'`` -> ``[]``;
    ``''`` -> ``['']``.
    """
    c = _col(line)
    return F.when(c.rlike(r"^,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, r",+\z", ""), ",", -1)
    )


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``-12.50``."""
    return _col(c).rlike(_DECIMAL_PATTERN)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a plain integer such as ``1033149``."""
    return _col(c).rlike(_INTEGER_PATTERN)


def iso_day(c: Column | str) -> Column:
    """The date of a text that is exactly ``YYYY-MM-DD`` and an existing day, else null."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def us_day(c: Column | str) -> Column:
    """The date of a text that is exactly ``MM/DD/YYYY`` and an existing day, else null."""
    text = _col(c)
    iso = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), iso.try_cast("date"))


def fail_when(condition: Column, message: Column) -> Column:
    """A predicate that raises ``message`` for rows where ``condition`` holds.

    Used as a ``where`` clause so that the check can never be pruned away the
    way an unused projected column can.
    """
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))


def uuid_v1_ticks(u: Column | str) -> Column:
    """The 60-bit timestamp of a version-1 UUID, in 100 ns ticks since 1582-10-15.

    Returns null for text that is not a version-1 UUID.
    """
    c = _col(u)
    hexdigits = F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))
    return F.when(c.rlike(_V1_UUID_PATTERN), F.conv(hexdigits, 16, 10).cast("bigint"))


def uuid_v1_time(u: Column | str) -> Column:
    """The instant encoded in a version-1 UUID, truncated to microseconds (UTC)."""
    since_unix = uuid_v1_ticks(u) - F.lit(UUID_EPOCH_OFFSET_TICKS)
    # Whole-number division: a double is too coarse for today's instants.
    return F.timestamp_micros(F.call_function("div", since_unix - F.pmod(since_unix, F.lit(10)), F.lit(10)))


def uuid_v1_from(ts: Column | str, node: Column | str) -> Column:
    """Stamp a version-1 UUID text from a timestamp and a unique non-negative integer.

    The node field carries ``node`` as 12 hex digits, so ids are unique as long
    as ``(ts, node)`` is; the clock sequence is fixed at ``8000``.
    """
    ticks = F.unix_micros(_col(ts)) * F.lit(10) + F.lit(UUID_EPOCH_OFFSET_TICKS)
    h = F.lpad(F.lower(F.hex(ticks)), 15, "0")
    return F.concat_ws(
        "-",
        F.substring(h, 8, 8),
        F.substring(h, 4, 4),
        F.concat(F.lit("1"), F.substring(h, 1, 3)),
        F.lit("8000"),
        F.lpad(F.lower(F.hex(_col(node).cast("bigint"))), 12, "0"),
    )


def as_set(arr: Column | str) -> Column:
    """Read an array as a set: sorted ascending, repeats removed; null stays null."""
    return F.array_sort(F.array_distinct(_col(arr)))


def map_as_text(m: Column | str) -> Column:
    """Read a map of numbers as a map of plain decimal text."""
    return _col(m).cast("map<string,string>")


def _shortest_scientific(x: Column) -> Column:
    """Shortest ``%.Ne`` rendering of ``x`` that reads back to the same double.

    Tries precisions 0..16 in one higher-order expression (compact generated
    code) and keeps the first that round-trips; 17 significant digits always do.
    """
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x),
    )
    exact = F.filter(candidates, lambda text: text.cast("double") == x)
    return F.coalesce(F.get(exact, 0), F.format_string("%.16e", x))


def _java_style_from_scientific(x: Column, sci: Column) -> Column:
    """Render a ``d.ddde+XX`` text in the JVM's standard double notation."""
    mantissa = F.substring_index(sci, "e", 1)
    exponent = F.substring_index(sci, "e", -1).cast("int")
    negative = mantissa.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"^-", ""), r"\.", "")
    digits = F.regexp_replace(digits, r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    frac_sci = F.when(n > 1, F.substring(digits, 2, 1000)).otherwise(F.lit("0"))
    scientific = F.concat(F.substring(digits, 1, 1), F.lit("."), frac_sci, F.lit("E"), exponent.cast("string"))
    int_part = F.when(
        exponent >= 0,
        F.rpad(F.substring(digits, 1, exponent + 1), exponent + 1, "0"),
    ).otherwise(F.lit("0"))
    frac_plain = F.when(
        exponent >= 0, F.substring(digits, exponent + 2, 1000)
    ).otherwise(F.concat(F.repeat(F.lit("0"), -exponent - 1), digits))
    frac_plain = F.when(frac_plain == "", F.lit("0")).otherwise(frac_plain)
    plain = F.concat(int_part, F.lit("."), frac_plain)
    magnitude = F.abs(x)
    body = F.when((magnitude >= 1e-3) & (magnitude < 1e7), plain).otherwise(scientific)
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)


def double_text(c: Column | str) -> Column:
    """A double as the shortest decimal text that reads back to the same value.

    Plain notation with at least one fractional digit for zero and
    ``1e-3 <= |x| < 1e7`` (``-1010.0``), otherwise scientific with one leading
    digit (``1.0E7``, ``-2.5E-4``).  Null stays null.

    The JVM's own cast already produces this form and is used for almost every
    value; only texts with 16 or more significant digits, where older JVMs can
    print a longer-than-needed form, are re-derived by searching the shortest
    round-tripping precision.
    """
    x = _col(c)
    jvm_text = x.cast("string")
    mantissa_digits = F.length(
        F.regexp_replace(F.regexp_replace(F.substring_index(jvm_text, "E", 1), r"[^0-9]", ""), r"^0+", "")
    )
    finite = ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    needs_check = finite & (x != 0) & (mantissa_digits >= 16)
    return F.when(needs_check, _java_style_from_scientific(x, _shortest_scientific(x))).otherwise(jvm_text)
