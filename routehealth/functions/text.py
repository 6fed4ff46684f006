"""Helpers for splitting, joining and strictly casting delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routehealth.schemas import SIGNAL_TYPE

WHITESPACE = " \t\r\n\x0b\x0c"
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}

# Spark's casts also accept padding, "NaN", "1f" and the like, so validate the format first.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_PLAIN_NUMBER_PATTERN = rf"\A{_DECIMAL_PATTERN}\z"
_NUMBER_PATTERN = rf"\A{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?\z"


def split_pipe_fields(text: Column | str) -> Column:
    """Split on every pipe, preserving empty fields. Quoting is not supported."""
    return F.split(text, r"\|")


def join_pipe_fields(*values: Column | str) -> Column:
    """Join values with pipes. Nulls become empty fields, so positions are preserved."""
    fields = [(F.col(value) if isinstance(value, str) else value) for value in values]
    return F.array_join(F.array(*[field.cast("string") for field in fields]), "|", "")


def escape_line_breaks(text: Column | str) -> Column:
    """Percent-encode line breaks and percent signs so that any text fits on one line."""
    for character, escape_sequence in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape_sequence))
    return text


def unescape_line_breaks(text: Column | str) -> Column:
    for character, escape_sequence in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escape_sequence), F.lit(character))
    return text


def replace_with_spaces(text: Column, characters: str) -> Column:
    """Replace each of ``characters`` with a space."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def trimmed(text: Column | str, characters: str = WHITESPACE) -> Column:
    return F.btrim(text, F.lit(characters))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, following the rules for hostname comparison."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: Column | str) -> Column:
    """Return the 28-byte SHA-224 hash of a string, a collision-resistant join or grouping key."""
    return F.unhex(F.sha2(text, 224))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def as_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer; return null otherwise."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def as_number(text: Column) -> Column:
    """Parse a finite number such as ``5.``, ``.5`` or ``-1e2``; return null otherwise."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def as_signal(text: Column) -> Column:
    """Parse a number as ``SIGNAL_TYPE``, rounding half away from zero; null on overflow.

    Values in scientific notation are range-checked as doubles first, because the decimal cast
    rejects ``0e99`` and would try to expand ``1e-999999999`` digit by digit.
    """
    decimal_value = text.try_cast(SIGNAL_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    bounded_value = F.when(magnitude < 1e-5, F.lit(0).cast(SIGNAL_TYPE)).when(
        magnitude < 1e9, decimal_value
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), decimal_value).when(
        text.rlike(_NUMBER_PATTERN), bounded_value
    )


def parse_milliseconds(response_time: Column) -> Column:
    """Parse a response time such as ``1.5 ms``; return null otherwise."""
    number_text = F.left(response_time, F.length(response_time) - 3)
    return F.when(response_time.endswith(" ms"), as_number(number_text))
