"""String trimming, case normalisation and strict numeric parsing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, lower, translate, when

WHITESPACE_CHARS = " \t\r\n"
NUMBER_PATTERN = rf"\A[{WHITESPACE_CHARS}]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[{WHITESPACE_CHARS}]*\z"
INTEGER_PATTERN = rf"\A[{WHITESPACE_CHARS}]*[+-]?[0-9]+[{WHITESPACE_CHARS}]*\z"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE_CHARS))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalise_label(text: Column | str) -> Column:
    """Trim and lowercase a label so that its variants compare equal."""
    return lower(trimmed(text))


def normalise_label_or_empty(text: Column | str) -> Column:
    """Apply ``normalise_label``, replacing null with an empty string."""
    return coalesce(normalise_label(text), lit(""))


def parse_bigint(text: Column) -> Column:
    """Parse a bigint, returning null if the text is not a plain integer or overflows."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_float(text: Column) -> Column:
    """Parse a float, returning null if the text is not numeric or the result is not finite."""
    value = text.try_cast("float")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_amount(text: Column) -> Column:
    """A decimal(18,2), rounded half up, or null if the text is no number or does not fit.

    The size is judged on a double first: rescaling a decimal such as 1e-999999999 would stall
    the task.
    """
    magnitude = F.abs(text.try_cast("double"))
    return when(
        text.rlike(NUMBER_PATTERN),
        when(magnitude < 0.001, "0").when(magnitude <= 1e16, text),
    ).try_cast("decimal(18,2)")
