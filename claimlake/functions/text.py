"""Normalisation of manually entered codes."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.schemas import LINES_OF_BUSINESS

# The micro sign, U+00B5, is the first character after 'z' with an uppercase mapping.
_BEYOND_ASCII_LETTERS = r"[^\x00-\xB4]"


def normalised_type(text: Column) -> Column:
    """Uppercase an insurance type and trim spaces. Other whitespace, such as non-breaking spaces, is preserved.

    Full Unicode case mapping is slow and takes seconds to load on each executor, so it is only applied where needed.
    """
    return (
        F.when(text.isin(*LINES_OF_BUSINESS), text)
        .when(text.rlike(_BEYOND_ASCII_LETTERS), F.upper(F.trim(text)))
        .otherwise(ascii_upper(F.trim(text)))
    )


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that accented or look-alike characters cannot produce a valid code."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)
