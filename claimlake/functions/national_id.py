"""Validation of the Spanish national ID (DNI): eight digits and a check letter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LENGTH = 9

# Official check letters, indexed by the ID number modulo 23.
CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def expected_check_letter(national_id: Column) -> Column:
    """Return the expected check letter, or null unless the ID is eight ASCII digits and an uppercase letter."""
    number = F.substring(national_id, 1, LENGTH - 1).try_cast("int")
    letter = F.substring(F.lit(CHECK_LETTERS), number % len(CHECK_LETTERS) + 1, 1)
    return F.when(national_id.rlike(r"\A[0-9]{8}[A-Z]\z"), letter)


def state(national_id: Column) -> Column:
    """Return the first validation error for a non-null ID (CORTO, LARGO, FORMATO or LETRA), or VALIDO if it passes."""
    letter = expected_check_letter(national_id)
    return (
        F.when(F.length(national_id) < LENGTH, "CORTO")
        .when(F.length(national_id) > LENGTH, "LARGO")
        .when(letter.isNull(), "FORMATO")
        .when(~national_id.endswith(letter), "LETRA")
        .otherwise("VALIDO")
    )
