"""Edge case tests for column expressions."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from claimlake.functions import bands, dates, money, national_id, text
from claimlake.reports.layers import register_functions
from tests.brute_force import parse_date
from tests.odd_tables import INF, NAN, EDGE_CASE_VALUES
from tests.support import settings


def apply_column_function(spark, function, data_type, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("banding", "labels"),
    [
        (bands.lake_range, "bajo bajo medio alto alto alto alto alto alto"),
        (bands.report_category, "BAJO BAJO MEDIO ALTO ALTO ALTO ALTO ALTO ALTO"),
        (
            bands.silver_category,
            "BAJO BAJO MEDIO MEDIO ALTO ALTO ALTO SIN_CLASIFICAR SIN_CLASIFICAR",
        ),
        (bands.segment, "BAJO BAJO MEDIO MEDIO ALTO ALTO MUY MUY MUY"),
    ],
)
def test_band_boundaries(spark, banding, labels):
    amounts = [-1.0, 999.99, 1000.0, 5000.0, 5000.01, 20000.0, 20000.01, None, NAN]
    assert [
        label.split()[0]
        for label in apply_column_function(spark, banding, "double", amounts)
    ] == labels.split()
    sql_labels = apply_column_function(
        spark, lambda _: F.expr(banding.sql("value")), "double", amounts
    )
    assert sql_labels == apply_column_function(spark, banding, "double", amounts)


def test_registers_category_and_percentage_sql_functions(spark):
    for _ in range(2):
        register_functions(spark)
    select_list = (
        "categorizar_importe(5000), indice_estacional(1, 3), indice_estacional(1, 0)"
    )
    assert tuple(spark.sql(f"SELECT {select_list}").first()) == ("ALTO", 33.33, None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_is_strict_and_never_raises(spark, ansi):
    date_strings = EDGE_CASE_VALUES["fecha_accidente"] + [
        "0001-01-01",
        "1582-10-10",
        "1900-02-29",
        "2000-02-29",
        "9999-12-31",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(
            spark, dates.exact_day, "string", date_strings
        ) == [parse_date(value) for value in date_strings]
        parsed_with_time = apply_column_function(
            spark, dates.day_with_optional_time, "string", date_strings
        )
    assert parsed_with_time == [
        parse_date(value, with_time=True) for value in date_strings
    ]


def test_only_day_first_dates_are_converted_to_iso(spark):
    date_strings = [
        "3/4/2025",
        "31/02/2025",
        "3/4/25",
        "003/4/2025",
        "2025-04-03",
        None,
    ]
    assert apply_column_function(
        spark, dates.day_first_to_iso, "string", date_strings
    ) == ["2025-04-03", "2025-02-31", *date_strings[2:]]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 1, 31, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    assert apply_column_function(spark, dates.utc_day, "timestamp", timestamps) == [
        date(2026, 1, 31),
        date(1969, 12, 31),
    ]


def test_cents_rounds_decimal_value_half_away_from_zero(spark):
    rng = random.Random(3)
    amounts = [1.005, 2.675, -2.675, 0.004999, 1e15 + 0.25, 1.5e22]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in range(1, 16)
        for _ in range(300)
    ]
    expected = [
        (Decimal(repr(amount)) * 100).quantize(Decimal(1), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert apply_column_function(
        spark, money.cents, "double", [*amounts, None, NAN, INF, -INF]
    ) == [*expected, None, None, None, None]
    assert apply_column_function(
        spark, money.total_cents, "double", [*amounts, None, NAN, INF]
    ) == [sum(expected)]


@pytest.mark.parametrize(
    ("half_even", "mode"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_ratios_are_rounded_exactly(spark, half_even, mode):
    pairs = [(n, d) for n in range(-12, 13) for d in (-8, -3, 1, 7, 8, 40, 200)]
    pairs += [
        (5 * 10**15 - 1, 10**18),
        (5 * 10**15, 10**18),
        (5 * 10**15 + 1, 10**18),
        (-(2**62), 1),
    ]
    ratio = money.rounded_ratio(F.col("n"), F.col("d"), 2, half_even=half_even)
    actual = (
        spark.createDataFrame([*pairs, (1, 0), (None, 1)], "n bigint, d bigint")
        .select(ratio)
        .collect()
    )
    with localcontext(prec=60):
        expected = [
            float((Decimal(n) / d).quantize(Decimal("0.01"), mode)) for n, d in pairs
        ]
    assert [row[0] for row in actual] == [*expected, None, None]


def test_amount_formatting_matches_python_repr(spark):
    amounts = [
        60000.0,
        60000.25,
        30000.010000000002,
        1e7,
        123456789.125,
        9999999999999998.0,
        1e16,
        1.5e300,
        2e23,
        INF,
    ]
    assert apply_column_function(spark, money.shortest_text, "double", amounts) == [
        repr(amount) for amount in amounts
    ]


def test_national_id_validation_states(spark):
    # Synthetic IDs.
    states = {
        "12345678Z": "VALIDO",
        "00000000T": "VALIDO",
        "12345678A": "LETRA",
        "12345678z": "FORMATO",
    }
    states |= {"1234567Z\n": "FORMATO", "𝟏𝟐𝟑𝟒𝟓𝟔𝟕𝟖Z": "FORMATO"}
    states |= {"12345678": "CORTO", "": "CORTO", "12345678Z\n": "LARGO"}
    assert apply_column_function(spark, national_id.state, "string", states) == list(
        states.values()
    )


def test_normalised_type_follows_unicode_uppercase_rules(spark):
    values = [f"a{chr(code_point)}b" for code_point in range(0x180)]
    assert apply_column_function(spark, text.normalised_type, "string", values) == [
        value.upper() for value in values
    ]


def test_normalised_type_trims_only_ascii_spaces_and_ascii_upper_skips_non_ascii(spark):
    assert apply_column_function(
        spark, text.normalised_type, "string", [" vehículo ", "\tcoche\xa0"]
    ) == ["VEHÍCULO", "\tCOCHE\xa0"]
    assert apply_column_function(
        spark, text.ascii_upper, "string", ["ſalud", "vehículo"]
    ) == ["ſALUD", "VEHíCULO"]
