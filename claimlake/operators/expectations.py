"""Declarative data quality tests per table and column. Tests report failures without modifying the data."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Unique:
    """Check that non-null values are unique. Each duplicated value counts as one failure."""

    column: str
    name = "unique"
    rows_allowed = 1

    def concerns(self, value: Column) -> Column:
        return value.isNotNull()


@dataclass(frozen=True)
class NotNull:
    """Check that the column has no nulls. Each row with a null counts as one failure."""

    column: str
    name = "not_null"
    rows_allowed = 0

    def concerns(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that every non-null value is in ``values``. Each distinct unexpected value counts as one failure."""

    column: str
    values: tuple
    name = "accepted_values"
    rows_allowed = 0

    def concerns(self, value: Column) -> Column:
        return ~value.isin(*self.values)


DataTest = Unique | NotNull | AcceptedValues
Suite = Mapping[str, Sequence[DataTest]]


def find_failing_values(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return each test's failing values as strings (valor), with their row counts (filas)."""
    return _find_failures_by_test(tables, suite).select(
        *_test_label_columns(suite), "valor", "filas"
    )


def build_test_report(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return one row per test with its failure count (fallos) and whether it passed (superada)."""
    violations = _find_failures_by_test(tables, suite)
    is_row_level = _lookup_test_attribute(
        suite, lambda _, test: isinstance(test, NotNull)
    )
    failures = violations.select(
        "test", F.when(is_row_level, F.col("filas")).otherwise(1).alias("fallos")
    )
    all_tests = violations.sparkSession.range(
        len(_flatten_suite(suite)), numPartitions=1
    ).selectExpr("int(id)", "0")
    totals = (
        failures.union(all_tests).groupBy("test").agg(F.sum("fallos").alias("fallos"))
    )
    return totals.select(
        *_test_label_columns(suite), "fallos", (F.col("fallos") == 0).alias("superada")
    )


def all_passed(test_report: DataFrame) -> bool:
    """Return whether every test in a report from `build_test_report` passed."""
    return test_report.filter("NOT superada").isEmpty()


def _find_failures_by_test(tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return failing values keyed by test index. Each table is scanned once, regardless of how many tests it has."""
    all_tests = _flatten_suite(suite)

    def select_candidate_values(model: str) -> DataFrame:
        stack_args = []
        for test in suite[model]:
            value = F.col(test.column)
            condition = test.concerns(value)
            stack_args += [
                F.lit(all_tests.index((model, test))),
                condition,
                F.when(condition, value.cast("string")),
            ]
        unpivoted = F.stack(F.lit(len(suite[model])), *stack_args).alias(
            "test", "concerned", "valor"
        )
        return tables[model].select(unpivoted).filter("concerned")

    grouped = reduce(DataFrame.union, map(select_candidate_values, suite)).groupBy(
        "test", "valor"
    )
    rows_allowed = _lookup_test_attribute(suite, lambda _, test: test.rows_allowed)
    return grouped.agg(F.count("*").alias("filas")).filter(
        F.col("filas") > rows_allowed
    )


def _flatten_suite(suite: Suite) -> list[tuple[str, DataTest]]:
    return [(model, test) for model, tests in suite.items() for test in tests]


def _lookup_test_attribute(
    suite: Suite, getter: Callable[[str, DataTest], object]
) -> Column:
    """Return an expression that maps the index in the ``test`` column to ``getter(model, test)``."""
    return F.get(
        F.lit([getter(model, test) for model, test in _flatten_suite(suite)]), "test"
    )


def _test_label_columns(suite: Suite) -> list[Column]:
    return [
        _lookup_test_attribute(suite, lambda model, _: model).alias("modelo"),
        _lookup_test_attribute(suite, lambda _, test: test.column).alias("columna"),
        _lookup_test_attribute(suite, lambda _, test: test.name).alias("prueba"),
    ]
