"""Model of the expected claim amount, given the insurance type, provider and accident date.

    log amount = type intercept + provider effect + calendar-month effect + yearly trend of the type

Effects are shrunk towards zero according to their sampling variance (one-way random effects), so a provider with two
claims does not get an extreme estimate. Fitting aggregates the claims once, and the model is a table of coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.models.silver import to_reporting_view
from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup
from claimlake.sources.scratch import materialize
from claimlake.sources.versioned import VersionedTable

# Years are clamped to this range around the cutoff, so placeholder dates such as 1900 cannot distort the trend.
_YEARS_BACK, _YEARS_AHEAD = 5, 2
# Ridge penalty added to the years' sum of squares, which shrinks the slope when data is sparse.
_TREND_PENALTY = 500


@dataclass(frozen=True)
class ExpectedAmountModel:
    """Model coefficients ``terms`` (termino, tipo_seguro, nivel, valor) fitted on accidents before ``cutoff``."""

    terms: DataFrame
    cutoff: date

    @classmethod
    def fit(cls, silver_df: DataFrame, cutoff: date) -> ExpectedAmountModel:
        """Fit the model on silver claims with an accident date before ``cutoff``."""
        training_df = _with_features(
            to_reporting_view(silver_df).filter(F.col("dia") < cutoff), cutoff
        )
        log_amount = F.log("importe_reclamado")
        group_stats = materialize(
            training_df.groupBy(
                "tipo_seguro", "codigo_proveedor", "_month", "_year"
            ).agg(
                F.count("*").alias("n"),
                F.avg(log_amount).alias("y"),
                F.var_pop(log_amount).alias("variance"),
            )
        )
        provider_effects = materialise(
            _compute_shrunk_means(group_stats, "codigo_proveedor")
        )
        fitted_values = provider_effects.selectExpr(
            "tipo_seguro", "codigo_proveedor", "centre + effect AS fitted"
        )
        residuals = join_lookup(
            group_stats,
            fitted_values,
            ["tipo_seguro", "codigo_proveedor"],
            match_nulls=True,
        )
        residuals = residuals.withColumn("y", F.col("y") - F.col("fitted"))
        trends = residuals.groupBy("tipo_seguro").agg(
            F.expr("sum(n * _year) / sum(n)").alias("mean_year"),
            F.expr(
                "(sum(n * _year * y) - sum(n * _year) / sum(n) * sum(n * y))"
                f" / (sum(n * _year * _year) - pow(sum(n * _year), 2) / sum(n) + {_TREND_PENALTY})"
            ).alias("slope"),
        )
        terms = [
            provider_effects.selectExpr(
                "'global'", "string(NULL)", "string(NULL)", "sum(n * centre) / sum(n)"
            ),
            provider_effects.selectExpr(
                "'tipo'", "tipo_seguro", "string(NULL)", "centre"
            ).distinct(),
            provider_effects.selectExpr(
                "'proveedor'", "tipo_seguro", "codigo_proveedor", "effect"
            ),
            _compute_shrunk_means(residuals, "_month").selectExpr(
                "'mes'", "tipo_seguro", "_month", "effect"
            ),
            trends.withColumn(
                "year", F.explode(F.sequence(F.lit(-_YEARS_BACK), F.lit(_YEARS_AHEAD)))
            ).selectExpr(
                "'anio'", "tipo_seguro", "string(year)", "slope * (year - mean_year)"
            ),
        ]
        return cls(
            reduce(DataFrame.union, terms).toDF(
                "termino", "tipo_seguro", "nivel", "valor"
            ),
            cutoff,
        )

    def save(self, table: VersionedTable) -> None:
        """Store the model as the table's next version."""
        table.overwrite(self.terms, marks={"cutoff": self.cutoff.toordinal()})

    @classmethod
    def load(
        cls, table: VersionedTable, version: int | None = None
    ) -> ExpectedAmountModel:
        """Load a saved model from ``table``."""
        commit = table.commit_of(version)
        return cls(table.read(commit.version), date.fromordinal(commit.marks["cutoff"]))

    def score(self, silver_df: DataFrame) -> DataFrame:
        """Add ``importe_esperado``, null only if the model had no training rows. Unseen levels have no effect."""
        columns_by_term = {
            "tipo": [],
            "proveedor": ["codigo_proveedor"],
            "mes": ["_month"],
            "anio": ["_year"],
        }
        scored_df = _with_features(
            to_reporting_view(silver_df), self.cutoff
        ).withColumn("_year", F.col("_year").cast("string"))
        for term, key_columns in columns_by_term.items():
            coefficients = self._term(term).select(
                "tipo_seguro", *map(F.col("nivel").alias, key_columns), "valor"
            )
            coefficients = coefficients.withColumnRenamed("valor", f"_{term}")
            scored_df = join_lookup(
                scored_df,
                coefficients,
                ["tipo_seguro", *key_columns],
                "left",
                match_nulls=True,
            )
        intercept = F.coalesce("_tipo", self._term("global").select("valor").scalar())
        effects = F.expr(
            "zeroifnull(_proveedor) + zeroifnull(_mes) + zeroifnull(_anio)"
        )
        predictions = scored_df.withColumn(
            "importe_esperado", F.exp(intercept + effects)
        )
        return predictions.drop(
            "_month", "_year", *[f"_{term}" for term in columns_by_term]
        )

    def _term(self, name: str) -> DataFrame:
        return self.terms.filter(F.col("termino") == name)


def _with_features(claims: DataFrame, cutoff: date) -> DataFrame:
    year_offset = F.greatest(
        F.least(F.year("dia") - cutoff.year, F.lit(_YEARS_AHEAD)), F.lit(-_YEARS_BACK)
    )
    has_date = F.col("dia").isNotNull()
    return claims.withColumns(
        {
            "_month": F.month("dia").cast("string"),
            "_year": F.when(has_date, year_offset),
        }
    )


def _compute_shrunk_means(group_stats: DataFrame, factor_column: str) -> DataFrame:
    """Compute, per type and factor level, the row count (n), type mean of y (centre) and shrunk offset (effect)."""
    level_stats = group_stats.groupBy("tipo_seguro", factor_column).agg(
        F.sum("n").alias("n"),
        F.expr("sum(n * y) / sum(n)").alias("mean"),
        F.expr(
            "greatest(sum(n * (variance + y * y)) - pow(sum(n * y), 2) / sum(n), 0)"
        ).alias("squares"),
    )
    type_stats = level_stats.groupBy("tipo_seguro").agg(
        F.expr("sum(n * mean) / sum(n)").alias("centre"),
        F.expr("try_divide(sum(squares), sum(n - 1))").alias("within"),
        F.expr("sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n)").alias(
            "explained"
        ),
        F.expr("sum(n) - sum(pow(n, 2)) / sum(n)").alias("evidence"),
        F.count("*").alias("levels"),
    )
    joined_stats = join_lookup(
        level_stats, materialise(type_stats), ["tipo_seguro"], match_nulls=True
    )
    between_variance = F.expr("try_divide(explained - (levels - 1) * within, evidence)")
    shrinkage_factor = "if(between > 0, between / (between + within / n), 0)"
    return joined_stats.withColumn("between", between_variance).selectExpr(
        "tipo_seguro",
        factor_column,
        "n",
        "centre",
        f"{shrinkage_factor} * (mean - centre) AS effect",
    )
