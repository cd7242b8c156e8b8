"""Time-based reports: claim state history, claimant history and daily cost per insurance type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.models.silver import to_reporting_view
from claimlake.operators.ordered import OrderedGroups
from claimlake.operators.skew import detect_hot_keys, join_lookup
from claimlake.schemas import CLAIM_FIELDS, CLAIM_KEY
from claimlake.sources.scratch import materialize

_PERSON_AND_DAY = ("dni_asegurado", "dia")
_HAS_PERSON_AND_DAY = "dni_asegurado IS NOT NULL AND dia IS NOT NULL"


def build_claim_state_history(accepted: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each claim, with a validity interval (valido_desde, valido_hasta) per state.

    When a claim's events share a timestamp, only the last applies: corrections sort after accepted rows, then by
    ascending id. A cancellation closes the current interval without opening a new one.
    """
    claim_cols = ("oficina_id", *CLAIM_FIELDS)
    inserts = accepted.selectExpr(
        *claim_cols,
        "aceptado_en AS valido_desde",
        "0 AS kind",
        "fila_id AS id",
        "false AS ends"
    )
    changes = corrections.selectExpr(
        *claim_cols, "cambiado_en", "1", "cambio_id", "anulado"
    )
    events = inserts.union(changes).filter("siniestro_id IS NOT NULL")
    ordered_events = OrderedGroups(
        events, CLAIM_KEY, ["valido_desde", "kind", "id"], has_copies=True
    )
    intervals = ordered_events.with_later_min("valido_hasta", F.col("valido_desde"))
    states = intervals.filter("NOT ends AND NOT valido_hasta <=> valido_desde")
    return states.select(
        *claim_cols,
        "valido_desde",
        "valido_hasta",
        F.col("valido_hasta").isNull().alias("vigente")
    )


def with_claimant_history(claims: DataFrame) -> DataFrame:
    """Add metrics on each claimant's claims from earlier days. Requires dni_asegurado, dia and importe_reclamado.

    Non-skewed keys use a single window. Hot keys (group policyholders) are pre-aggregated by day, which bounds the
    window size by the number of days, and then joined back. Claims without a claimant or date get nulls.
    """
    amount = F.col("importe_reclamado")
    is_hot = detect_hot_keys(claims, ["dni_asegurado"])
    if is_hot is None:
        return _with_prior_claim_stats(claims, F.lit(1), amount)

    hot_claims = claims.filter(is_hot)
    daily_totals = hot_claims.groupBy(*_PERSON_AND_DAY).agg(
        F.count("*").alias("claims"), F.sum(amount).alias("amount")
    )
    hot_history = _with_prior_claim_stats(
        daily_totals, F.col("claims"), F.col("amount")
    ).drop("claims", "amount")
    non_hot_claims = _with_prior_claim_stats(claims.filter(~is_hot), F.lit(1), amount)
    return non_hot_claims.unionByName(
        join_lookup(hot_claims, materialize(hot_history), _PERSON_AND_DAY, "left")
    )


def _with_prior_claim_stats(
    df: DataFrame, claim_count: Column, amount: Column
) -> DataFrame:
    """Add prior-claim metrics per claimant, where each row represents ``claim_count`` claims totaling ``amount``."""
    claimant_window = Window.partitionBy("dni_asegurado").orderBy("_day_number")
    prior_30_days = claimant_window.rangeBetween(-30, -1)
    prior_365_days = claimant_window.rangeBetween(-365, -1)
    previous_claim_date = F.max("dia").over(
        claimant_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    metrics = {
        "previos_30d": F.coalesce(F.sum(claim_count).over(prior_30_days), F.lit(0)),
        "previos_365d": F.coalesce(F.sum(claim_count).over(prior_365_days), F.lit(0)),
        "importe_365d": F.coalesce(F.sum(amount).over(prior_365_days), F.lit(0.0)),
        "dias_desde_anterior": F.datediff("dia", previous_claim_date),
    }
    guarded_metrics = {
        name: F.when(F.expr(_HAS_PERSON_AND_DAY), metric)
        for name, metric in metrics.items()
    }
    return (
        df.withColumn("_day_number", F.unix_date("dia"))
        .withColumns(guarded_metrics)
        .drop("_day_number")
    )


def repeat_claims(silver: DataFrame) -> DataFrame:
    """Return silver claims that have a claimant and date, enriched with the claimant's recent history."""
    return with_claimant_history(to_reporting_view(silver)).filter(_HAS_PERSON_AND_DAY)


def daily_cost(silver: DataFrame) -> DataFrame:
    """Return claim count and cost per insurance type and day, with rolling 30-day and year-to-date totals.

    Missing days are zero-filled in every year in which the type has a claim. Windows run over daily aggregates.
    """
    grouped = (
        to_reporting_view(silver)
        .filter("tipo_seguro IS NOT NULL")
        .groupBy("tipo_seguro", "dia")
    )
    metrics = F.struct(
        F.count("*").alias("claims"), F.sum("importe_reclamado").alias("amount")
    )
    daily_totals = grouped.agg(metrics.alias("figures")).filter("dia IS NOT NULL")
    days_by_year = daily_totals.groupBy("tipo_seguro", F.year("dia").alias("year")).agg(
        F.map_from_entries(F.collect_list(F.struct("dia", "figures"))).alias("days")
    )
    date_spine = days_by_year.selectExpr(
        "*", "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS dia"
    )
    zero_filled = date_spine.selectExpr(
        "tipo_seguro",
        "dia",
        "coalesce(try_element_at(days, dia).claims, 0) AS siniestros",
        "coalesce(try_element_at(days, dia).amount, 0) AS importe",
    )
    last_30_days = (
        Window.partitionBy("tipo_seguro")
        .orderBy(F.unix_date("dia"))
        .rangeBetween(-29, 0)
    )
    year_to_date = Window.partitionBy("tipo_seguro", F.year("dia")).orderBy("dia")
    return zero_filled.withColumns(
        {
            "siniestros_30d": F.sum("siniestros").over(last_30_days),
            "importe_30d": F.sum("importe").over(last_30_days),
            "importe_anual": F.sum("importe").over(year_to_date),
        }
    )
