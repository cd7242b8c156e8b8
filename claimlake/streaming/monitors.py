"""Streaming jobs that monitor the feed and maintain metrics and alert tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.functions import bands, dates
from claimlake.models.gold import MONTH_AND_TYPE
from claimlake.models.silver import to_reporting_view, build_silver_claims
from claimlake.operators.sizing import materialise
from claimlake.operators.skew import join_lookup
from claimlake.reports.outliers import amount_statistics
from claimlake.schemas import CLAIM_KEY
from claimlake.sources.versioned import VersionedTable
from claimlake.streaming.runtime import (
    MicroBatch,
    StreamOptions,
    deduplicate_records,
    first_seen,
    record_dedup_key,
    start,
)
from claimlake.validation.metrics import EXPECTED_REJECT_RATE
from claimlake.validation.validator import Validator

_AMOUNT = "importe_reclamado"


def reject_rate(
    landed: DataFrame,
    validator: Validator,
    table: VersionedTable,
    options: StreamOptions,
    alert_threshold: float = 2 * EXPECTED_REJECT_RATE,
) -> StreamingQuery:
    """Maintain record count, reject count and reject rate per UTC send date, flagging rates above ``alert_threshold``."""
    validated = validator.check(landed).select(
        "registro_id", dates.utc_day(F.col("emitido_en")).alias("dia"), "valido"
    )
    daily_counts = (
        deduplicate_records(validated, options)
        .groupBy("dia")
        .agg(
            F.count("*").alias("registros"),
            F.expr("count_if(NOT valido)").alias("invalidos"),
        )
    )
    rate = F.col("invalidos") / F.col("registros")
    daily_rates = daily_counts.withColumns(
        {"tasa_rechazo": rate, "alerta": rate > alert_threshold}
    )
    return start(
        daily_rates, "complete", lambda batch: table.overwrite(batch.rows), options
    )


def monthly_kpis(
    accepted: DataFrame, table: VersionedTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain KPIs per accident month and type, matching a batch run over all claims received so far.

    State holds one row per month, type and provider. This gives exact distinct provider counts without the state
    growing with the number of claims.
    """
    by_provider = (
        to_reporting_view(build_silver_claims(accepted))
        .groupBy(*MONTH_AND_TYPE, "codigo_proveedor")
        .agg(
            F.count("*").alias("claims"),
            F.sum(_AMOUNT).alias("amount"),
            F.min(_AMOUNT).alias("least"),
            F.max(_AMOUNT).alias("greatest"),
            F.count_if("es_importe_alto").alias("high"),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        kpis = batch.rows.groupBy(*MONTH_AND_TYPE).agg(
            F.sum("claims").alias("num_siniestros"),
            F.sum("amount").alias("importe_total"),
            (F.sum("amount") / F.sum("claims")).alias("importe_promedio"),
            F.min("least").alias("importe_minimo"),
            F.max("greatest").alias("importe_maximo"),
            F.sum("high").alias("siniestros_mas_10k"),
            F.count("codigo_proveedor").alias("proveedores_distintos"),
        )
        table.overwrite(kpis)

    return start(by_provider, "complete", write_batch, options)


def high_amount_alerts(
    landed: DataFrame,
    validator: Validator,
    history: DataFrame,
    table: VersionedTable,
    options: StreamOptions,
    num_stddevs: float = 3,
) -> StreamingQuery:
    """Append one alert per valid high-amount claim, flagging outliers relative to the silver ``history``.

    The outlier thresholds (umbral) are computed once, at job startup.
    """
    threshold = F.col("media") + F.col("desviacion") * num_stddevs
    thresholds = materialise(
        amount_statistics(history).select("tipo_seguro", threshold.alias("umbral"))
    )
    high_amount_claims = validator.valid(
        landed.filter(F.col(_AMOUNT) > bands.HIGH_AMOUNT)
    )
    high_amount_claims = high_amount_claims.select(
        "registro_id", "oficina_id", "siniestro_id", "tipo_seguro", _AMOUNT
    )
    alerts = join_lookup(
        deduplicate_records(high_amount_claims, options),
        thresholds,
        ["tipo_seguro"],
        "left",
    )
    is_outlier = F.coalesce(F.col(_AMOUNT) > F.col("umbral"), F.lit(False))
    return start(
        alerts.withColumn("es_outlier", is_outlier),
        "append",
        lambda batch: batch.append_to(table),
        options,
    )


def double_filings(
    landed: DataFrame,
    validator: Validator,
    table: VersionedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain a table of accidents (person, day and amount) filed under more than one claim.

    Streaming does not support distinct counts, and a list per accident could grow unbounded. Instead, each record is
    exploded into a record-level row and a claim-level row, which are deduplicated and then counted.
    If ``remember_for`` is set, a claim redelivered after that period counts as another filing.
    """
    accident_key = ("dni_asegurado", "dia", _AMOUNT)
    valid_claims = validator.valid(landed).withColumn(
        "dia", F.col("fecha_accidente").try_cast("date")
    )
    exploded = valid_claims.withColumn("of_claim", F.explode(F.lit([False, True])))
    is_claim_row = F.col("of_claim")
    # Shuffle the accident columns only once per row: in the dedup key for claim rows, as payload for record rows.
    claim_key_columns = {
        f"filed_{name}": F.when(is_claim_row, F.col(name))
        for name in (*accident_key, *CLAIM_KEY)
    }
    dedup_key = {
        "record": F.when(~is_claim_row, record_dedup_key()),
        **claim_key_columns,
    }
    payload_columns = {
        name: F.when(~is_claim_row, F.col(name)) for name in accident_key
    }
    keyed = exploded.filter("of_claim OR registro_id IS NOT NULL").withColumns(
        dedup_key | payload_columns
    )
    records_without_id = valid_claims.filter("registro_id IS NULL").select(
        *accident_key, "emitido_en", F.lit(False).alias("of_claim")
    )
    accidents = (
        first_seen(
            keyed.select(*dedup_key, *accident_key, "emitido_en"),
            list(dedup_key),
            options,
        )
        .withColumns({name: F.coalesce(name, f"filed_{name}") for name in accident_key})
        .select(*accident_key, "emitido_en", F.isnull("record").alias("of_claim"))
        .union(records_without_id)
        .groupBy(*accident_key)
        .agg(
            F.count_if("of_claim").alias("siniestros"),
            F.expr("count_if(NOT of_claim)").alias("registros"),
            F.min("emitido_en").alias("primero"),
            F.max("emitido_en").alias("ultimo"),
        )
    )
    return start(
        accidents.filter("siniestros > 1"),
        "update",
        lambda batch: batch.merge_into(table, accident_key),
        options,
    )
