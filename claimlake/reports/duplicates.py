"""Duplicate claim detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.components import connected_components
from claimlake.operators.skew import join_lookup
from claimlake.schemas import CLAIM_FIELDS, CLAIM_KEY
from claimlake.sources.scratch import ScratchTables, materialize

# Valid records with the same claimant, date and amount describe the same accident.
ACCIDENT_KEY = ("dni_asegurado", "fecha_accidente", "importe_reclamado")


def find_duplicate_keys(accepted: DataFrame) -> DataFrame:
    """Return the row count, variant count (1 for exact duplicates) and first and last row id per duplicate claim key.

    Duplicates are rare, so they are detected by key first and only the matching rows are compared in full.
    """
    keyed_claims = accepted.filter("siniestro_id IS NOT NULL")
    duplicate_keys = materialize(
        keyed_claims.groupBy(*CLAIM_KEY).count().filter("count > 1").drop("count")
    )
    arrival_order = F.struct("aceptado_en", "fila_id")
    variants = (
        join_lookup(keyed_claims, duplicate_keys, CLAIM_KEY, "left_semi")
        .groupBy("oficina_id", *CLAIM_FIELDS)
        .agg(
            F.count("*").alias("rows"),
            F.min(arrival_order).alias("first"),
            F.max(arrival_order).alias("last"),
        )
    )
    return variants.groupBy(*CLAIM_KEY).agg(
        F.sum("rows").alias("filas"),
        F.count("*").alias("variantes"),
        F.min("first")["fila_id"].alias("primera_fila_id"),
        F.max("last")["fila_id"].alias("ultima_fila_id"),
    )


def assign_accident_groups(valid_claims: DataFrame) -> DataFrame:
    """Group valid records that are transitively linked by a shared claim key or accident key.

    Each record gets its group's minimum registro_id (grupo_id), record count and claim count.
    Graph nodes are claims. The claims of an accident are linked to one representative claim rather than pairwise.
    """
    with ScratchTables() as scratch:
        records = _with_claim_nodes(
            valid_claims.select("registro_id", *CLAIM_KEY, *ACCIDENT_KEY).distinct()
        )
        accidents = records.groupBy(*ACCIDENT_KEY).agg(
            F.min("node").alias("source"), F.max("node").alias("last")
        )
        refiled = join_lookup(
            records, scratch.add(accidents.filter("source < last")), ACCIDENT_KEY
        )
        components = connected_components(
            scratch.add(refiled.selectExpr("source", "node AS target")), scratch
        )

        linked_claims = records.filter("registro_id = node").join(components, "node")
        groups = linked_claims.groupBy("component").agg(
            F.min("node").alias("grupo_id"),
            F.sum("size").alias("registros"),
            F.count("*").alias("siniestros"),
        )
        group_lookup = materialize(join_lookup(components, groups, ["component"]))
    return join_lookup(records, group_lookup, ["node"], "left").select(
        "registro_id",
        F.coalesce("grupo_id", "node").alias("grupo_id"),
        F.coalesce("registros", "size").alias("registros"),
        F.coalesce("siniestros", F.lit(1)).alias("siniestros"),
    )


def _with_claim_nodes(records: DataFrame) -> DataFrame:
    """Replace each record's claim key with the claim's minimum registro_id (node) and record count (size)."""
    with ScratchTables() as scratch:
        records = scratch.add(records)
        claims = records.groupBy(*CLAIM_KEY).agg(
            F.min("registro_id").alias("node"), F.count("*").alias("size")
        )
        joined = join_lookup(
            records, scratch.add(claims.filter("size > 1")), CLAIM_KEY, "left"
        ).drop(*CLAIM_KEY)
        return materialize(
            joined.withColumn("node", F.coalesce("node", "registro_id")).fillna(
                1, "size"
            )
        )
