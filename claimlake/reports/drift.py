"""Schema drift detection for raw claim files, based on the observed keys and their JSON types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions import json_values
from claimlake.operators.projection import with_columns_once
from claimlake.schemas import CLAIM_FIELDS
from claimlake.sources.claim_json import DECLARED_JSON_TYPES, WELL_TYPED_LINE_PATTERN


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Count lines and files per top-level key (clave) and JSON type, skipping lines that are not a single JSON object.

    Absent claim fields are reported as 'missing'. Undeclared keys (``declarada`` is false) are dropped by validation.
    """
    members_df = _count_lines_by_schema(lines_df).select(
        "*", F.inline(_last_per_key(F.col("members")))
    )
    return members_df.groupBy(
        "clave", "tipo_json", F.col("clave").isin(*CLAIM_FIELDS).alias("declarada")
    ).agg(
        F.sum("lineas").alias("lineas"),
        F.count_distinct("fichero_id").alias("ficheros"),
        F.min("primera_linea_id").alias("primera_linea_id"),
    )


def _count_lines_by_schema(lines_df: DataFrame) -> DataFrame:
    """Count lines per file and schema, listing the keys and types in ``members``, sorted by key and position.

    Nearly all lines in a file share a schema, so aggregating first leaves few rows to explode. Well-typed lines skip
    JSON parsing.
    """
    text = F.col("texto")
    is_well_typed = F.col("well_typed")
    flagged_df = with_columns_once(
        lines_df, {"well_typed": text.rlike(WELL_TYPED_LINE_PATTERN)}
    )
    parsed_df = with_columns_once(
        flagged_df,
        {"shape": F.when(~is_well_typed, json_values.parse_object_members(text))},
    )
    schema_counts_df = (
        parsed_df.filter("well_typed OR shape IS NOT NULL")
        .groupBy("fichero_id", "shape")
        .agg(F.count("*").alias("lineas"), F.min("linea_id").alias("primera_linea_id"))
    )

    # Prepend a 'missing' default for every claim field; an actual value sorts later and overrides it.
    fields = F.lit(list(CLAIM_FIELDS))
    missing_types = F.lit(["missing"] * len(CLAIM_FIELDS))
    keys = F.concat(fields, F.coalesce("shape.keys", fields))
    types = F.concat(
        missing_types, F.coalesce("shape.types", F.lit(list(DECLARED_JSON_TYPES)))
    )
    members = F.arrays_zip(
        keys.alias("clave"),
        F.sequence(F.lit(1), F.size(types)),
        types.alias("tipo_json"),
    )
    return schema_counts_df.select(
        "fichero_id",
        "lineas",
        "primera_linea_id",
        F.sort_array(members).alias("members"),
    )


def _last_per_key(members: Column) -> Column:
    return F.filter(
        members,
        lambda member, i: ~member["clave"].eqNullSafe(F.get(members, i + 1)["clave"]),
    )
