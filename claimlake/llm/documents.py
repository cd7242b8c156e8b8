"""Shared helpers for text operators: document keys and block-wise column computation.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Other columns pass through, unless a result column
of the same name overwrites them. Intermediate columns never collide with the caller's columns, regardless of name.

A document is identified by its (doc_id, text) pair. Duplicate rows count as one document and all receive the same
result. Documents are ordered by doc_id, nulls last, with ties broken by the hash of the text.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from claimlake.llm.texts import BLOCK_BYTES, iter_blocks
from claimlake.sources.scratch import ScratchTables

DOCUMENT_KEY = ["doc", "variant"]
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Word delimiters: either ASCII whitespace, or every ASCII byte except digits and lowercase letters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(
    byte for byte in range(128) if not chr(byte).isdigit() and not chr(byte).islower()
)

_MAX_ID = 2**63 - 1


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns of ``df`` not in ``names``, ignoring case. ``names`` must be lowercase."""
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in names
    ]


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Project ``docs`` to (doc, variant, text, row): a non-null key, the text, and a struct of the other columns."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64("text").alias("variant"),
        F.col("text").cast("string").alias("text"),
        F.struct(*columns_except(docs, "text")).alias("row"),
    )


def restore_columns(
    keyed_df: DataFrame, original_df: DataFrame, result_cols: Sequence[str]
) -> DataFrame:
    """Restore the columns of ``original_df`` from the ``row`` struct; ``result_cols`` replace them or are appended."""
    aliases = {
        name: f"field_{i}"
        for i, name in enumerate(keyed_df.schema["row"].dataType.names)
    }
    # Unpack the whole struct at once. Spark would push individual fields down through earlier generators and lose some.
    unpacked_df = keyed_df.select(
        *result_cols, F.inline(F.array("row")).alias(*aliases.values())
    )
    restored_cols = [
        (
            name.lower()
            if name.lower() in result_cols
            else F.col(aliases[name]).alias(name)
        )
        for name in original_df.columns
    ]
    return unpacked_df.select(
        *restored_cols,
        *[
            name
            for name in result_cols
            if name not in map(str.lower, original_df.columns)
        ],
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    *,
    keep: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of ``df``, returning the ``keep`` columns followed by its ``schema`` columns."""
    fields = [
        StructField(name, df.schema[name].dataType) for name in keep
    ] + StructType.fromDDL(schema).fields
    names = [field.name for field in fields]

    def process_partition(batches):
        for block in iter_blocks(batches, "text", block_bytes):
            yield pa.record_batch(
                [*(block[name] for name in keep), *map(pa.array, func(block))],
                names=names,
            )

    return df.mapInArrow(process_partition, StructType(fields))


def apply_passes(
    df: DataFrame, passes: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``passes`` in order, materialising between them so that a task only holds the state of one pass."""
    checkpoints = []
    with ScratchTables() as scratch:
        for i, transform in enumerate(passes):
            if i:
                df = scratch.add(df)
                scratch.release(*checkpoints)
                checkpoints = [df]
            df = transform(df)
        for table in checkpoints:
            scratch.keep(table)
    return df
