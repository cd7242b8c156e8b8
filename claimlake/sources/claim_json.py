"""Parse the six claim fields from JSON Lines (one object per line) or legacy exports (one array per file).

Parsing adds three working columns to each record:

==============  ==========================================================================
``_is_object``  whether the record is exactly one JSON object
``_json``       a struct with the JSON type of each claim field, or 'missing'
``_input``      a struct with the text of each claim field; null if it is null or missing
==============  ==========================================================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions import json_values
from claimlake.operators.projection import with_columns_once
from claimlake.schemas import CLAIM_FIELDS, CLAIM_TYPES
from claimlake.sources.json_files import has_content, read_lines

WORKING_COLUMNS = ("_is_object", "_json", "_input")

# Each export is read by a single task. Above this size, its elements are rebalanced before the more expensive steps.
_LARGE_EXPORT_BYTES = 2**22

# Fast path: about 90% of lines contain exactly the six keys, in order and without escapes. A regex reads these much
# faster than a JSON parser, and in most of them every value also has its declared type.
_STANDARD_LINE_PATTERN = json_values.object_pattern(
    dict.fromkeys(CLAIM_FIELDS, json_values.CAPTURED_TOKEN)
)
_VALUE_PATTERNS_BY_TYPE = {
    "bigint": json_values.INTEGER,
    "double": json_values.NUMBER,
    "string": json_values.PLAIN_STRING,
}
WELL_TYPED_LINE_PATTERN = json_values.object_pattern(
    {name: _VALUE_PATTERNS_BY_TYPE[dtype] for name, dtype in CLAIM_TYPES.items()}
)
DECLARED_JSON_TYPES = tuple(
    "string" if dtype == "string" else "number" for dtype in CLAIM_TYPES.values()
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON in ``texto`` and add the working columns."""
    text = F.col("texto")
    replacement = "\n".join(f"${group + 1}" for group in range(len(CLAIM_FIELDS)))
    matched = lines.withColumn(
        "_matched", F.regexp_replace(text, _STANDARD_LINE_PATTERN, replacement)
    )
    regex_tokens = F.when(F.col("_matched") != text, F.split("_matched", "\n"))
    parsed = matched.withColumn(
        "_tokens",
        regex_tokens.otherwise(json_values.parse_object_tokens(text, CLAIM_FIELDS)),
    )

    tokens = {
        name: F.expr(f"_tokens[{index}]") for index, name in enumerate(CLAIM_FIELDS)
    }
    working_cols = {
        "_is_object": F.col("_tokens").isNotNull(),
        "_json": F.struct(
            *[
                json_values.json_type(token).alias(name)
                for name, token in tokens.items()
            ]
        ),
        "_input": F.struct(
            *[
                json_values.token_text(token).alias(name)
                for name, token in tokens.items()
            ]
        ),
    }
    return with_columns_once(parsed, working_cols).drop("_matched", "_tokens")


def parse_exports(exports: DataFrame) -> DataFrame:
    """Explode ``contenido`` into one row per array element, with its ``indice``, ``texto`` and the working columns.

    A file that is not exactly one JSON array produces a single row with indice -1 and the full text.
    """
    other_cols = [
        name for name in exports.columns if name not in ("contenido", "_bytes")
    ]

    def explode_elements(files: DataFrame) -> DataFrame:
        files = with_columns_once(
            files, {"_elements": json_values.parse_marked_elements(F.col("contenido"))}
        )
        files = files.selectExpr(
            *other_cols,
            "_elements",
            "if(_elements IS NULL, contenido, NULL) AS _broken",
        )
        return files.selectExpr(
            *other_cols,
            "_broken",
            "posexplode(coalesce(_elements, array(''))) AS (_place, _element)",
        )

    size = (
        F.col("_bytes")
        if "_bytes" in exports.columns
        else F.zeroifnull(F.octet_length("contenido"))
    )
    small_files = exports.filter(size <= _LARGE_EXPORT_BYTES)
    large_files = exports.filter(size > _LARGE_EXPORT_BYTES)
    elements = explode_elements(small_files).union(
        explode_elements(large_files).hint("rebalance")
    )
    records = elements.select(
        *other_cols,
        "_broken",
        F.expr("if(_broken IS NULL, _place, -1L) AS indice"),
        json_values.element_text(F.col("_element")).alias("texto"),
    )
    return (
        parse_lines(records)
        .withColumn("texto", F.coalesce("_broken", "texto"))
        .drop("_broken")
    )


def parse_typed_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into the six typed claim fields; ``corrupto`` flags lines that are not one JSON object."""
    parsed = parse_lines(lines.filter(has_content(F.col("texto"))))
    return _with_declared_types(parsed, is_corrupt=~F.col("_is_object"))


def parse_typed_exports(exports: DataFrame) -> DataFrame:
    """Parse array elements into the six typed claim fields; ``corrupto`` flags files that are not one JSON array."""
    return _with_declared_types(parse_exports(exports), is_corrupt=F.col("indice") < 0)


def read_claim_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON Lines files under ``path`` with `parse_typed_lines`, keeping each row's source file (fichero)."""
    return parse_typed_lines(read_lines(spark, path).select("fichero", "texto"))


def _with_declared_types(parsed: DataFrame, is_corrupt: Column) -> DataFrame:
    """Cast the claim fields. Numeric fields are null unless given a JSON number; string fields accept any value."""

    def cast_field(name: str, data_type: str) -> Column:
        if data_type == "string":
            return F.col(f"_input.{name}")
        return F.expr(
            f"if(_json.{name} = 'number', try_cast(_input.{name} AS {data_type}), NULL)"
        )

    fields = {
        name: cast_field(name, data_type) for name, data_type in CLAIM_TYPES.items()
    }
    return parsed.withColumns({**fields, "corrupto": is_corrupt}).drop(
        "texto", *WORKING_COLUMNS
    )
