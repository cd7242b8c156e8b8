"""Strict JSON parsing that preserves each value's JSON type and original representation.

On its own, ``from_json`` cannot distinguish ``"12"`` from ``12`` or a null from a missing key. It also reformats
numbers and ignores trailing content. Validation needs these details, so values are parsed as *tokens*: a string is an
opening quote plus its unescaped content (``"HOGAR``); any other value is its JSON text (``12.50``, ``null``, ``[1]``).

Before parsing, every scalar is encoded as a *marked* string: ``"abc"`` becomes ``"~abc"`` and ``12.50`` becomes
``"12.50~"``. Spark then reads all values losslessly as strings. Marking never makes malformed JSON well-formed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for JSON values. A plain string has no escape sequences.
INTEGER = r"-?(?:0|[1-9][0-9]*+)"
NUMBER = rf"{INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LITERAL = f"(?>{NUMBER}|true|false|null)"
_PLAIN_CONTENT = r'[^"\\\x00-\x1f]*+'
PLAIN_STRING = f'"{_PLAIN_CONTENT}"'
CAPTURED_TOKEN = f'("{_PLAIN_CONTENT}(?=")|{_LITERAL}(?!"))"?+'

_ANY_CONTENT = r'(?:[^"\\]++|\\.)*+'
_SCALAR = rf'"({_ANY_CONTENT})"|(?<![^\[,:\s])({_LITERAL})(?!\s*+:)'
_MARKED_SCALAR = rf'"([^"~]++)~"|(")~({_ANY_CONTENT}")'

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_TYPE_BY_FIRST_CHARACTER = """map('"', 'string', 'n', 'null', 't', 'boolean', 'f', 'boolean', '[', 'array', '{', 'object')"""


def object_pattern(value_patterns: Mapping[str, str]) -> str:
    """Build a regex for a line holding one JSON object with exactly the given keys and value patterns, in order."""
    members = ", ?".join(
        f'"{key}": ?{pattern}' for key, pattern in value_patterns.items()
    )
    return rf"\A[ \t\r]*+\{{{members}\}}[ \t\r]*+\z"


def parse_object_tokens(text: Column, keys: Sequence[str]) -> Column:
    """Return an array of the tokens for ``keys``, or null if ``text`` is not exactly one JSON object.

    Missing keys yield null elements. Keys are case-sensitive, and duplicate keys resolve to the last value.
    """

    def extract_tokens(parsed: Column, sentinel: Column) -> Column:
        return F.when(
            sentinel["end"].isNotNull(),
            F.transform(F.array(*[parsed[f"~{key}"] for key in keys]), _unmark_token),
        )

    fields = ", ".join(f"`~{key}`: string" for key in keys)
    return _parse_with_sentinel(
        text, f"struct<{fields}, end: string>", '{"end":""}', extract_tokens
    )


def parse_object_members(text: Column) -> Column:
    """Return a JSON object's ``keys`` and value ``types`` in order, including duplicates.

    The result is null if ``text`` is not exactly one object.
    """

    def extract_members(parsed: Column, sentinel: Column) -> Column:
        keys = F.transform(F.map_keys(parsed), _drop_first_character)
        types = F.transform(F.transform(F.map_values(parsed), _unmark_token), json_type)
        return F.when(
            F.map_contains_key(sentinel, "end"),
            F.struct(keys.alias("keys"), types.alias("types")),
        )

    return _parse_with_sentinel(
        text, "map<string, string>", '{"end":""}', extract_members
    )


def parse_marked_elements(text: Column) -> Column:
    """Return a JSON array's marked elements, or null if ``text`` is not exactly one array. See `element_text`."""

    def extract_elements(parsed: Column, sentinel: Column) -> Column:
        return F.when(F.array_contains(sentinel, "end"), parsed)

    return _parse_with_sentinel(text, "array<string>", '["end"]', extract_elements)


def element_text(marked: Column) -> Column:
    """Convert an element from `parse_marked_elements` to compact JSON text."""
    quoted = F.regexp_replace(
        F.to_json(F.array(_drop_first_character(marked))), r"\A\[|\]\z", ""
    )
    return F.when(marked.startswith("~"), quoted).otherwise(_unmark_token(marked))


def json_type(token: Column) -> Column:
    """Return a token's JSON type (string, number, boolean, null, array or object), or 'missing' for a SQL null."""
    type_name = F.try_element_at(
        F.expr(_TYPE_BY_FIRST_CHARACTER), F.substring(token, 1, 1)
    )
    return F.coalesce(type_name, F.when(token.isNull(), "missing").otherwise("number"))


def token_text(token: Column) -> Column:
    """Return a string token's content or any other token's JSON text. JSON nulls and missing tokens yield null."""
    return F.when(token.startswith('"'), _drop_first_character(token)).when(
        token != "null", token
    )


def _unmark_token(marked: Column) -> Column:
    return (
        F.when(marked.startswith("~"), F.overlay(marked, F.lit('"'), 1))
        .when(marked.endswith("~"), F.substring_index(marked, "~", 1))
        .otherwise(F.regexp_replace(marked, _MARKED_SCALAR, "$1$2$3"))
    )


def _drop_first_character(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def _parse_with_sentinel(
    text: Column,
    data_type: str,
    sentinel: str,
    extract: Callable[[Column, Column], Column],
) -> Column:
    """Parse the array ``[marked text, sentinel]`` and apply ``extract`` to its first two elements.

    The sentinel is unmarked, so the input cannot spoof it: it comes second only if the text is exactly one value.
    Failed parses are expensive, so text that does not end with the sentinel's closing bracket is skipped.
    """
    marked = F.regexp_replace(text, _SCALAR, '"$2~$1"')
    document = F.concat(F.lit('{"values":['), marked, F.lit(f",{sentinel}]}}"))
    parsed = F.from_json(
        document, f"struct<values: array<{data_type}>, broken: string>", _STRICT
    )

    def extract_if_valid(result: Column) -> Column:
        return F.when(
            result["broken"].isNull(),
            extract(F.get(result["values"], 0), F.get(result["values"], 1)),
        )

    has_closing_bracket = text.rlike(rf"\{sentinel[-1]}\s*+\z")
    return F.when(
        has_closing_bracket, F.get(F.transform(F.array(parsed), extract_if_valid), 0)
    )
