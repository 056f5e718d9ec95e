"""Flatten JSON documents into rows.

Most documents are parsed once, into Spark's VARIANT type. However, VARIANT normalizes numbers, sorts
nested keys and rejects duplicate keys. A regex selects the documents whose output is unaffected by
this. The rest use a slower fallback in the same pass, which preserves the original representation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tripline.functions.sql_text import identifier, literal

_JSON_MAP_TYPE = "map<string, string>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = literal(f'"({_STRING_BODY_PATTERN})"')
# Captures the text before the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = literal(
    rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}")*+)(-?\d[\d.eE+-]*+)'
)
# A simple object has no arrays, at most one level of nested objects, and only integers that round-trip through a long.
_FLAT_TOKEN_PATTERN = (
    rf'[^"{{}}\[\]\d-]++|"{_STRING_BODY_PATTERN}"|(?:0|-?[1-9]\d{{0,17}}+)(?![\d.eE])'
)
_SIMPLE_OBJECT_PATTERN = literal(
    rf"^\s*+\{{(?:{_FLAT_TOKEN_PATTERN}|\{{(?:{_FLAT_TOKEN_PATTERN})*+\}})*+\}}[ \t\r\n]*+\z"
)


def is_json_object(column: str) -> Column:
    """Return true where the column contains exactly one valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array with its own hash as a sentinel, since it cannot contain that hash. The
    sentinel is parsed as the second element only if the text is a single complete value.
    """
    json_col = identifier(column)
    sentinel = f"CAST(xxhash64({json_col}) AS STRING)"
    elements = f"from_json(concat('[', {json_col}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return expr(
        f"startswith(ltrim(' \\t\\r\\n', {json_col}), '{{') AND get({elements}, 1) = {sentinel}"
    )


def _last_value_sql(map_sql: str, key_sql: str) -> str:
    """Build SQL for the last value of a key. Parsed maps retain duplicate keys in their original order."""
    position = f"CAST(array_position(reverse(map_keys({map_sql})), {key_sql}) AS INT)"
    return f"get(reverse(map_values({map_sql})), {position} - 1)"


def _strip_tag_sql(value: str) -> str:
    for tag in (
        """'"' || _number_tag""",
        """_number_tag || '"'""",
        "_number_tag",
        "_string_tag",
    ):
        value = f"replace({value}, {tag}, '')"
    return value


def _extract_fields_verbatim(
    df: DataFrame, json_col: str, objects: Sequence[str], strings: Sequence[str]
) -> DataFrame:
    """Extract ``objects`` as map columns and ``strings`` as string columns from a column of valid JSON objects.

    ``from_json`` would convert numbers through a double and does not report which values were strings.
    Numbers and strings are therefore first tagged with the document's own hash, which it cannot contain.
    """
    tags = (
        f"'{json_type[0]}' || hex(xxhash64({json_col})) || '_' AS _{json_type}_tag"
        for json_type in ("string", "number")
    )
    tagged_json = f"""regexp_replace(
        regexp_replace({json_col}, {_STRING_PATTERN}, '"' || _string_tag || '$1"'),
        {_NEXT_NUMBER_PATTERN}, '$1"' || _number_tag || '$2' || _number_tag || '"')"""
    parsed_df = df.selectExpr("*", *tags).selectExpr(
        "*", f"from_json({tagged_json}, '{_JSON_MAP_TYPE}') AS _members"
    )

    def field_sql(name: str) -> str:
        return _last_value_sql("_members", f"_string_tag || {literal(name)}")

    def map_field_sql(name: str) -> str:
        entry = f"struct({_strip_tag_sql('_name')}, {_strip_tag_sql(_last_value_sql(name, '_name'))})"
        return f"map_from_entries(transform(array_distinct(map_keys({name})), _name -> {entry})) AS {name}"

    def string_field_sql(name: str) -> str:
        return f"IF(startswith({field_sql(name)}, _string_tag), {_strip_tag_sql(field_sql(name))}, NULL) AS {identifier(name)}"

    # Tagged strings and numbers are not valid JSON, so only objects parse into maps.
    nested_exprs = (
        f"from_json({field_sql(name)}, '{_JSON_MAP_TYPE}') AS {identifier(name)}"
        for name in objects
    )
    return parsed_df.selectExpr("*", *nested_exprs).selectExpr(
        *map(identifier, df.columns),
        *map(map_field_sql, map(identifier, objects)),
        *map(string_field_sql, strings),
    )


def explode_json_fields(
    df: DataFrame, column: str, objects: Sequence[str], strings: Sequence[str] = ()
) -> DataFrame:
    """Explode each document into one row per distinct key (``field_name``) across its nested ``objects``.

    Each of ``objects`` becomes a column holding that key's value as a string. Each top-level field
    in ``strings`` becomes a column repeated on every row. Duplicate keys resolve to their last
    value, and numbers keep their original formatting. Input that is not a JSON object yields no rows.
    The input is scanned once, without a shuffle.
    """
    json_col = identifier(column)
    passthrough_cols = [identifier(name) for name in df.columns if name != column]
    variant_df = df.selectExpr(
        "*",
        f"IF({json_col} RLIKE {_SIMPLE_OBJECT_PATTERN}, try_parse_json({json_col}), NULL) AS _plain",
    )
    fallback_json = when(
        col("_plain").isNull() & is_json_object(column), col(json_col)
    ).alias("_unusual")

    def coalesce_field_sql(name: str) -> str:
        variant_args = f"_plain, {literal(f'$["{name}"]')}"
        variant_value = f"try_variant_get({variant_args}, '{_JSON_MAP_TYPE if name in objects else 'string'}')"
        if name in strings:
            variant_value = f"IF(schema_of_variant(try_variant_get({variant_args})) = 'STRING', {variant_value}, NULL)"
        return f"coalesce({identifier(name)}, {variant_value}) AS {identifier(name)}"

    parsed_df = _extract_fields_verbatim(
        variant_df.select(*passthrough_cols, "_plain", fallback_json),
        "_unusual",
        objects,
        strings,
    )
    fields_df = parsed_df.selectExpr(
        *passthrough_cols, *map(coalesce_field_sql, [*objects, *strings])
    )
    key_arrays = ", ".join(
        f"coalesce(map_keys({identifier(name)}), array())" for name in objects
    )
    # explode_outer prevents Spark from inferring a filter that would parse each document again.
    exploded_df = fields_df.selectExpr(
        "*", f"explode_outer(array_distinct(concat({key_arrays}))) AS field_name"
    )
    return exploded_df.where("field_name IS NOT NULL").selectExpr(
        *passthrough_cols,
        "field_name",
        *(f"{name}[field_name] AS {name}" for name in map(identifier, objects)),
        *map(identifier, strings),
    )
