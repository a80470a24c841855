"""Strict single-pass JSON parsing that preserves each field's JSON type for validation."""

import secrets
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgate.functions.reuse import built_once
from riskgate.functions.times import ISO_TIME_OPTIONS, parse_iso_time
from riskgate.schemas import to_ddl, wire_name

# Column in which ``with_json_fields`` stores the parsed object.
BODY = "_body"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Randomized so that a crafted payload cannot close the envelope or spoof an unquoted token.
_TOKEN_MARKER = secrets.token_hex(8)
_NULL_TOKENS_SQL = f"('{_TOKEN_MARKER}null', '{_TOKEN_MARKER}NaN')"

# Keeps Spark's generated methods under the JVM's 8,000-byte limit for JIT compilation.
_FIELDS_PER_GENERATOR = 4

# Starting at the end of the previous match, skip punctuation and strings to the next unquoted value.
_BARE_TOKEN_PATTERN = (
    r'\G((?:[\s{}\[\]:,]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null|NaN)(?=\s*[,}\]])"
)


def with_parsed_json(
    df: DataFrame, name: str, json_col: Column, data_type: str, **options: str
) -> DataFrame:
    """Add a parsed JSON column, null unless the input is exactly one value of ``data_type``.

    ``from_json`` ignores trailing content and returns partial results for malformed documents, so
    the input is wrapped in an envelope whose last key is reached only if the whole input is well
    formed. Unwrapping with a generator also stops downstream filters from repeating the parse.
    """
    wrapped = F.concat(
        F.lit('{"items":['), json_col, F.lit(f'],"seal":"{_TOKEN_MARKER}"}}')
    )
    schema = f"items array<{data_type}>, seal string, broken string"
    envelope = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS | options)
    is_well_formed = f"_envelope.seal = '{_TOKEN_MARKER}' AND _envelope.broken IS NULL"
    valid_items = F.expr(
        f"if({is_well_formed} AND size(_envelope.items) = 1, _envelope.items, NULL)"
    )
    return df.withColumn("_envelope", envelope).select(
        *df.columns, F.explode_outer(valid_items).alias(name)
    )


def with_json_fields(
    df: DataFrame, json_col: Column, field_types: dict[str, str]
) -> DataFrame:
    """Add a column per JSON field, plus ``BODY``, which is null unless the input is a JSON object.

    Each field type is ``timestamp`` or a type supported by ``cast_variant_strict``. Missing fields
    and type mismatches yield null.
    """
    raw_types = {
        wire_name(name): "string" if kind == "timestamp" else "variant"
        for name, kind in field_types.items()
    }
    parsed_df = with_parsed_json(df, BODY, json_col, f"struct<{to_ddl(raw_types)}>")
    return _with_converted_fields(
        parsed_df, (_convert_field(name, kind) for name, kind in field_types.items())
    )


def with_exact_json_fields(
    df: DataFrame, json_col: Column, field_types: dict[str, str]
) -> DataFrame:
    """Like ``with_json_fields``, but string fields keep non-string values as their exact JSON text.

    Unquoted NaN becomes null in every field and is the only non-standard token allowed. Spark's
    parser normalizes numbers and cannot distinguish unquoted from quoted NaN, so an extra pass
    first quotes each unquoted token with a marker prefix, preserving both its type and its text.
    """
    marked_json = F.regexp_replace(
        json_col, _BARE_TOKEN_PATTERN, f'$1"{_TOKEN_MARKER}$2"'
    )
    fields_ddl = to_ddl({wire_name(name): "string" for name in field_types})
    parsed_df = with_parsed_json(
        df, BODY, marked_json, f"struct<{fields_ddl}>", allowNonNumericNumbers="false"
    )
    return _with_converted_fields(
        parsed_df,
        (_decode_marked_field(name, kind) for name, kind in field_types.items()),
    )


def has_key(name: str) -> Column:
    """Check whether the parsed object contains a key. Use after ``with_json_fields``."""
    return F.expr(f"{_raw_field_path(name)} IS NOT NULL")


def has_value(name: str) -> Column:
    """Check that a field is present and not null or NaN. Use after ``with_exact_json_fields``."""
    return F.expr(f"coalesce({_raw_field_path(name)} NOT IN {_NULL_TOKENS_SQL}, false)")


def cast_variant_strict(value: Column, kind: str) -> Column:
    """Cast a variant to string, boolean, bigint or double; return null on a JSON type mismatch."""
    actual_type = F.schema_of_variant(value)
    # There are many numeric types, so exclude the only two non-numeric types that cast to double.
    type_matches = (
        ~actual_type.isin("STRING", "BOOLEAN")
        if kind == "double"
        else actual_type == kind.upper()
    )
    return F.when(type_matches, value.try_cast(kind))


def json_record(columns: Iterable[str]) -> Column:
    """Serialize the columns, in order, to a JSON object with explicit nulls and UTC timestamps."""
    fields_sql = ", ".join(f"`{name}` AS `{wire_name(name)}`" for name in columns)
    return F.to_json(
        F.expr(f"struct({fields_sql})"),
        ISO_TIME_OPTIONS | {"ignoreNullFields": "false"},
    )


def _raw_field_path(name: str) -> str:
    return f"{BODY}.`{wire_name(name)}`"


def _with_converted_fields(df: DataFrame, fields: Iterable[Column]) -> DataFrame:
    """Add fields via a Spark generator so each is converted once, however many filters use it."""
    for field_batch in batched(fields, _FIELDS_PER_GENERATOR):
        df = df.select("*", F.inline(F.array(F.struct(*field_batch))))
    return df


@built_once
def _convert_field(name: str, kind: str) -> Column:
    raw_field = F.col(_raw_field_path(name))
    return (
        parse_iso_time(raw_field)
        if kind == "timestamp"
        else cast_variant_strict(raw_field, kind)
    ).alias(name)


@built_once
def _decode_marked_field(name: str, kind: str) -> Column:
    """Strip token markers from a field and convert it to the target type.

    Uses SQL because building these expressions with the Column API takes longer than processing a
    small batch.
    """
    if kind == "timestamp":
        return _convert_field(name, kind)
    raw_field = _raw_field_path(name)
    is_unmarked = f"NOT contains({raw_field}, '{_TOKEN_MARKER}')"
    is_present = f"{raw_field} NOT IN {_NULL_TOKENS_SQL}"
    is_unquoted = f"startswith({raw_field}, '{_TOKEN_MARKER}')"
    token = f"if({is_unquoted} AND {is_present}, substr({raw_field}, {len(_TOKEN_MARKER) + 1}), NULL)"
    restored_text = f"""regexp_replace({raw_field}, '^{_TOKEN_MARKER}|"{_TOKEN_MARKER}([^"]*)"', '$1')"""
    sql_by_type = {
        "string": f"CASE WHEN {is_unmarked} THEN {raw_field} WHEN {is_present} THEN {restored_text} END",
        "boolean": f"CASE {raw_field} WHEN '{_TOKEN_MARKER}true' THEN true WHEN '{_TOKEN_MARKER}false' THEN false END",
    }
    return F.expr(sql_by_type.get(kind, f"try_cast({token} AS {kind})")).alias(name)
