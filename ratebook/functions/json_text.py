"""Strict JSON parsing that preserves numbers exactly as written.

Provider group ids look like decimals, but `305.770` and `305.77` are different ids. Spark's JSON readers
normalise unquoted numbers, so every number is quoted before parsing.
The `_sql` functions return SQL strings for use in catalog views.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from ratebook.schemas import STRING, STRING_ARRAY, struct

_STRING = r'"(?:[^"\\]+|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SPACE = r"[ \t\r\n]*+"

# \G anchors each match to the end of the previous one, so digits inside strings never match as numbers.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]+|{_STRING})*+)({_NUMBER})(?!{_SPACE}:)'

# Fast path: nearly all input arrays contain only plain words and numbers, and can be split on commas.
_PLAIN_ELEMENT = rf'(?:"[\w.-]+"|{_NUMBER})'
_PLAIN_LIST = rf"^\[{_PLAIN_ELEMENT}(?:, ?{_PLAIN_ELEMENT})*+\]\z"

_STARTS_SCALAR = rf'^{_SPACE}["0-9-]'
_BLANK_OR_NULL = rf"^(?: *+|{_SPACE}null{_SPACE})\z"

_END_SENTINEL = "\ufffeend"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647')"


def _quote_numbers_sql(text: str) -> str:
    return f"""regexp_replace({text}, r'{_NEXT_NUMBER}', '$1"$2"')"""


def _parse_via_variant_sql(text: str, type_ddl: str) -> str:
    # The parser stops after the first value. The sentinel is the second element only if the text is exactly one value.
    wrapped = f"""try_parse_json(concat('[', {_quote_numbers_sql(text)}, ',"{_END_SENTINEL}"]'))"""

    def unwrap_sql(pair: str) -> str:
        is_single_value = (
            f"try_variant_get({pair}, '$[1]', 'string') = '{_END_SENTINEL}'"
        )
        return f"if({is_single_value}, try_variant_get({pair}, '$[0]', '{type_ddl}'), NULL)"

    # A lambda avoids parsing twice, but would disable codegen for flat lists, which rarely reach this path.
    is_flat = type_ddl in (STRING.simpleString(), STRING_ARRAY.simpleString())
    return (
        unwrap_sql(wrapped)
        if is_flat
        else f"transform(array({wrapped}), pair -> {unwrap_sql('pair')})[0]"
    )


def _is_json_sql(text: str) -> str:
    """Build SQL that checks whether the text is exactly one complete JSON value.

    Only such a value parses to the end when wrapped both as an object member and as the contents of an array.
    """
    wrapped = (
        f"""concat('{{"value":{left}', {text}, '{right},"end":true}}')"""
        for left, right in (("", ""), "[]")
    )
    return " AND ".join(
        f"from_json({document}, 'end boolean', {_STRICT_JSON_OPTIONS}).end"
        for document in wrapped
    )


def _parse_by_level_sql(text: str, schema: DataType, depth: int = 0) -> str:
    """Build SQL that parses one nesting level at a time, so a type mismatch nulls only the affected value."""
    lambda_var = f"part_{depth}"
    if isinstance(schema, StructType):
        parsed = f"from_json({text}, '{', '.join(f'`{name}` string' for name in schema.names)}', {_STRICT_JSON_OPTIONS})"
        if any(field.dataType != STRING for field in schema):
            fields = (
                f"'{f.name}', {_parse_by_level_sql(f'{lambda_var}.`{f.name}`', f.dataType, depth + 1)}"
                for f in schema
            )
            parsed = f"transform(array({parsed}), {lambda_var} -> named_struct({', '.join(fields)}))[0]"
        return f"if({text} RLIKE r'^{_SPACE}[{{]', {parsed}, NULL)"
    if isinstance(schema, ArrayType) and schema.elementType != STRING:
        element = _parse_by_level_sql(lambda_var, schema.elementType, depth + 1)
        return f"transform({_parse_by_level_sql(text, STRING_ARRAY)}, {lambda_var} -> {element})"
    return (
        text
        if schema == STRING
        else f"from_json({text}, '{schema.simpleString()}', {_STRICT_JSON_OPTIONS})"
    )


def parse_json_sql(text: str, schema: DataType) -> str:
    """Build the SQL expression for `parse_json`.

    Parsing as a variant is the fast path, but a variant cannot exceed 128 MiB or, in most sessions, contain
    duplicate keys. Valid JSON that cannot be parsed as a variant falls back to level-by-level parsing.
    """
    quoted = _quote_numbers_sql(text)
    if schema == STRING:
        wrapped = f"concat('[', {quoted}, ']')"
        quoted = f"get({_parse_by_level_sql(wrapped, STRING_ARRAY)}, 0)"
    fallback = f"if({_is_json_sql(text)}, {_parse_by_level_sql(quoted, schema)}, NULL)"
    return (
        f"coalesce({_parse_via_variant_sql(text, schema.simpleString())}, {fallback})"
    )


def as_variant(column: str) -> Column:
    """Parse the named string column as a variant.

    Return null if the JSON is malformed, too large or, in most sessions, has duplicate keys.
    """
    return expr(_parse_via_variant_sql(column, "variant"))


def parse_json(column: str, schema: DataType) -> Column:
    """Parse the named string column with the given schema. Return null for malformed JSON.

    Keys are case-sensitive, and the last value of a duplicate key is used. A value of the wrong type becomes null
    without affecting the rest.
    """
    return expr(parse_json_sql(column, schema))


def parse_valid_json(column: str, schema: DataType) -> Column:
    """Parse JSON that is known to be valid. Equivalent to `parse_json`, but more than twice as fast.

    This uses `from_json`, which drops an entire array if one element has the wrong type, so the rare
    records it flags as corrupt fall back to `parse_json`.
    """
    wrapped = concat(lit('{"value":'), expr(_quote_numbers_sql(column)), lit("}"))
    parsed = from_json(
        wrapped,
        struct(value=schema, misfit=STRING),
        {"columnNameOfCorruptRecord": "misfit"},
    )
    fallback = parse_json(column, schema)
    return transform(
        array(parsed),
        lambda row: coalesce(when(row.misfit.isNotNull(), fallback), row.value),
    )[0]


def json_field(column: str, key: str) -> Column:
    """Extract a top-level JSON field as a string. Return null if it is missing or null, or the JSON is malformed."""
    return parse_json(column, struct(**{key: STRING}))[key]


def json_list(column: str) -> Column:
    """Parse a JSON array as an array of strings, preserving null elements. Return null for any other input."""
    text = col(column)
    split_values = split(
        replace(replace(btrim(text, lit("[]")), lit('"')), lit(" ")), ","
    )
    return (
        when(text.rlike(_PLAIN_LIST), split_values)
        .when(text == "[]", array())
        .when(text.contains("]"), parse_json(column, STRING_ARRAY))
    )


def service_codes(column: str) -> Column:
    """Parse a JSON array, string or number as an array of place-of-service codes. Return null for any other input."""
    scalar = parse_json(column, STRING)
    return coalesce(
        json_list(column),
        when(col(column).rlike(_STARTS_SCALAR) & scalar.isNotNull(), array(scalar)),
    )


def classify_service_code(column: str) -> Column:
    """Classify the service code text as 'missing', 'array', 'scalar' or 'invalid'."""
    text = col(column)
    return (
        when(text.rlike(_PLAIN_LIST), "array")
        .when(text.isNull() | text.rlike(_BLANK_OR_NULL), "missing")
        .when(service_codes(column).isNull(), "invalid")
        .when(text.rlike(_STARTS_SCALAR), "scalar")
        .otherwise("array")
    )
