"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` ignores trailing content after the first value, and marks a well-formed document
as corrupt when one field does not match the schema. These operators distinguish those cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tenderlake.schemas import TEXT, struct

MALFORMED = "malformed"
NOT_OBJECT = "not_object"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NEXT_SCALAR_PATTERN = rf"""(?x) \G
    ( (?: [^"\d-]++ | "{_STRING_BODY}" \s*+ : )*+ )    # 1: punctuation, literals and keys
    (?: ("){_STRING_BODY}" | [\d-][\d.eE+-]*+ )        # a string, whose quote is 2, or a number
"""


def parse_objects(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse the JSON in ``column`` into a ``parsed`` struct, with any error code in ``fault``.

    ``schema`` must have string leaves, at most two levels deep. Null input is not an error, a
    non-object parent field becomes null, and duplicate keys keep their last value. Documents
    that match the schema are parsed once; the rest are reparsed with parent fields as strings.
    """
    text = F.col(column)
    parents = [field.name for field in schema if isinstance(field.dataType, StructType)]
    nested = F.col("_nested")
    flat = F.col("_flat")
    conforms = F.col("_regular")

    def extract_field(name: str) -> Column:
        value = _extract_document(nested)[name]
        if name in parents:
            value = F.when(
                conforms | _extract_document(flat)[name].startswith("{"), value
            )
        return value.alias(name)

    fallback_parse = _parse_with_sentinels(text, struct(**dict.fromkeys(parents, TEXT)))
    error_code = F.when(_is_single_value(text), NOT_OBJECT).otherwise(MALFORMED)
    return (
        _evaluate_once(df, "_nested", _parse_with_sentinels(text, schema))
        .withColumn("_regular", text.isNull() | _is_single_object(nested, text))
        .withColumn("_flat", F.when(~conforms, fallback_parse))
        .withColumn("parsed", F.struct(*map(extract_field, schema.names)))
        .withColumn(
            "fault", F.when(~conforms & ~_is_single_object(flat, text), error_code)
        )
        .drop("_nested", "_flat", "_regular")
    )


def json_shape(text: Column) -> Column:
    """Mask a JSON object's numbers as 0 and string values as " 0"; return null for other input.

    Documents that differ only in those values share a shape and can be counted together.
    """
    is_object = _is_single_object(_parse_with_sentinels(text, struct()), text)
    return F.when(is_object, F.regexp_replace(text, _NEXT_SCALAR_PATTERN, "$1$2 0$2"))


def explode_key_paths(df: DataFrame, shape_col: str) -> DataFrame:
    """Explode each shape into one (``path``, ``json_type``) row per key, two levels deep."""
    key, value = F.col("key"), F.col("value")

    def build_entry(path: Column, json_value: Column) -> Column:
        return F.struct(
            path.alias("path"), _infer_json_type(json_value).alias("json_type")
        )

    def build_child_entry(member: Column) -> Column:
        return build_entry(F.concat(key, F.lit("."), member["key"]), member["value"])

    top_level = _with_members(df, F.col(shape_col)).select("*", F.inline("_members"))
    with_children = _with_members(top_level, F.when(value.startswith("{"), value))
    children = F.coalesce(F.transform("_members", build_child_entry), F.array())
    paths = F.inline(F.array_append(children, build_entry(key, value)))
    return with_children.select(
        *[name for name in df.columns if name != shape_col], paths
    )


def _evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator, so downstream filters cannot inline and re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(value)))


def _sentinel(text: Column) -> Column:
    """Return a sentinel that the text cannot spoof without containing its own hash."""
    return F.hex(F.xxhash64(text))


def _parse_with_sentinels(text: Column, schema: StructType) -> Column:
    """Parse the text between two sentinels; only a single value leaves them at indexes 0 and 2."""
    marker = F.concat(F.lit('{"_mark":"'), _sentinel(text), F.lit('"}'))
    comma = F.lit(",")
    wrapped = F.concat(
        F.lit('{"_values":['), marker, comma, text, comma, marker, F.lit("]}")
    )
    values_type = ArrayType(StructType([*schema, *struct(_mark=TEXT)]))
    options = {**_STRICT, "columnNameOfCorruptRecord": "_corrupt"}
    return F.from_json(wrapped, struct(_values=values_type, _corrupt=TEXT), options)


def _extract_document(wrapped: Column) -> Column:
    return F.get(wrapped["_values"], 1)


def _is_single_object(wrapped: Column, text: Column) -> Column:
    before, after = (F.get(wrapped["_values"], index)["_mark"] for index in (0, 2))
    sentinels_match = before.eqNullSafe(_sentinel(text)) & after.eqNullSafe(before)
    return (
        wrapped["_corrupt"].isNull()
        & _extract_document(wrapped).isNotNull()
        & sentinels_match
    )


def _is_single_value(text: Column) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), _sentinel(text), F.lit('"]'))
    return F.get(F.from_json(wrapped, ArrayType(TEXT), _STRICT), 1) == _sentinel(text)


def _with_members(df: DataFrame, text: Column) -> DataFrame:
    """Add an object's (key, value) pairs as ``_members``, keeping the last value for each key."""
    members = F.col("_members")
    keys = members["key"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), member["key"])

    deduplicated = F.filter(members, is_last_occurrence)
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    df = _evaluate_once(
        df, "_members", F.map_entries(F.from_json(text, "map<string,string>"))
    )
    return df.withColumn(
        "_members", F.when(has_duplicates, deduplicated).otherwise(members)
    )


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value == " 0", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
