"""Validate, inspect and update JSON strings using Spark's built-in JSON parser."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.evaluation import let

CORRUPT_RECORD = "_corrupt_record"

# Reader options that disable Spark's default extensions to the JSON standard.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_LITERAL = f'"{_STRING_CONTENT}"'
_UP_TO_PUNCTUATION = rf'(?:{_STRING_LITERAL}|[^"{{}}\[\],]++)*+[{{}}\[\],]'


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value. Never returns null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose only other element must be a sentinel: the text's hash.
    """
    sentinel = F.xxhash64(text).cast("string")
    return _after_first(text, sentinel, "string").eqNullSafe(F.array(sentinel))


def is_json_object(text: Column) -> Column:
    """Like :func:`is_json`, but for objects only. Faster because members are skipped, not copied."""
    sentinel = F.xxhash64(text).cast("string")
    rest = _after_first(
        text, F.concat(F.lit('{"end":'), sentinel, F.lit("}")), "struct<end:string>"
    )
    return (
        text.isNotNull()
        & text.rlike(r"\A\s*\{")
        & rest["end"].eqNullSafe(F.array(sentinel))
    )


def member_types(text: Column) -> Column:
    """Return ``(key, json_type)`` for each member of a well-formed JSON object."""
    members = F.arrays_zip(
        F.json_object_keys(text).alias("key"), _member_types(text).alias("json_type")
    )
    return deduplicate_keys(members)


def is_object_member(text: Column, name: str) -> Column:
    """Check whether the named member of a well-formed JSON object is itself an object."""
    any_is_object = F.from_json(text, f"`{name}` struct<>", STRICT_JSON_OPTIONS)[
        name
    ].isNotNull()
    expected = F.struct(F.lit(name).alias("key"), F.lit("object").alias("json_type"))
    last_is_object = F.array_contains(member_types(text), expected)
    # The slower check is only needed when the key may be duplicated.
    return any_is_object & ((F.regexp_count(text, F.lit(name)) == 1) | last_is_object)


def deduplicate_keys(members: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence as JSON parsers do."""

    def drop_overridden(entries: Column) -> Column:
        keys, count = entries["key"], F.size(entries)
        last_occurrences = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(keys), entry["key"])
            == count - i,
        )
        return F.when(F.size(F.array_distinct(keys)) == count, entries).otherwise(
            last_occurrences
        )

    return let(members, drop_overridden)


def to_single_line(text: Column) -> Column:
    """Remove line breaks from well-formed JSON, where they can only occur between tokens."""
    return F.trim(F.replace(F.replace(text, F.lit("\n")), F.lit("\r")))


def upsert_members(text: Column, members: Mapping[str, Column]) -> Column:
    """Add or replace members of a well-formed JSON object and return it as a single line.

    The members are spliced into the text, so all others keep their order, type and value.
    """
    names = F.lit(list(members))
    has_conflicts = F.arrays_overlap(F.json_object_keys(text), names)
    retained = F.when(has_conflicts, _drop_members(text, names)).otherwise(
        _strip_braces(text)
    )
    updates = F.to_json(
        F.struct(*(value.alias(name) for name, value in members.items()))
    )
    merged = F.ltrim(
        F.concat(retained, F.lit(","), _strip_braces(updates)), F.lit(", \t\r\n")
    )
    return to_single_line(F.concat(F.lit("{"), merged, F.lit("}")))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a well-formed JSON object, nulling only the values that do not match the schema."""
    permissive_schema = StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
    return let(
        F.from_json(text, permissive_schema, STRICT_JSON_OPTIONS),
        lambda parsed: F.when(
            parsed[CORRUPT_RECORD].isNull(), parsed.dropFields(CORRUPT_RECORD)
        ).otherwise(parse_by_level(text, schema)),
    )


def parse_by_level(text: Column, schema: DataType) -> Column:
    """Parse JSON level by level, so one schema mismatch does not null an entire map or array.

    This is the slow path. Each level's values are read as strings, and only objects and arrays are
    parsed recursively, so a string that happens to contain JSON is still treated as a string.
    """
    if isinstance(schema, StructType):
        collection_fields = [
            field for field in schema if _contains_collection(field.dataType)
        ]
        shallow_fields = [
            StructField(f.name, StringType()) if f in collection_fields else f
            for f in schema
        ]
        parsed = F.from_json(text, StructType(shallow_fields), STRICT_JSON_OPTIONS)
        for field in collection_fields:
            parse = partial(
                F.from_json,
                schema=f"`{field.name}` string",
                options=STRICT_JSON_OPTIONS,
            )
            value, blanked = (
                parse(text)[field.name],
                parse(_blank_string_values(text))[field.name],
            )
            member = let(_null_if_string(value, blanked), _make_parser(field.dataType))
            parsed = parsed.withField(field.name, member)
        return parsed
    if isinstance(schema, ArrayType):
        parse = partial(
            F.from_json, schema="array<string>", options=STRICT_JSON_OPTIONS
        )
        elements = F.zip_with(
            parse(text), parse(_blank_string_values(text)), _null_if_string
        )
        return F.transform(elements, _make_parser(schema.elementType))
    if isinstance(schema, MapType):
        members = F.zip_with(
            F.map_entries(_member_texts(text)),
            F.map_values(_member_texts(_blank_string_values(text))),
            lambda member, blanked: member.withField(
                "value", _null_if_string(member["value"], blanked)
            ),
        )
        members = F.map_from_entries(deduplicate_keys(members))
        return F.transform_values(
            members, lambda _, value: parse_by_level(value, schema.valueType)
        )
    raise TypeError(
        f"Maps and lists must hold objects, maps or lists, not {schema.simpleString()}"
    )


def _make_parser(schema: DataType) -> Callable[[Column], Column]:
    return lambda text: parse_by_level(text, schema)


def _blank_string_values(text: Column) -> Column:
    """Replace every JSON string value with an empty string, leaving keys unchanged."""
    return F.regexp_replace(
        text, rf'"(?:({_STRING_CONTENT})"(?=\s*:)|{_STRING_CONTENT}")', '"$1"'
    )


def _null_if_string(value: Column, blanked: Column) -> Column:
    return F.when(blanked != "", value)


def _contains_collection(schema: DataType) -> bool:
    if isinstance(schema, StructType):
        return any(_contains_collection(field.dataType) for field in schema)
    return isinstance(schema, ArrayType | MapType)


def _after_first(text: Column, sentinel: Column, element_type: str) -> Column:
    json_array = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.slice(
        F.from_json(json_array, f"array<{element_type}>", STRICT_JSON_OPTIONS), 2, 2
    )


def _member_texts(text: Column) -> Column:
    return F.from_json(text, "map<string,string>", STRICT_JSON_OPTIONS)


def _member_types(text: Column) -> Column:
    """Infer each member's JSON type. Strings are blanked first so none looks like another type."""
    blanked = F.map_values(_member_texts(F.regexp_replace(text, _STRING_LITERAL, '""')))
    return F.transform(
        blanked,
        lambda value: F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number"),
    )


def _strip_braces(text: Column) -> Column:
    return F.regexp_extract(text, r"(?s)\{(.*)\}", 1)


def _drop_members(text: Column, names: Column) -> Column:
    """Split the object body on top-level commas and rejoin it without the named members."""

    def scan_segment(acc: Column, segment: Column) -> Column:
        delimiter = F.right(segment, F.lit(1))
        position = acc["position"] + F.length(segment)
        depth_delta = (
            F.when(delimiter.isin("{", "["), 1)
            .when(delimiter.isin("}", "]"), -1)
            .otherwise(0)
        )
        is_split = (delimiter == ",") & (acc["depth"] == 0)
        splits = F.when(is_split, F.array_append(acc["cuts"], position)).otherwise(
            acc["cuts"]
        )
        return F.struct(position, acc["depth"] + depth_delta, splits).cast(state_schema)

    def filter_members(body: Column) -> Column:
        def split_body(splits: Column) -> Column:
            ends = F.slice(splits, 2, F.size(splits))
            return F.transform(
                ends, lambda end, i: F.substr(body, splits[i] + 1, end - splits[i] - 1)
            )

        def should_keep(member: Column) -> Column:
            keys = F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}")))
            return ~F.arrays_overlap(keys, names)

        segments = F.regexp_extract_all(body, F.lit(_UP_TO_PUNCTUATION), 0)
        initial_state = F.struct(F.lit(0), F.lit(0), F.lit([0])).cast(state_schema)
        members = F.aggregate(
            segments, initial_state, scan_segment, lambda acc: split_body(acc["cuts"])
        )
        return F.array_join(F.filter(members, should_keep), ",")

    state_schema = "struct<position: int, depth: int, cuts: array<int>>"
    return let(F.concat(_strip_braces(text), F.lit(",")), filter_members)
