"""Column expressions for product specs: JSON objects whose keys and types vary between documents.

``parse`` returns a ``map<string,string>`` in source key order. Its values are *tokens* that preserve the JSON
type and original formatting: ``|text`` is a string, ``1.50|`` a number, ``true`` and ``false`` are booleans, null
is null, and arrays and objects are JSON containing such tokens. The other functions decode and encode tokens.

Spark's built-in parsers lose information the catalogue jobs need: VARIANT sorts keys, normalises numbers and rejects
duplicate keys, and a plain ``from_json`` map cannot distinguish ``64`` from ``"64"``. Tagging strings and numbers with
a ``|`` marker before ``from_json`` preserves this information and keeps execution in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions.logic import once

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SCALAR = rf'"({_STRING_BODY})"|({_NUMBER})(?!\s*:)'
_MARKED_SCALAR = rf'(")\|({_STRING_BODY}")|"({_NUMBER})\|"'
_SURROGATE_PAIR = r"\\uD[89AB]\w\w\\uD[C-F]\w\w"
_ESCAPE_OR_TEXT = rf"{_SURROGATE_PAIR}|\\u\w{{4}}|\\.|[^\\]+"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARKED_KEY = rf'"\|{_STRING_BODY}":'

# Deduplicates keys inside a nested token. Lexemes are pushed onto a stack (top at index 0), and each closing
# bracket reduces the stack down to its matching opening bracket. The entry above a key is that key's value.
_DEDUPLICATE_KEYS_SQL = rf"""
token -> CASE WHEN NOT startswith(token, '|') AND contains(token, '{{')
    AND exists(array(regexp_extract_all(token, r'{_MARKED_KEY}', 0)), keys -> size(array_distinct(keys)) < size(keys))
THEN aggregate(
    regexp_extract_all(token, r'"{_STRING_BODY}":?|[\[\]{{}}]|\w+', 0),
    CAST(array() AS array<string>),
    (stack, piece) -> CASE WHEN piece NOT IN (']', '}}') THEN array_prepend(stack, piece) ELSE transform(
        array(reverse(slice(stack, 1, int(array_position(stack, translate(piece, ']}}', '[{{'))) - 1))),
        inside -> array_prepend(
            slice(stack, size(inside) + 2, size(stack)),
            stack[size(inside)] || array_join(if(piece = ']', inside, transform(
                array_distinct(filter(inside, key -> endswith(key, ':'))),
                key -> key || stack[int(array_position(stack, key)) - 2]
            )), ',') || piece
        )
    )[0] END
)[0] ELSE token END
"""


def _read(json_text: Column, sentinel: str, element_type: str) -> Column:
    """Parse ``[json_text, sentinel]``. The unmarked sentinel is at index 1 only after exactly one valid JSON value."""
    marked_json = F.regexp_replace(json_text, _SCALAR, '"$2|$1"')
    return F.from_json(
        F.concat(F.lit("["), marked_json, F.lit(f",{sentinel}]")),
        f"array<{element_type}>",
        _STRICT_JSON_OPTIONS,
    )


def _strip_marker(token: Column) -> Column:
    return F.substr(token, F.lit(2))


def _last_value_per_key(parsed_map: Column) -> Column:
    keys = F.map_keys(parsed_map)
    values = F.map_values(parsed_map)
    distinct_keys = F.array_distinct(keys)
    last_values = F.transform(
        distinct_keys,
        lambda key: F.element_at(
            values, -F.array_position(F.reverse(keys), key).cast("int")
        ),
    )
    tokens = F.when(F.size(distinct_keys) < F.size(keys), last_values).otherwise(values)
    tokens = F.call_function("transform", tokens, F.expr(_DEDUPLICATE_KEYS_SQL))
    return F.map_from_arrays(F.transform(distinct_keys, _strip_marker), tokens)


def parse_object(json_text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to tokens. Returns null for any other input."""
    return once(
        _read(json_text, '{"end":true}', "map<string,string>"),
        lambda parsed: F.when(
            F.get(parsed, 1)["end"].isNotNull(), _last_value_per_key(F.get(parsed, 0))
        ),
    )


def empty() -> Column:
    return F.create_map().cast("map<string,string>")


def parse(json_text: Column) -> Column:
    """Parse like ``parse_object``, but return an empty map if the input is not a valid JSON object."""
    return F.coalesce(parse_object(json_text), empty())


def is_valid_json(json_text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value of any type."""
    return F.get(_read(json_text, '"end"', "string"), 1).eqNullSafe("end")


def has(specs: Column, key: str) -> Column:
    """Check whether the key is present, even if its value is null."""
    return F.map_contains_key(specs, key)


def format_sorted_keys(specs: Column) -> Column:
    """Return the keys as a comma-separated string, sorted by code point."""
    return F.array_join(F.sort_array(F.map_keys(specs)), ",")


def merge_specs(specs: Column, updates: Column) -> Column:
    """Upsert every entry of ``updates`` into ``specs``."""
    return F.map_concat(
        F.map_filter(specs, lambda key, _: ~F.map_contains_key(updates, key)), updates
    )


def json_type(token: Column) -> Column:
    """Return the token's JSON type: string, number, boolean, array, object or null."""
    first_char = F.substring(token, 1, 1)
    return (
        F.when(token.isNull(), "null")
        .when(first_char == "|", "string")
        .when(token.endswith("|"), "number")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("boolean")
    )


def string(token: Column) -> Column:
    """Return the value if it is a JSON string, else null. As in ``number`` and ``boolean``, types are not coerced."""
    return F.when(token.startswith("|"), _strip_marker(token))


def _extract_number_literal(token: Column) -> Column:
    return F.when(
        token.endswith("|") & ~token.startswith("|"), F.substring_index(token, "|", 1)
    )


def number(token: Column) -> Column:
    return _extract_number_literal(token).cast("double")


def boolean(token: Column) -> Column:
    return F.when(token.isin("true", "false"), token == "true")


def cast_token(token: Column, sql_type: str) -> Column:
    """Cast the token to ``sql_type``, returning null on a JSON type mismatch or overflow.

    Ints must be integral and decimals are rounded. Both use the original literal rather than the nearest double.
    """
    if sql_type == "string":
        return string(token)
    if sql_type == "boolean":
        return boolean(token)
    value = number(token)
    literal = _extract_number_literal(token)
    if sql_type == "int":
        value = F.when(_is_integral(literal), value)
    elif sql_type.startswith("decimal"):
        # Short-circuit values that underflow to zero: the cost of rounding the literal grows with its exponent.
        value = F.when(value == 0, "0").when(F.abs(value) < float("inf"), literal)
    return value.try_cast(sql_type)


def _is_integral(literal: Column) -> Column:
    """Check whether a numeric literal has no non-zero fractional digits once its exponent is applied."""
    integer, fraction, exponent = (
        F.regexp_extract(literal, r"(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(integer, fraction), F.lit("0")))
    return (num_digits == 0) | (
        num_digits
        <= F.length(integer) + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )


def elements(token: Column) -> Column:
    """Return an array token's top-level elements. Other values become a single-element array; null stays null."""
    return F.when(token.startswith("["), F.from_json(token, "array<string>")).when(
        token.isNotNull(), F.array(token)
    )


def matches(token: Column, predicate: Callable[[Column], Column]) -> Column:
    """Check whether the value, or any top-level element of an array value, satisfies ``predicate``."""
    return F.exists(elements(token), predicate)


def equals_or_contains(token: Column, target: Column) -> Column:
    """Check whether the value equals ``target`` or has it as a top-level element. Numbers are compared by value."""
    return token.eqNullSafe(target) | matches(
        token, lambda item: (item == target) | (number(item) == number(target))
    )


def _normalize_json_escapes(json_text: Column) -> Column:
    """Normalise Unicode escapes to match most JSON writers. Spark escapes nested emoji and uses uppercase hex."""

    def normalize_fragment(fragment: Column) -> Column:
        character = F.decode(F.unhex(F.replace(fragment, F.lit("\\u"))), "UTF-16BE")
        return (
            F.when(fragment.rlike(_SURROGATE_PAIR), character)
            .when(fragment.startswith("\\u"), F.lower(fragment))
            .otherwise(fragment)
        )

    def normalize_if_escaped(raw_json: Column) -> Column:
        fragments = F.regexp_extract_all(raw_json, F.lit(_ESCAPE_OR_TEXT), 0)
        return F.when(
            raw_json.contains("\\u"),
            F.array_join(F.transform(fragments, normalize_fragment), ""),
        ).otherwise(raw_json)

    return once(json_text, normalize_if_escaped)


def _is_nested(token: Column) -> Column:
    return F.substring(token, 1, 1).isin("[", "{")


def _to_nested_json(token: Column) -> Column:
    return F.regexp_replace(token, _MARKED_SCALAR, "$1$2$3")


def text(token: Column) -> Column:
    """Render a token as text: strings unquoted, numbers verbatim, other values as compact JSON. Null stays null."""
    nested_json = F.when(
        _is_nested(token), _normalize_json_escapes(_to_nested_json(token))
    )
    return F.coalesce(string(token), _extract_number_literal(token), nested_json, token)


def to_token(value: Column, sql_type: str) -> Column:
    """Encode a string, boolean or numeric column as a token."""
    if sql_type == "string":
        return F.concat(F.lit("|"), value)
    return (
        value.cast("string")
        if sql_type == "boolean"
        else F.concat(value.cast("string"), F.lit("|"))
    )


def _to_json_literal(value: Column) -> Column:
    return F.btrim(F.to_json(F.array(value)), F.lit("[]"))


def to_json(specs: Column) -> Column:
    """Serialise a specs map to compact JSON; the inverse of ``parse``."""

    def format_entry(key: Column, token: Column) -> Column:
        value = F.when(
            token.startswith("|"), _to_json_literal(_strip_marker(token))
        ).when(_is_nested(token), _to_nested_json(token))
        return F.concat(
            _to_json_literal(key),
            F.lit(":"),
            F.coalesce(value, _extract_number_literal(token), token, F.lit("null")),
        )

    entries = F.array_join(F.map_values(F.transform_values(specs, format_entry)), ",")
    return _normalize_json_escapes(F.concat(F.lit("{"), entries, F.lit("}")))
