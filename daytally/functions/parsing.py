"""Strict parsers for manually entered text. Spark's casts are too lenient, accepting ``2026-7`` or ``1e3``."""

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    md5,
    when,
)

from daytally.functions.exact import MONEY

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's JSON parser caps nesting depth and number length at this value, so shorter valid JSON always parses.
_JSON_LIMIT = 1_000


def _cast_if_matching(text: Column, pattern: str, sql_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(sql_type))


def parse_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, from year 1 onward. Returns null if invalid."""
    return _cast_if_matching(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def parse_money(text: Column) -> Column:
    """Parse a plain decimal number and round it to cents. Returns null if invalid or out of range."""
    return _cast_if_matching(text, r"[+-]?[0-9]+(\.[0-9]+)?", MONEY)


def parse_count(text: Column) -> Column:
    """Parse a plain 32-bit integer. Returns null if invalid or out of range."""
    return _cast_if_matching(text, "[+-]?[0-9]+", "int")


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text is wrapped in an
    array and followed by a sentinel element containing the text's own hash. The parser finds that sentinel at
    index 1, with no parse error, only if the text was a single complete value.
    """
    sentinel = md5(text)
    wrapped = concat(
        lit('{"elements": ['), text, lit(', {"_seal": "'), sentinel, lit('"}]}')
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "fault"}
    parsed = from_json(
        wrapped, "elements array<struct<_seal: string>>, fault string", options
    )

    def is_single_value(result: Column) -> Column:
        return result["fault"].isNull() & (
            get(result["elements"], 1)["_seal"] == sentinel
        )

    # ``exists`` binds the result to a lambda variable, so the JSON is parsed once even though two fields are read.
    return coalesce(
        text.rlike(r"\A\s*\{") & exists(array(parsed), is_single_value), lit(False)
    )


def shrink_to_parser_limits(text: Column, keys: Collection[str]) -> Column:
    """Reduce a valid JSON object that exceeds Spark's parser limits to the given top-level ``keys``.

    String and null values are preserved, and other values become 0. Any other input is returned unchanged.
    The helpers are nested so that they are serialized with the UDF.
    """

    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_flat(tokens: list[str]) -> object:
        return json.loads(
            "".join(tokens),
            parse_int=len,
            parse_float=len,
            parse_constant=reject_constant,
        )

    def shrink_payload(payload: str) -> str | None:
        # Validate each container as it closes and replace it with 0 in its parent, so deep nesting needs no recursion.
        stack, root = [[]], None
        try:
            for token in re.findall(
                r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.', payload, re.S
            ):
                if token in ("[", "{"):
                    stack.append([])
                stack[-1].append(token)
                if token in ("]", "}") and len(stack) > 1:
                    root = parse_flat(stack.pop())
                    stack[-1].append(" 0 ")
            parse_flat(stack[0])
        except ValueError:
            return None
        if len(stack) > 1 or not isinstance(root, dict):
            return None
        return json.dumps(
            {
                key: root[key] if isinstance(root[key], str | None) else 0
                for key in keys
                if key in root
            }
        )

    @arrow_udf("string")
    def shrink_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [payload and shrink_payload(payload) for payload in payloads.to_pylist()],
            pa.string(),
        )

    may_exceed_limits = (
        (length(text) > _JSON_LIMIT) & is_valid_utf8(text) & ~is_json_object(text)
    )
    return coalesce(shrink_batch(when(may_exceed_limits, text)), text)
