"""Fallback parser for JSON objects that exceed the JVM parser's nesting depth, name or number length limits."""

import json
import re
import sys
from collections.abc import Collection

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# JSON text shorter than this cannot exceed any of the JVM parser's limits.
JVM_JSON_LIMIT = 1_000

# Matches a string literal, a bracket or brace, or a run of other characters.
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_scalar_fields(json_col: Column, field_names: Collection[str]) -> Column:
    """Reduce a JSON object to the top-level scalar fields listed in `field_names`.

    Handles any depth or length. Returns null unless `json_col` is exactly one well-formed object.
    """

    @pandas_udf("string")
    def extract_fields_udf(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: _extract_scalar_fields(text, field_names), na_action="ignore"
        )

    return extract_fields_udf(json_col)


def _extract_scalar_fields(text: str, field_names: Collection[str]) -> str | None:
    # Validate each nested value as it closes, then replace it with an empty array to avoid deep recursion.
    stack: list[list[str]] = [[]]
    try:
        for token in _TOKEN_PATTERN.findall(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                _parse_strict_json(stack.pop())
                stack[-1].append("[]")
        fields = _parse_strict_json(stack[0] + stack[1]) if len(stack) == 2 else None
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    return json.dumps(
        {
            name: fields[name]
            for name in field_names
            if isinstance(fields.get(name), str | int | float)
        }
    )


def _parse_strict_json(tokens: list[str]) -> object:
    """Parse tokens as strict JSON, rejecting `NaN` and reading integers too long for 64 bits as floats."""
    return json.loads(
        "".join(tokens),
        parse_constant=int,
        parse_int=lambda digits: (int if len(digits) <= 20 else float)(digits),
    )
