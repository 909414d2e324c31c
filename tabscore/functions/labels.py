"""Scalar column functions of the scoring surface: label names, rounding and metadata access.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabscore.spec import CLASS_NAMES


def decode_label(target: Column, names: dict[int, str] = CLASS_NAMES) -> Column:
    """Display name of a class code; codes without a name give NULL."""
    mapping = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, target.cast("int"))


def round_probability(p: Column, places: int = 4) -> Column:
    """Probability rounded to ``places`` decimals."""
    return F.round(p, places)


def probability_text(p: Column, places: int = 4) -> Column:
    """Probability as fixed-point text with exactly ``places`` decimals, such as ``0.5000``."""
    return F.format_string(f"%.{places}f", F.round(p, places))


def json_string_map(json_text: Column) -> Column:
    """A JSON object as ``map<string,string>``: strings as they are, other values as compact JSON."""
    return F.from_json(json_text, "map<string,string>")


def params_to_map(metadata: Column, path: str = "$.best_params") -> Column:
    """The parameter object at ``path`` as a string map; absent gives an empty map."""
    parsed = json_string_map(F.get_json_object(metadata, path))
    return F.coalesce(parsed, F.create_map().cast("map<string,string>"))


def metadata_get(metadata: Column, path: str, default: str) -> Column:
    """Text of a nested JSON value (its JSON form for numbers), or ``default`` when absent or null."""
    return F.coalesce(F.get_json_object(metadata, path), F.lit(default))


def json_array_size(metadata: Column, path: str) -> Column:
    """Length of the JSON array at ``path``; NULL when absent."""
    return F.json_array_length(F.get_json_object(metadata, path))
