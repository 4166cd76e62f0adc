"""JSON member access with type checks, using Spark's VARIANT type.

``try_parse_json`` turns a string into a VARIANT (null when the text is not
valid JSON); ``schema_of_variant`` reports the JSON type of a value, which lets
the jobs tell an integer member from a string or a nested object.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """VARIANT of ``text``; null when text is null or not exactly one JSON value.

    The parser stops at the end of the first value. What follows it shows when the
    text stands in an array and in an object, as nothing but one whole value is
    valid in both. Of repeated members of an object the last one counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_object.isNotNull(), F.variant_get(in_array, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    """True when the VARIANT holds a JSON object (false for null)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def member(variant: Column, name: str) -> Column:
    """The VARIANT of member ``name`` of an object (null when absent)."""
    return F.variant_get(variant, f"$.{name}", "variant")


def int_member(variant: Column, name: str) -> Column:
    """Member ``name`` as BIGINT when it is a JSON integer inside an object, else null."""
    m = member(variant, name)
    return F.when(is_object(variant) & (F.schema_of_variant(m) == "BIGINT"),
                  F.variant_get(m, "$", "bigint"))


def string_member(variant: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string inside an object, else null."""
    m = member(variant, name)
    return F.when(is_object(variant) & (F.schema_of_variant(m) == "STRING"),
                  F.variant_get(m, "$", "string"))


def is_json_object_text(text: Column) -> Column:
    """True when ``text`` parses as a JSON object; false for null or invalid text."""
    return is_object(parse(text))
