"""Parsing of the stock items' JSON ``custom_fields``.

Each field is parsed with its own one-field schema, so a malformed value of one key (for example a
non-array ``Tags``) nulls only that field. Keys match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

MANUFACTURER_KEY = "CountryOfManufacture"
TAGS_KEY = "Tags"

_MANUFACTURER_SCHEMA = StructType([StructField(MANUFACTURER_KEY, StringType())])
_TAGS_SCHEMA = StructType([StructField(TAGS_KEY, ArrayType(StringType()))])


def is_json_object(c: Column | str) -> Column:
    """True when the text is one complete JSON object, false otherwise, NULL for NULL.

    Parsers stop at the end of the first value. Text after it breaks the array or the object that the
    text is placed in here, so it is noticed.
    """
    col = F.col(c) if isinstance(c, str) else c
    alone = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]"))).isNotNull() & F.try_parse_json(F.concat(F.lit('{"x":'), col, F.lit("}"))).isNotNull()
    return F.when(col.isNotNull(), col.rlike(r"^\s*\{") & alone)


def manufacturer(c: Column | str) -> Column:
    """String value of ``CountryOfManufacture``; NULL for NULL, malformed or missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_json_object(col), F.from_json(col, _MANUFACTURER_SCHEMA).getField(MANUFACTURER_KEY))


def tags(c: Column | str) -> Column:
    """Array value of ``Tags`` (order, duplicates and nulls kept); NULL when absent or not an array."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_json_object(col), F.from_json(col, _TAGS_SCHEMA).getField(TAGS_KEY))


def parse_status(c: Column | str) -> Column:
    """'null', 'invalid' (not one complete JSON object) or 'ok'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit("null")).when(is_json_object(col), F.lit("ok")).otherwise(F.lit("invalid"))
