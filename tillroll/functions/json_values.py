"""Strict JSON validation on top of Spark's VARIANT type.

Spark's JSON readers are permissive: they ignore content after the first value, and coerce a number to
a string if the schema asks for one. Ingestion checks must detect both cases.
"""

import operator
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillroll.functions.json_limits import MAX_NESTING_DEPTH, enforce_parser_limits

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(MAX_NESTING_DEPTH + 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAX_RAW_ELEMENT_DEPTH = 50

# The VARIANT types accepted for each declared scalar type.
_ACCEPTED_TYPES = {
    StringType(): ["STRING"],
    BooleanType(): ["BOOLEAN"],
    LongType(): ["BIGINT"],
    DoubleType(): ["BIGINT", "DECIMAL", "DOUBLE"],
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value as JSON parsers do. Spark has no per-call option for this."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict_json(column: str, data_type: str) -> Column:
    """Parse a string as exactly one valid JSON value, or return null. See ``json_limits`` for parser limits.

    ``data_type`` is ``"variant"``, or ``"array<variant>"`` to accept arrays only. The text is parsed
    as the first element of an array whose second element is a checksum sentinel. The parser reaches the
    sentinel only if there is no trailing content after the first value.
    """
    text = F.col(column)
    sentinel = F.concat(
        F.lit("["), F.crc32(text.cast("binary")).cast("string"), F.lit("]")
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            (F.array_size(pair) == 2) & (F.to_json(F.get(pair, 1)) == sentinel),
            F.get(pair, 0),
        )

    def try_parse(acc: Column, use_raw_text: Column) -> Column:
        source = F.when(use_raw_text, text).otherwise(
            enforce_parser_limits(f"`{column}`")
        )
        wrapped = F.concat(F.lit("["), source, F.lit(","), sentinel, F.lit("]"))
        # Bind the parsed value by transforming a single-element array, so the text is parsed only once.
        parsed = F.transform(
            F.array(F.from_json(wrapped, f"array<{data_type}>", _PARSER_OPTIONS)),
            unwrap_if_valid,
        )
        return F.coalesce(acc, F.get(parsed, 0))

    return F.when(
        F.is_valid_utf8(text),
        F.aggregate(F.lit([True, False]), F.lit(None).cast(data_type), try_parse),
    )


def extract_raw_elements(text: Column) -> Column:
    """Extract the raw text of each element of a valid JSON array, stopping at the first nested over 50 levels deep."""
    nested_pattern = "(?!)"
    for _ in range(_MAX_RAW_ELEMENT_DEPTH):
        nested_pattern = rf'[\[{{](?:[^"\[\]{{}}]++|{_QUOTED_STRING_PATTERN}|{nested_pattern})*+[\]}}]'
    return F.regexp_extract_all(
        text,
        F.lit(
            rf"\G\s*+[\[,]\s*+({_QUOTED_STRING_PATTERN}|{nested_pattern}|[^\s,\[\]{{]++)"
        ),
        1,
    )


def type_name(value: Column) -> Column:
    """Return a variant's top-level type: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN or VOID."""
    # Check for containers first, because schema_of_variant would traverse all of their contents.
    return (
        F.when(is_object(value), "OBJECT")
        .when(value.try_cast("array<boolean>").isNotNull(), "ARRAY")
        .otherwise(F.substring_index(F.schema_of_variant(value), "(", 1))
    )


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return value.try_cast(StructType()).isNotNull()


def conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Recursively check whether a variant matches the declared type. Null, missing and unknown fields pass."""
    if isinstance(data_type, StructType):

        def fields_conform(fields: Column) -> Column:
            return reduce(
                operator.and_,
                (conforms_to_type(fields[f.name], f.dataType) for f in data_type),
                fields.isNotNull(),
            )

        variant_schema = StructType(
            [StructField(field.name, VariantType()) for field in data_type]
        )
        conforms = F.transform(F.array(value.try_cast(variant_schema)), fields_conform)[
            0
        ]
    elif isinstance(data_type, ArrayType):
        elements_conform = F.forall(
            value.try_cast("array<variant>"),
            lambda element: conforms_to_type(element, data_type.elementType),
        )
        conforms = F.coalesce(elements_conform, F.lit(False))
    else:
        return F.coalesce(type_name(value), F.lit("VOID")).isin(
            "VOID", *_ACCEPTED_TYPES[data_type]
        )
    return conforms | value.isNull() | F.is_variant_null(value)
