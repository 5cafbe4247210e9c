"""Schema drift detection and schema inference for the order files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.json_limits import MAX_NESTING_DEPTH, TOO_DEEP_MARKER
from tillroll.functions.json_values import is_object, type_name
from tillroll.functions.text import file_name
from tillroll.operators.unions import deduplicate_column_names
from tillroll.schemas import RECORD_KEY
from tillroll.settings import ORDERS_PATTERN
from tillroll.sources.landing import Landing, open_landing
from tillroll.sources.order_json import explode_array_elements

_FIELD_MAP_TYPE = "map<string, variant>"
_NUMERIC_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")


def profile_fields(landing: Landing) -> DataFrame:
    """Return the occurrence count, file count, and first and last file name per field path and JSON type.

    Nested paths join keys with ``.`` and mark array elements with ``[]``, as in ``items[].qty``. Parsing matches
    the order readers. Objects and arrays beyond their nesting limit are reported with the kind ``too_deep``.
    """
    element = F.col("element")
    fields = explode_array_elements(landing.texts(ORDERS_PATTERN)).select(
        "source_file",
        F.inline_outer(F.when(is_object(element), _extract_nested_fields(element))),
    )
    source_name = file_name(F.col("source_file"))
    return (
        fields.dropna(subset="kind")
        .groupBy("field_path", "kind", "source_file")
        .count()
        .groupBy("field_path", "kind")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("files"),
            F.min(source_name).alias("first_name"),
            F.max(source_name).alias("last_name"),
        )
    )


def _extract_nested_fields(record: Column) -> Column:
    """Return the ``field_path`` and ``kind`` of every value in an object, traversed breadth-first in one expression."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        fields, elements = (
            parent["value"].try_cast(data_type)
            for data_type in (_FIELD_MAP_TYPE, "array<variant>")
        )
        return F.coalesce(
            F.transform(
                F.map_entries(fields),
                lambda f: make_node(
                    F.concat_ws(".", parent["path"], f["key"]), f["value"]
                ),
            ),
            F.transform(
                elements,
                lambda element: make_node(
                    F.concat(parent["path"], F.lit("[]")), element
                ),
            ),
            F.array(),
        )

    def describe_node(node: Column) -> Column:
        return F.struct(
            node["path"].alias("field_path"), _value_type(node["value"]).alias("kind")
        )

    def visit_level(acc: Column, _: Column) -> Column:
        seen = F.concat(acc["seen"], F.transform(acc["level"], describe_node))
        return F.struct(
            seen.alias("seen"),
            F.flatten(F.transform(acc["level"], get_children)).alias("level"),
        )

    empty_fields = F.array().cast("array<struct<field_path: string, kind: string>>")
    initial = F.struct(
        empty_fields.alias("seen"),
        get_children(make_node(F.lit(None).cast("string"), record)).alias("level"),
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    max_depth = F.least(
        F.regexp_count(F.to_json(record), F.lit(r"[\[{]")), F.lit(MAX_NESTING_DEPTH)
    )
    return F.aggregate(F.sequence(F.lit(1), max_depth), initial, visit_level)["seen"]


def _value_type(value: Column) -> Column:
    kinds = {"VOID": "null", **dict.fromkeys(_NUMERIC_TYPES, "number")}
    kinds |= {name: name.lower() for name in ("STRING", "BOOLEAN", "OBJECT", "ARRAY")}
    kind = F.map_from_arrays(F.lit(list(kinds)), F.lit(list(kinds.values())))[
        type_name(value)
    ]
    is_truncated = value.try_cast("string") == TOO_DEEP_MARKER
    return F.transform(
        F.array(kind),
        lambda name: F.when((name == "string") & is_truncated, "too_deep").otherwise(
            name
        ),
    )[0]


def inferred_order_lines(landing: Landing) -> DataFrame:
    """Flatten records to one row per item, with a column for every record field and ``item_`` field found.

    Files are unioned by field name, with nulls for missing fields. A field is ``bigint``, ``double`` or ``boolean``
    if that type represents all its values losslessly; otherwise it is a string, and nested values stay JSON.
    A record without items keeps one row, in which ``items`` holds the original value if it was not an array.
    Array elements that are not objects also appear in ``items``.
    """
    records = explode_array_elements(landing.texts(ORDERS_PATTERN)).select(
        *RECORD_KEY, F.col("element").try_cast(_FIELD_MAP_TYPE)
    )
    items = F.col("element")["items"].try_cast("array<variant>")
    record_fields = F.map_filter(
        "element", lambda key, _: (key != "items") | items.isNull()
    )
    record, item = F.col("record"), F.col("item")
    is_non_object = item.isNotNull() & ~F.is_variant_null(item) & ~is_object(item)
    record_with_raw_item = F.when(
        is_non_object, F.map_concat(record, F.create_map(F.lit("items"), item))
    ).otherwise(record)
    lines = (
        records.dropna(subset="element")
        .select(*RECORD_KEY, record_fields.alias("record"), items.alias("members"))
        .select(
            *RECORD_KEY,
            "record",
            F.posexplode_outer("members").alias("item_pos", "item"),
        )
        .withColumns(
            {"record": record_with_raw_item, "item": item.try_cast(_FIELD_MAP_TYPE)}
        )
    )
    fields = _discover_fields(lines)
    names = deduplicate_column_names(
        (f"item_{key}" if is_item else key for is_item, key, _ in fields),
        [*RECORD_KEY, "item_pos"],
    )
    values = [
        (item if is_item else record)[key].try_cast(data_type)
        for is_item, key, data_type in fields
    ]
    return lines.select(
        *RECORD_KEY,
        "item_pos",
        *(value.alias(name) for value, name in zip(values, names)),
    )


def _discover_fields(lines: DataFrame) -> list:
    """Collect one row per output field: whether it is an item field, its key and its inferred type."""

    def tag_fields(column: str) -> Column:
        return F.struct(
            F.lit(column == "item").alias("is_item"), F.col(column).alias("fields")
        )

    values = lines.select(
        F.inline(F.array(tag_fields("record"), tag_fields("item")))
    ).select("is_item", F.explode("fields"))
    value, dtype = F.col("value"), F.col("type")
    original, round_tripped = (
        number.try_cast("decimal(38,19)")
        for number in (value, value.try_cast("double"))
    )
    fits_double = (dtype == "DOUBLE") | dtype.isin(*_NUMERIC_TYPES) & F.coalesce(
        original == round_tripped, F.lit(False)
    )
    common_type = (
        F.when(F.bool_and(dtype == "BIGINT"), "bigint")
        .when(F.bool_and(dtype == "BOOLEAN"), "boolean")
        .when(F.bool_and(fits_double), "double")
        .otherwise("string")
    )
    typed_values = values.withColumn(
        "type", F.when(~F.is_variant_null(value), type_name(value))
    )
    return sorted(typed_values.groupBy("is_item", "key").agg(common_type).collect())


def order_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the order files to detect upstream schema changes."""
    return profile_fields(open_landing(spark, data_dir))


def flatten_inferred_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the order files using an inferred schema, keeping every observed field."""
    return inferred_order_lines(open_landing(spark, data_dir))
