"""Schemas for the inputs and published outputs."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


ITEM = StructType(
    [
        StructField("qty", LongType()),
        *_string_fields("sku"),
        StructField("unit_price", DoubleType()),
    ]
)
_ITEMS_FIELD = StructField("items", ArrayType(ITEM))

ORDER_FIELDS = ("order_id", "customer_id", "channel", "created_at", "payment_status")
ITEM_COLUMNS = ("item_qty", "item_sku", "item_unit_price")
RECORD_KEY = ("source_file", "record_pos")

ORDER = StructType([*_string_fields(*ORDER_FIELDS), _ITEMS_FIELD])
ORDER_RECORD = StructType(
    [
        *ORDER.fields,
        *_string_fields("source_file"),
        StructField("record_pos", LongType()),
    ]
)
PAYLOAD_ORDER = StructType(
    [
        StructField("order_id", LongType()),
        *_string_fields("created_at", "payment_status", "customer_id"),
        _ITEMS_FIELD,
    ]
)
CUSTOMER = StructType(_string_fields("customer_id", "city", "is_active"))
REFUND = StructType(_string_fields("order_id", "amount", "created_at"))
LANDING_FILE = StructType(_string_fields("path", "content"))
PAYLOAD = StructType(
    [StructField("payload_id", LongType()), *_string_fields("payload")]
)

INPUT_TABLES = {
    "order_records": ORDER_RECORD,
    "customer_records": CUSTOMER,
    "customer_refresh": CUSTOMER,
    "refund_records": REFUND,
    "landing_files": LANDING_FILE,
    "franchise_files": LANDING_FILE,
    "order_payloads": PAYLOAD,
}

# The columns of the three published outputs, in the order their consumers expect.
REJECT = StructType(
    [
        *_string_fields(
            "channel", "created_at", "customer_id", "order_id", "payment_status"
        ),
        StructField("item_qty", LongType()),
        StructField("item_sku", StringType()),
        StructField("item_unit_price", DoubleType()),
    ]
)
ORDER_TABLE_COLUMNS = (
    "order_id",
    "customer_id",
    "city",
    "channel",
    "order_date",
    "items_sold",
    "gross_revenue_eur",
)
SUMMARY_KEYS = ("date", "city", "channel")
SUMMARY_COUNTS = ("orders_count", "unique_customers", "items_sold")
SUMMARY_MONEY = ("gross_revenue_eur", "refunds_eur", "net_revenue_eur")
SUMMARY_COLUMNS = SUMMARY_KEYS + SUMMARY_COUNTS + SUMMARY_MONEY
