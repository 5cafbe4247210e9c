"""Pure-Python reference implementations of the file readers and graph algorithms, written for clarity over speed."""

import csv
import fnmatch
import io
import json
from collections.abc import Callable, Iterable, Iterator

from tillroll.schemas import ORDER_FIELDS

INVALID = object()

ITEM_TYPES = {"qty": (int,), "sku": (str,), "unit_price": (int, float)}
ORDER_TYPES = {**dict.fromkeys(ORDER_FIELDS, (str,)), "items": (list,)}
PAYLOAD_TYPES = {
    "order_id": (int,),
    "created_at": (str,),
    "payment_status": (str,),
    "customer_id": (str,),
    "items": (list,),
}


def parse_json(text: str | None) -> object:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def has_types(value: object, schema: dict) -> bool:
    if not isinstance(value, dict):
        return False
    non_null_fields = {
        name: value[name] for name in schema if value.get(name) is not None
    }
    return (
        all(type(field) in schema[name] for name, field in non_null_fields.items())
        and all(
            -(2**63) <= field < 2**63
            for name, field in non_null_fields.items()
            if schema[name] == (int,)
        )
        and all(
            item is None or has_types(item, ITEM_TYPES)
            for item in non_null_fields.get("items", [])
        )
    )


def explode_items(order: dict) -> list[tuple]:
    """Return (position, quantity, SKU, price) for each item, or one row of nulls if there are no items."""
    rows = []
    for position, item in enumerate(order.get("items") or []):
        qty, sku, price = ((item or {}).get(name) for name in ITEM_TYPES)
        rows.append((position, qty, sku, None if price is None else float(price)))
    return rows or [(None,) * 4]


def filter_files_by_name(files: Iterable[dict], pattern: str) -> list[dict]:
    return [
        file
        for file in files
        if fnmatch.fnmatchcase(file["path"].rpartition("/")[2], pattern)
    ]


def validate_elements(
    files: Iterable[dict],
) -> Iterator[tuple[str, int | None, str | None, object]]:
    """Yield (path, position, rejection reason, value) for each JSON array element and each file-level error."""
    for file in filter_files_by_name(files, "orders_*.json"):
        document = parse_json(file["content"])
        if not isinstance(document, list):
            yield file["path"], None, (
                "broken_file" if file["content"].strip() else "empty_file"
            ), None
            continue
        for position, element in enumerate(document):
            reason = "wrong_type" if isinstance(element, dict) else "not_object"
            yield file["path"], position, (
                None if has_types(element, ORDER_TYPES) else reason
            ), element


def good_records(files: Iterable[dict]) -> list[dict]:
    return [
        {
            **{name: element.get(name) for name in ORDER_TYPES},
            "source_file": path,
            "record_pos": position,
        }
        for path, position, reason, element in validate_elements(files)
        if reason is None
    ]


def parse_csv(content: str) -> tuple[list, list[list]]:
    """Return the CSV header and the records padded to its length. Empty cells become ``None``."""
    lines = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    header, *records = [[cell or None for cell in line] for line in lines if line] or [
        []
    ]
    return header, [record + [None] * (len(header) - len(record)) for record in records]


def csv_rows(files: Iterable[dict], pattern: str, columns: Iterable[str]) -> list[dict]:
    rows = []
    for file in filter_files_by_name(files, pattern):
        header, records = parse_csv(file["content"])
        file_rows = [dict(zip(header, record)) for record in records]
        rows += [
            {
                "source_file": file["path"],
                **{column: row.get(column) for column in columns},
            }
            for row in file_rows
        ]
    return rows


def is_active(text: str | None) -> bool:
    return (text or "").strip().lower() in {"1", "true", "yes", "y", "t"}


def parse_number(text: str | None) -> float | None:
    if text is None or not set(text.strip(" ")) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def find_connected_components(
    nodes: Iterable, has_edge: Callable[[object, object], bool]
) -> list[set]:
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components
