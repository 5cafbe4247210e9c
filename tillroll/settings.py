"""Run configuration: inputs, output destinations and business rules."""

from __future__ import annotations

import calendar
import codecs
import json
import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from pathlib import Path
from typing import Any

from tillroll.schemas import SUMMARY_COLUMNS

log = logging.getLogger(__name__)

# Maps encodings that write a byte-order mark (BOM) to the codec for the content after the BOM.
_BOM_ENCODINGS = {"utf-8-sig": "utf-8", "utf-16": "utf-16-le", "utf-32": "utf-32-le"}


@dataclass(frozen=True)
class Rules:
    """Business rules for filtering, deduplicating and validating orders.

    Attributes:
        payment_status: The exact status a record must have.
        exclude_inactive_customers: Join orders to active customer rows only.
        exclude_negative_prices: Reject items with a negative price instead of counting them.
        dedup: ``"first_line"`` counts only the first valid item of each order's earliest record.
            The published figures use this definition, which understates multi-item orders.
            ``"first_order"`` counts every valid item of the earliest record.
        drop_null_keys: Drop orders without a channel or timestamp, and summary groups with a null key.
        strict_dates: Fail before writing if an order in the order table has an unparseable date.
        require_unique_customers: Fail before writing if a customer id is duplicated.
    """

    payment_status: str = "paid"
    exclude_inactive_customers: bool = True
    exclude_negative_prices: bool = True
    dedup: str = "first_line"
    drop_null_keys: bool = True
    strict_dates: bool = False
    require_unique_customers: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            if not isinstance(getattr(self, field.name), type(field.default)):
                raise ValueError(
                    f"{field.name} must be a {field.type}, not {getattr(self, field.name)!r}"
                )
        if self.dedup not in ("first_line", "first_order"):
            raise ValueError(
                f"dedup must be 'first_line' or 'first_order', not {self.dedup!r}"
            )

    @property
    def counts_whole_orders(self) -> bool:
        """Whether order totals include all valid items rather than only the first."""
        return self.dedup == "first_order"


DEFAULT_RULES = Rules()
WHOLE_ORDER_RULES = Rules(dedup="first_order")


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect. ``encoding`` is any standard text encoding; ``decimals`` applies to exported monetary values."""

    separator: str = ","
    encoding: str = "utf-8"
    decimals: int = 2

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(
                f"the separator must be one character, not a quote or line end: {self.separator!r}"
            )
        try:
            self.separator.encode(self.encoding)
        except LookupError as error:
            raise ValueError(f"not a text encoding: {self.encoding!r}") from error

    @property
    def codec(self) -> str:
        """The Python codec name for this encoding without a BOM."""
        name = codecs.lookup(self.encoding).name
        return _BOM_ENCODINGS.get(name, name)

    @property
    def byte_order_mark(self) -> str:
        """The BOM if the encoding requires one, otherwise an empty string."""
        return "\ufeff" if codecs.lookup(self.encoding).name in _BOM_ENCODINGS else ""

    @property
    def is_unicode(self) -> bool:
        """Whether the encoding can represent every Unicode character."""
        return self.codec.startswith("utf")


COMMA_CSV = CsvFormat()
SUMMARY_CSV = CsvFormat(separator=";")

CUSTOMERS_FILE = "customers.csv"
REFUNDS_FILE = "refunds.csv"
ORDERS_PATTERN = "orders_*.json"
DEFAULT_MONTH = "2025-03"


def month_bounds(month: str) -> tuple[date, date]:
    """Return the first and last day of a month in ``YYYY-MM`` format."""
    first_day = date.fromisoformat(f"{month}-01")
    return first_day, first_day.replace(
        day=calendar.monthrange(first_day.year, first_day.month)[1]
    )


@dataclass(frozen=True)
class Settings:
    """Everything that a monthly run needs. ``settings.example.yaml`` shows the file form.

    The ``*`` in ``orders_pattern`` stands for a day, ``YYYY-MM-DD``. With ``fixed_addresses`` the outputs are
    also kept in ``<output_dir>/current``. ``summary_dir`` names an optional further home for the summary files,
    and ``catalog_database`` and ``jdbc_url`` do so for the tables. The rejects take the summary's encoding.
    """

    input_dir: str
    output_dir: str
    month: str = DEFAULT_MONTH
    customers_file: str = CUSTOMERS_FILE
    refunds_file: str = REFUNDS_FILE
    orders_pattern: str = ORDERS_PATTERN
    input_csv: CsvFormat = COMMA_CSV
    summary_csv: CsvFormat = SUMMARY_CSV
    output_columns: tuple[str, ...] = SUMMARY_COLUMNS
    rules: Rules = DEFAULT_RULES
    fixed_addresses: bool = True
    summary_dir: str | None = None
    catalog_database: str | None = None
    jdbc_url: str | None = None

    def __post_init__(self) -> None:
        month_bounds(self.month)
        if self.orders_pattern.count("*") != 1:
            raise ValueError(
                f"orders_pattern needs one '*' in place of the day: {self.orders_pattern!r}"
            )
        if not self.output_columns or not set(self.output_columns) <= set(
            SUMMARY_COLUMNS
        ):
            raise ValueError(
                f"output_columns must be among {', '.join(SUMMARY_COLUMNS)}"
            )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load a JSON or YAML settings file. YAML requires the PyYAML package."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return cls.from_mapping(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                "install PyYAML, or give the settings as a .json file"
            ) from error
        return cls.from_mapping(yaml.safe_load(text))

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed config file, rejecting unknown keys to catch typos."""
        options = dict(config)
        files = dict(options.pop("input_files", {}))
        if options.pop("db_path", None):
            log.warning(
                "db_path is ignored: tables are published as Parquet; see catalog_database and jdbc_url"
            )
        if options.pop("csv_multiline", None) is not None:
            log.warning(
                "csv_multiline is no longer needed: large files are split whatever their cells hold"
            )
        if missing := {"input_dir", "output_dir"} - options.keys():
            raise ValueError(f"missing settings: {', '.join(sorted(missing))}")
        encoding = options.pop("csv_encoding", COMMA_CSV.encoding)
        settings = cls(
            input_dir=options.pop("input_dir"),
            output_dir=options.pop("output_dir"),
            month=options.pop("month", DEFAULT_MONTH),
            customers_file=files.pop("customers", CUSTOMERS_FILE),
            refunds_file=files.pop("refunds", REFUNDS_FILE),
            orders_pattern=files.pop("orders_pattern", ORDERS_PATTERN),
            input_csv=CsvFormat(options.pop("csv_sep", COMMA_CSV.separator), encoding),
            summary_csv=CsvFormat(
                options.pop("summary_sep", SUMMARY_CSV.separator),
                options.pop("output_encoding", None) or encoding,
                _parse_decimal_places(options.pop("csv_float_format", "%.2f")),
            ),
            output_columns=tuple(options.pop("output_columns", SUMMARY_COLUMNS)),
            rules=Rules(**options.pop("business_rules", {})),
            fixed_addresses=options.pop("fixed_addresses", True),
            summary_dir=options.pop("summary_dir", None),
            catalog_database=options.pop("catalog_database", None),
            jdbc_url=options.pop("jdbc_url", None),
        )
        if options or files:
            raise ValueError(f"unknown settings: {', '.join([*options, *files])}")
        return settings


def _parse_decimal_places(float_format: str) -> int:
    match = re.fullmatch(r"%\.([0-6])f", float_format)
    if not match:
        raise ValueError(f"csv_float_format must be '%.0f' to '%.6f': {float_format!r}")
    return int(match[1])
