"""Parse raw CSV text. Unlike Spark's file reader, this supports mixed line endings and per-file headers.

All repetitions in the patterns use possessive quantifiers, so they run in linear time and constant stack space.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def _literal(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def _build_cell_pattern(separator: str) -> str:
    """Build the regex for one cell. A quote is special only at the start of a cell, and CR only before LF."""
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^{_literal(separator)}\r\n]++|\r(?!\n))*+'


def drop_byte_order_mark(text: Column) -> Column:
    """Strip a leading byte-order mark (BOM)."""
    return F.regexp_replace(text, r"\A\x{feff}", "")


def split_records(text: Column, separator: str) -> Column:
    """Split file content into records, dropping line endings and blank lines. Quoted cells may span lines."""
    cell_pattern = _build_cell_pattern(separator)
    record_pattern = (
        rf"({cell_pattern}(?:{_literal(separator)}{cell_pattern})*+)(?:\r?\n|\z)"
    )
    return F.array_remove(
        F.regexp_extract_all(drop_byte_order_mark(text), F.lit(record_pattern), 1), ""
    )


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Return whether the first line of a record ends inside a quoted cell."""
    return line.rlike(
        rf'\A(?:{_build_cell_pattern(separator)}{_literal(separator)})*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def split_cells(record: Column, separator: str) -> Column:
    """Split a record into unquoted cells. Empty cells become null, and whitespace is preserved."""
    pattern = f"{_literal(separator)}({_build_cell_pattern(separator)})"
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(separator), record), F.lit(pattern), 1
    )
    cells = F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, re.escape(separator))
    )
    return F.transform(cells, _unquote)


def _unquote(cell: Column) -> Column:
    """Unquote a cell, preserving any text after the closing quote. An unclosed quote extends to the end of the cell."""
    quoted_pattern = rf'\A"({_QUOTED_CONTENT_PATTERN})"?'
    unescaped = F.replace(
        F.regexp_extract(cell, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '"', '""'), None)
        .when(
            cell.startswith('"'),
            F.concat(unescaped, F.regexp_replace(cell, quoted_pattern, "")),
        )
        .otherwise(cell)
    )
