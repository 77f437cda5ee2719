"""Column expressions over text fields.  All stay JVM-side (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month abbreviations (first three letters of the month name) and
# their month numbers, as used in monthly scrape file names.
PORTUGUESE_MONTHS = {
    "jan": 1, "fev": 2, "mar": 3, "abr": 4, "mai": 5, "jun": 6,
    "jul": 7, "ago": 8, "set": 9, "out": 10, "nov": 11, "dez": 12,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c) -> Column:
    """Money text such as ``$1,234.00`` as a double: delete ``$`` and ``,``
    and read a number; null when the rest is not a number."""
    return F.translate(_col(c), "$,", "").try_cast("double")


def parse_number(c) -> Column:
    """Number text such as ``3`` or ``3.0`` as a double; null when unreadable."""
    return _col(c).try_cast("double")


def count_items(c) -> Column:
    """Items of a comma-separated list held in text: commas + 1.

    Quotes and braces are not interpreted, so ``{}`` counts as one item.
    Counting commas by length difference avoids building an array per row.
    """
    col = _col(c)
    return (F.length(col) - F.length(F.replace(col, F.lit(","), F.lit(""))) + 1).cast("long")


def list_items(c) -> Column:
    """Distinct items of a list in braces, such as ``{Fan,"Smart screen",Hob}``.

    Commas within double quotes belong to the item; quotes around an item are
    removed, empty items left out.  An unclosed quote runs to the end.
    """
    inner = F.regexp_replace(_col(c), r"^\{|\}$", "")
    items = F.regexp_extract_all(inner, F.lit(r'(?:[^,"]++|"[^"]*+(?:"|$))++'), F.lit(0))
    return F.array_distinct(F.filter(F.transform(items, lambda i: F.regexp_replace(i, r'^"([^"]*+)"$', "$1")), lambda i: i != ""))


def flag_to_int(c) -> Column:
    """``t`` → 1, ``f`` → 0, anything else (or null) → null."""
    col = _col(c)
    return F.when(col == "t", F.lit(1)).when(col == "f", F.lit(0)).cast("int")


def file_month(c) -> Column:
    """Month number from a monthly file name's first three letters
    (Portuguese, any case); null for any other prefix."""
    mapping = F.create_map(*[x for k, v in PORTUGUESE_MONTHS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, F.lower(F.substring(_col(c), 1, 3))).cast("int")


def file_year(c) -> Column:
    """The four digits just before ``.csv`` as a year; null otherwise."""
    digits = F.regexp_extract(_col(c), r"(\d{4})\.csv$", 1)
    return F.when(digits != "", digits.cast("int"))
