"""Column -> Column functions used by the cleaning and matching steps."""

from starloom.functions.cleaning import (
    MISSING_TOKENS,
    cast_nullable_int,
    date_parts,
    format_date,
    null_missing_text,
    null_nan,
    null_sentinel,
    parse_date,
)
from starloom.functions.normalize import normalize_company_name, normalize_plate, normalize_tax_id

__all__ = [
    "MISSING_TOKENS",
    "cast_nullable_int",
    "date_parts",
    "format_date",
    "normalize_company_name",
    "normalize_plate",
    "normalize_tax_id",
    "null_missing_text",
    "null_nan",
    "null_sentinel",
    "parse_date",
]
