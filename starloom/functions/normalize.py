"""Normal forms used to recognise the same carrier or vehicle under dirty spellings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(text: pd.Series) -> pd.Series:
    # Spark has no Unicode normalisation expression; this runs once per Arrow batch.
    return text.str.normalize("NFC")


def normalize_company_name(col: Column) -> Column:
    """NFC, upper case, dots removed, white-space runs made one space, outer spaces trimmed."""
    upper = F.upper(_nfc(col))
    return F.trim(F.regexp_replace(F.regexp_replace(upper, r"\.", ""), r"(?U)\s+", " "))


def normalize_tax_id(col: Column) -> Column:
    """Outer spaces trimmed and one trailing ``.0`` removed."""
    return F.regexp_replace(F.trim(col), r"\.0$", "")


def normalize_plate(col: Column) -> Column:
    """Upper case with hyphens and spaces removed."""
    return F.regexp_replace(F.upper(col), r"[- ]", "")
