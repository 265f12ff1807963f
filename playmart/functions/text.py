"""Text normal forms for fuzzy catalog matching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form; Spark SQL has no built-in normalization."""
    return text.str.normalize("NFC")


def normal_form(col: str | Column) -> Column:
    """NFC, then lower case, then leading and trailing white space, as Unicode defines it, removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(nfc(c)), r"(?U)^\s+|\s+$", "")
