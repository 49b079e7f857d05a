"""Text clean-up that Spark's built-ins cannot express exactly.

Unicode normalization (NFC) has no Spark built-in, so reasons are cleaned in one vectorized
pandas UDF: Arrow batches in, Arrow batches out, no per-row JVM round trip.
"""

from __future__ import annotations

import re
import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# ship this module's code with the UDF, so Python workers need not have the package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_RUN = re.compile(r"\s+")


def _clean(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", text).lower().strip()
    return _WHITESPACE_RUN.sub(" ", folded)


def _normalize_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_clean, na_action="ignore")


def normalize_text(text: Column) -> Column:
    """NFC-normalize, lower-case, trim and collapse inner white space to one space."""
    return F.pandas_udf(_normalize_batch, "string")(text)
