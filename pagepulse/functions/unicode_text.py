"""Unicode composition, for which Spark has no built-in expression.

The module is shipped to Python workers by value, so executors do not need
the package installed.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def composed_lower(texts: pd.Series) -> pd.Series:
    """Lower case in composed form (NFC), null for null."""
    return texts.map(lambda text: None if text is None else unicodedata.normalize("NFC", text.lower()))


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.char_length(text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
