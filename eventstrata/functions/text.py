"""Normal form of event type spellings.

The normal form is the Unicode NFKC form with leading and trailing white space removed, then
case-folded. Spark has no NFKC or full case folding, so a vectorised pandas UDF computes it;
callers apply it to distinct values only, after an aggregation has shrunk the data.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_type_text(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().casefold()


@F.pandas_udf(T.StringType())
def normal_event_type(values: pd.Series) -> pd.Series:
    return values.map(normal_type_text, na_action="ignore")


# Executors run this module's functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
