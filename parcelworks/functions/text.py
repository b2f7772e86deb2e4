"""Text keys that reveal spelling variants of one name."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's vectorised helpers to Python workers by value, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    folded = unicodedata.normalize("NFC", s).lower().replace("-", " ")
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _fold_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_fold, na_action="ignore")


def name_key(text: Column) -> Column:
    """NFC form, lower case, hyphens as spaces, white space runs collapsed, trimmed.

    Spark has no Unicode normalisation function, so this is a vectorised
    Python helper; apply it to distinct names, not to every row.
    """
    return _fold_batch(text)
