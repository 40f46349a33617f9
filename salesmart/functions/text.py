"""Customer name normalisation.

Spark has no Unicode normalisation function, so NFKC and full case folding run in a vectorised
pandas UDF (Arrow batches); trimming and white-space collapsing are part of the same small helper.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_name_text(name: str | None) -> str | None:
    """NFKC, full case folding, trim, and one space for each run of white space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return " ".join(folded.split())


@F.pandas_udf(StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def normalized_name(c: Column | str) -> Column:
    return _normalize_names(F.col(c) if isinstance(c, str) else c)
