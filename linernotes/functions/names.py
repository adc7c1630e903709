"""Name normalisation for matching across differences in case, diacritics and whitespace."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name: Column) -> Column:
    """Normalise a name to NFKD, strip combining marks, lowercase it and collapse whitespace."""

    # Spark has no built-in Unicode normalisation. The UDF is nested so that it is pickled by value.
    @F.pandas_udf("string")
    def normalise_unicode(names: pd.Series) -> pd.Series:
        def strip_combining_marks(text: str) -> str:
            if text.isascii():
                return text
            decomposed = unicodedata.normalize("NFKD", text)
            return "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            )

        return names.map(
            lambda text: strip_combining_marks(text).lower(), na_action="ignore"
        )

    return F.trim(F.regexp_replace(normalise_unicode(name), r"(?U)\s+", " "))
