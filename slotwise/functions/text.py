"""Text normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces, lowercase the text and apply Unicode NFC normalisation.

    Spark has no NFC function, so this uses a pandas UDF. Apply it to distinct values rather than to every event.
    """

    @F.pandas_udf("string")
    def normalise(values: pd.Series) -> pd.Series:
        return values.str.strip(" ").str.lower().str.normalize("NFC")

    return normalise(text)
