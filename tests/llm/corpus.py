"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return (
        spark.createDataFrame(table)
        if rows
        else spark.createDataFrame([], schema).limit(0)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting. Each holds its own name."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd. name")})


def generate_words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def tokenize(
    text: str | None, *, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(
        pattern, (text or "").translate(_LOWER_CASE) if lower else text or ""
    )


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows with null, blank, duplicate, very long and unusual texts, and null, duplicate and extreme ids."""
    rng = random.Random(99)
    duplicate_text = " ".join(generate_words(rng, 70))
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "É é É \x00 🙂 中文",
        "x" * 30_000,
        " ".join(generate_words(rng, 30_000)),
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    rows += [rows[-1], (first_id + 3, "same id"), (None, "no id"), (None, None)]
    return [*rows, (-(2**63), "ONE"), (2**63 - 1, duplicate_text)]
