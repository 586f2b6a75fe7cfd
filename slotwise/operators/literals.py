"""Small literal DataFrames for parameters such as calendars and run records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from query plan literals, avoiding the Python workers that ``createDataFrame`` starts."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_literal_df(spark, [], schema).limit(0)
