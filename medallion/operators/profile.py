"""Missing-value profile of a table, per partition value and column.

One pass over the table: every column's null and blank counts are computed as
conditional counts in a single grouped aggregation, then turned into one row
per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK_PATTERN = r"^\s*$"


def null_profile(df: DataFrame, table: str, partition_col: str) -> DataFrame:
    """Rows (tabela, <partition>, coluna, linhas, nulos, vazios).

    ``vazios`` counts non-null text values that are empty or only white space;
    it is 0 for columns that are not text.
    """
    cols = [f for f in df.schema.fields if f.name != partition_col]
    aggs = [F.count(F.lit(1)).alias("linhas")]
    for i, f in enumerate(cols):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.rlike(BLANK_PATTERN)).alias(f"v{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"v{i}"))
    grouped = df.groupBy(partition_col).agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("coluna"),
                F.col(f"n{i}").alias("nulos"),
                F.col(f"v{i}").alias("vazios"),
            )
            for i, f in enumerate(cols)
        ]
    )
    return grouped.select(
        F.lit(table).alias("tabela"), partition_col, "linhas", F.inline(per_column)
    ).select("tabela", partition_col, "coluna", "linhas", "nulos", "vazios")
