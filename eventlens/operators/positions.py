"""Row numbers of groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import freeze


def with_positions(rows: DataFrame, group: list[str], *order: Column) -> DataFrame:
    """Add ``position``, 1, 2, 3 and so on within each group in this order.

    A window function would sort a whole group in one task.  Here the rows are
    dealt by range of group and order, so a large group spreads over many
    tasks, and each part is numbered from where the one before it ends.  The
    order should tell all rows of a group apart.
    """
    dealt = freeze(rows.repartitionByRange(*[F.col(name) for name in group], *order)
                   .withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*group, "_part").count()
    starts = sizes.select(*[F.col(name).alias(f"_{name}") for name in group], F.col("_part").alias("_own"),
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    same = F.col("_part") == F.col("_own")
    for name in group:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    numbered = dealt.withColumn("_number", F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order)))
    return (numbered.join(starts, same)
            .select(*rows.columns, (F.col("_number") + F.col("_before")).cast("int").alias("position")))
