"""General DataFrame helpers for unions, ranking and row numbering."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castgraph.operators.joins import ReusableJoinTable, shuffle_partitions
from castgraph.workspace import stage


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_grid(spark: SparkSession, **dimensions: Sequence[int | str]) -> DataFrame:
    """Build the Cartesian product of a few literals, for reports that must show empty buckets."""
    grid = spark.range(1, numPartitions=1).select()
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid


def zero_fill_grid(figures: DataFrame, **dimensions: Sequence[int | str]) -> DataFrame:
    """Return exactly one row per :func:`build_grid` cell, filling missing values with zero.

    ``figures`` must have at most one row per cell.
    """
    for name, values in dimensions.items():
        figures = figures.where(F.col(name).isin(*values))
    grid = build_grid(figures.sparkSession, **dimensions)
    return grid.join(F.broadcast(figures), list(dimensions), "left").fillna(0)


def count_in_grid(df: DataFrame, **dimensions: Sequence[int | str]) -> DataFrame:
    """Count rows as ``n`` for each :func:`build_grid` cell, ignoring rows outside the grid."""
    return zero_fill_grid(
        df.groupBy(*dimensions).agg(F.count("*").alias("n")), **dimensions
    )


def symmetrize_pairs(
    pairs: DataFrame, first_col: str = "person_a", second_col: str = "person_b"
) -> DataFrame:
    """Expand each unordered pair into two directed ``(src, dst)`` rows, keeping other columns."""
    directions = F.array(
        F.struct(F.col(first_col).alias("src"), F.col(second_col).alias("dst")),
        F.struct(F.col(second_col).alias("src"), F.col(first_col).alias("dst")),
    )
    other_cols = [name for name in pairs.columns if name not in (first_col, second_col)]
    return pairs.select(F.inline(directions), *other_cols)


def ordered_pair(first_col: str, second_col: str) -> tuple[Column, Column]:
    """Return the smaller of two id columns as ``person_a`` and the larger as ``person_b``."""
    return F.least(first_col, second_col).alias("person_a"), F.greatest(
        first_col, second_col
    ).alias("person_b")


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group sends ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers in the given total order, restarting in each ``by`` group.

    A window would sort a whole group in one task. Instead, the rows are range-partitioned, and
    each partition is numbered independently and offset by the sizes of the preceding partitions.
    The ``by`` columns must not be null.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    staged = stage(
        df.orderBy(*by, *order_by).withColumns(position_cols),
        last_range=F.max("_range"),
    )
    sorted_df = staged.rows
    if not staged.metrics["last_range"]:
        # Spark put all rows in a single partition, so no partition offsets are needed.
        first_serial = F.min("_serial").over(Window.partitionBy(*by)) if by else 0
        row_number = F.col("_serial") - first_serial + start
        return sorted_df.coalesce(1).select(*df.columns, row_number.alias(output_col))
    partition_sizes = sorted_df.groupBy(*by, "_range").agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("_size")
    offsets = partition_sizes.select(
        *by, "_range", (preceding_count - F.col("_first") + start).alias("_shift")
    )
    if not by:
        offsets = F.broadcast(offsets)  # One row per shuffle partition.
    numbered = sorted_df.join(offsets, [*by, "_range"])
    return numbered.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def paginate_items(df: DataFrame, key: str, item_col: str, page_size: int) -> DataFrame:
    """Split each key's distinct items into sorted ``items`` arrays, up to ``page_size`` per ``page``.

    Unlike collecting one array per key, this scales to any number of items. Skewed keys are
    numbered across the cluster, and all other keys are paginated in a single shuffle.
    """
    df = df.select(key, item_col)
    skewed_keys = ReusableJoinTable(df, key).hot_keys
    unskewed_df, skewed_df = (
        df.join(F.broadcast(skewed_keys.rows), key, how) for how in ("anti", "semi")
    )
    partitioned = unskewed_df.repartition(shuffle_partitions(df.sparkSession), key)
    position = F.dense_rank().over(Window.partitionBy(key).orderBy(item_col)) - 1
    numbered = [partitioned.withColumn("_place", position)]
    if skewed_keys.count:
        numbered.append(
            number_rows(skewed_df.distinct(), [item_col], "_place", by=[key], start=0)
        )
    page = F.expr(f"_place div {page_size} + 1").alias("page")
    items = F.sort_array(F.collect_set(item_col)).alias("items")
    return union_by_name(*(part.groupBy(key, page).agg(items) for part in numbered))
