"""Top-N selection, ranking and row numbering without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcounts.functions.times import floor_div
from playcounts.storage.scratch import materialize

ROWS_PER_BLOCK = 65_536


def top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or ``per`` group, with a 1-based ``position``.

    In both cases each task keeps only its local top rows before the shuffle (Spark plans
    ``TakeOrderedAndProject`` or a partial ``WindowGroupLimit``), so group sizes do not matter.
    """
    candidates = df if per else df.orderBy(*order_by).limit(limit)
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates.withColumn("position", position).filter(
        F.col("position") <= limit
    )


def with_rank_and_share(
    df: DataFrame, count_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows with a higher count) and ``share`` of the total.

    The window runs over the distinct counts rather than the rows. Counts that sum to n have fewer
    than sqrt(2n) distinct values, regardless of the number of rows.
    """
    window = Window.partitionBy(*per)
    rows_ahead = F.sum("tied").over(window.orderBy(F.desc(count_col))) - F.col("tied")
    total = F.sum(F.col(count_col) * F.col("tied")).over(window)
    ranks = (
        df.groupBy(*per, count_col)
        .agg(F.count("*").alias("tied"))
        .select(
            *per,
            count_col,
            (rows_ahead + 1).cast("int").alias("rank"),
            F.try_divide(count_col, total).alias("share"),
        )
    )
    return df.join(ranks, [*per, count_col])


def with_running_total(
    df: DataFrame,
    offset_col: str,
    amount: Column,
    output_col: str,
    per: Sequence[str] = (),
    offsets: DataFrame | None = None,
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add a running total of ``amount``, ordered by a unique integer offset that may have gaps.

    Amounts are accumulated within blocks of adjacent offsets, then added to the total of all
    preceding blocks. ``offsets`` is an optional cheaper source of the same rows for block totals.
    """
    block = floor_div(F.col(offset_col), block_size).alias("block")
    prefix_sum = F.sum("total").over(Window.partitionBy(*per).orderBy("block")) - F.col(
        "total"
    )
    block_starts = (
        (df if offsets is None else offsets)
        .groupBy(*per, block)
        .agg(F.sum(amount).alias("total"))
        .select(*per, "block", prefix_sum.alias("block_start"))
    )
    block_window = Window.partitionBy(*per, "block").orderBy(offset_col)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.select("*", block)
        .withColumn("in_block", F.sum(amount).over(running_window))
        .join(block_starts, [*per, "block"])
        .select(
            *df.columns, (F.col("block_start") + F.col("in_block")).alias(output_col)
        )
    )


def with_row_number(
    df: DataFrame,
    offset_col: str,
    per: Sequence[str] = (),
    offsets: DataFrame | None = None,
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add a 0-based ``row_no``, ordered by ``offset_col``; see ``with_running_total``."""
    numbered = with_running_total(
        df, offset_col, F.lit(1), "row_no", per, offsets, block_size
    )
    return numbered.withColumn("row_no", F.col("row_no") - 1)


def enumerate_rows(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based ``row_no`` in the current row order, for instance after ``orderBy``.

    The temporary IDs are materialized first, so a task retry cannot change them.
    """
    with_ids = materialize(df.withColumn("mark", F.monotonically_increasing_id()))
    return with_row_number(with_ids, "mark", per).drop("mark")
