"""Heavy hitter detection that shuffles only the candidate values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when


def find_heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Return each string column's non-null values found in at least `min_share` of `total_rows`.

    The first pass builds a Misra-Gries summary per column, which contains every heavy hitter plus
    a bounded number of false positives. The second pass counts only these candidates, so
    `approx_rows` is exact.
    """
    summaries = df.freqItems(df.columns, support=min_share / 2).first()
    candidates = {
        name: when(col(name).isin(frequent_items), col(name))
        for name, frequent_items in zip(df.columns, summaries, strict=True)
    }
    values = df.withColumns(candidates).unpivot(
        [], df.columns, "column_name", "key_value"
    )
    counts = (
        values.dropna().groupBy(*values.columns).agg(count("*").alias("approx_rows"))
    )
    counts = counts.withColumn("total_rows", df.agg(count("*")).scalar())
    return counts.filter(col("approx_rows") / col("total_rows") >= min_share)
