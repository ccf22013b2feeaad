"""One row per Id across deliveries, delivery merges and reference checks.

Dumps arrive in deliveries (date folders).  A later delivery re-sends rows,
adds late ones and carries new versions of existing rows.  The current table
keeps, per Id, the row from the latest delivery and then the largest
``line_id``.

All of it is grouping by Id: ``groupBy(Id)`` with ``max`` over a struct
that leads with the ordering fields.  Partial aggregation keeps one row per
Id per input partition before the shuffle, so a hot Id (a third of all rows,
say) never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaclust.functions.casts import strict_int
from qaclust.sources.lines import delivery_of


def with_delivery(parsed: DataFrame) -> DataFrame:
    """Add ``delivery``: the date folder of each row's dump file."""
    return parsed.withColumn("delivery", delivery_of(F.col("file")))


def keyed_rows(parsed: DataFrame, columns: list[str], key: str = "Id") -> DataFrame:
    """Accepted rows whose key was written as a strict integer, with delivery.

    ``parsed`` comes from ``ingest.parse(..., keep_raw=[key])``; rows whose key
    attribute is absent or unparseable carry the -1 sentinel and are dropped,
    while a written -1 is kept.
    """
    ok = parsed.where(F.col("reason").isNull() & F.expr(f"({strict_int(f'`_raw_{key}`')}) IS NOT NULL"))
    return with_delivery(ok).select("line_id", *columns, "delivery")


def latest_per_key(rows: DataFrame, columns: list[str], key: str = "Id") -> DataFrame:
    """One row per key: the latest delivery, then the largest line_id.

    Output: ``line_id``, ``columns`` (which include the key) in order, ``delivery``.
    """
    payload = [c for c in columns if c != key]
    best = F.max(F.struct("delivery", "line_id", *payload)).alias("_w")
    return rows.groupBy(key).agg(best).select(
        F.col("_w.line_id").alias("line_id"),
        *[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in columns],
        F.col("_w.delivery").alias("delivery"),
    )


def merge_report(base: DataFrame, merged: DataFrame, columns: list[str], base_delivery: str, date_column: str,
                 late_before: int, table_name: str, key: str = "Id") -> DataFrame:
    """What merging later deliveries into a current table changed, per key.

    ``inserted``: keys that ``base`` lacks; ``updated`` / ``unchanged``: keys
    in both that were sent again, with a difference in any declared column or
    without; ``late``: inserted rows dated before ``late_before`` (epoch
    days); ``total``: keys after the merge.
    """
    row = F.struct(*[c for c in columns if c != key])
    again = F.col("delivery") > F.lit(base_delivery)
    both = merged.select(key, row.alias("m"), again.alias("again")).join(base.select(key, row.alias("b")), key, "left")
    inserted = F.col("b").isNull()
    same = F.col("b").eqNullSafe(F.col("m"))
    return both.agg(
        F.count_if(inserted).alias("inserted"),
        F.count_if(~inserted & F.col("again") & ~same).alias("updated"),
        F.count_if(~inserted & F.col("again") & same).alias("unchanged"),
        F.count_if(inserted & (F.col(f"m.{date_column}") < F.lit(late_before))).alias("late"),
        F.count(F.lit(1)).alias("total"),
    ).select(F.lit(table_name).alias("table_name"), "inserted", "updated", "unchanged", "late", "total")


def reference_counts(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """``table_name, column_name, value, n``: how often each non -1 value is referenced.

    Aggregating before any join collapses hot values (one post drawing a
    tenth of all votes) to one row each.  A row with n = 0 and no value stands
    for the column itself, so that columns without references are reported too.
    """
    own = table.sparkSession.createDataFrame([(table_name, column, None, 0)], "table_name string, column_name string, value int, n long")
    return own.unionByName(table.where(F.col(column) != -1)
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "n"))


def orphan_counts(references: DataFrame, targets: DataFrame) -> DataFrame:
    """Per checked column: referencing rows and those whose value matches no target.

    ``references``: ``table_name, column_name, target, value, n`` (pre-aggregated);
    ``targets``: ``target, Id`` (unique per target).  One left join on
    (target, value); Spark chooses broadcast or shuffle by measured size.
    """
    t = targets.select("target", F.col("Id").alias("value"), F.lit(True).alias("_hit"))
    joined = references.join(t, ["target", "value"], "left")
    return joined.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("n"))), F.lit(0)).alias("orphans"),
    ).select("table_name", "column_name", F.col("checked").cast("long"), F.col("orphans").cast("long"))
