"""Numbers for rows whose doc_id is missing or not their own.

Some operators tell documents apart, and put them in order, by doc_id.  Where doc_id has nulls or repeats,
each row counts as a document of its own: the rows are numbered in the order of doc_id, nulls last and
rows of one doc_id in any order, and the numbers stand in for doc_id while an operator works.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaclust.llm.scratch import partitions, stored

NUMBER = "number_of_row"


def _own_ids(docs: DataFrame) -> bool:
    ids = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count()
    return ids.filter("doc_id is null or count > 1").isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """docs with the column NUMBER: doc_id itself if it is each row's own, else a number in its order."""
    return docs.withColumn(NUMBER, F.col("doc_id").cast("long")) if _own_ids(docs) else _in_order(docs)


def _in_order(docs: DataFrame) -> DataFrame:
    order = F.asc_nulls_last("doc_id")
    rows = docs.repartitionByRange(partitions(docs.sparkSession), order).sortWithinPartitions(order)
    return stored(rows.withColumn(NUMBER, F.monotonically_increasing_id()))


def apart(docs: DataFrame, operate: Callable[[DataFrame], DataFrame], ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Apply an operator to (doc_id, text) rows with a doc_id of their own; ids: its columns that hold a doc_id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if _own_ids(docs):
        return operate(docs)
    rows = _in_order(docs)
    out = operate(rows.select(F.col(NUMBER).alias("doc_id"), "text"))
    columns = out.columns
    for name in ids:
        known = rows.select(F.col(NUMBER).alias(name), F.col("doc_id").alias("named"))
        out = out.join(known, name).drop(name).withColumnRenamed("named", name)
    return out.select(columns)
