"""Find documents whose texts are equal but for white space, against an index that grows with the corpus.

The index is a table of text digests, bucketed and sorted by digest, in a folder that outlives the session.
A new batch of documents is reduced to one row per digest, and a sort-merge anti-join, which need not move the
index, leaves the digests that no earlier batch had; these are appended.

Of equal texts the document of the earliest batch stays; within a batch the one with the most characters,
then with the least doc_id, one without doc_id last.  Rows that are alike in all of this differ by their place
only, and one of them stays.  A null text counts as empty.  Other columns are ignored.

Everything here is DataFrame functions and SQL.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.llm.scratch import partitions, shared_folder, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MOST_LARGE_GROUPS = 10_000

#: The decisions on a single batch in plain SQL (DuckDB), for documents with a doc_id of their own.
SINGLE_BATCH_SQL = Path(__file__).with_suffix(".sql").read_text()


class DigestIndex:
    """The digests of all texts seen so far, stored in buckets under a folder.

    A later session opens the same folder with the same number of buckets, fixed when the index was begun.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark = spark
        self.table = f"digests_{uuid.uuid4().hex}"
        self.buckets = buckets
        spark.sql(f"""CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'""")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Enter a batch of documents (doc_id, text); per document: is it kept, and what stands for its text.

        Returns doc_id, keep_id, group_size (rows with this text in the batch), kept, text_sha256.  A batch that is
        added again, for instance after a failure, gets the same answers and adds nothing.
        """
        texts = stored(digests(docs))
        groups = stored(first_of_each(texts))
        earlier = self.rows().where(F.col("batch") != batch).select("digest", F.col("keep_id").alias("earlier_id"), F.lit(True).alias("seen"))
        new = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        (new.select("digest", "keep_id", F.lit(batch).alias("batch")).repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)
        known = groups.join(earlier.hint("merge"), "digest", "left").select(
            "digest", "group_size", F.when(F.col("seen"), F.col("earlier_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.when(F.col("seen").isNull(), F.col("keep_row")).alias("keep_row"))
        return decisions(texts, stored(known))


def digests(docs: DataFrame) -> DataFrame:
    """(row, doc_id, chars, digest): the SHA-256 of each text without white space, and the length of the text as it is."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.char_length(text).alias("chars"),
                       F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"))


def first_of_each(texts: DataFrame) -> DataFrame:
    """Per digest: the row that stays, its doc_id, and the number of rows.

    Copies are counted where they are read, so a group of any size leaves each task as one row.
    """
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = texts.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return groups.select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size")


def decisions(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every text the decision on its digest.

    Rows of groups with more than one in MOST_LARGE_GROUPS of all texts stay where they are: there are fewer than
    MOST_LARGE_GROUPS such groups, which are sent to them.  All other rows meet their group in a join by digest.
    """
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.col("group_size") * MOST_LARGE_GROUPS > total
    at_home = texts.join(F.broadcast(groups.where(large)), "digest")
    others = texts.join(F.broadcast(groups.where(large).select("digest")), "digest", "left_anti").join(groups.where(~large), "digest")
    return at_home.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """All documents, entered into a new index as one batch."""
    index = DigestIndex(spark, shared_folder(spark), partitions(spark))
    return index.add(spark.read.parquet(f"{root}/documents.parquet"), "documents")
