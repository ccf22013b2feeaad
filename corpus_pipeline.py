"""From raw documents to packed training sequences, in stages that are stored one by one.

Each stage takes (spark, docs, root): the documents that the stage before it kept, and the folder with the
benchmark table.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.llm import contamination, language, near_duplicates, packing, secrets
from qaclust.llm.rows import NUMBER, numbered
from qaclust.llm.scratch import stored

MASK = "[secret]"
LEAST_ITEM_WORDS = 5  # shorter benchmark items are found in ordinary text
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def set_apart(docs: DataFrame) -> DataFrame:
    """docs with other names for its extra columns, so that they clash with none that an operator adds."""
    return docs.toDF(*(c if c in COLUMNS else f"extra_{i}" for i, c in enumerate(docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters; give documents without a language the predicted one."""
    own = set_apart(docs)
    model = language.train(own)
    named = language.identify(own, model, own.columns).filter("lang_pred != 'und'") if model.languages else own.filter("text rlike '\\\\p{L}'").withColumn("lang_pred", F.lit(None))
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(own.columns).toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least doc_id of each group, one row of it."""
    own = set_apart(docs)
    rows = numbered(own)
    groups = near_duplicates.link_near_duplicates(rows.select(F.col(NUMBER).alias("doc_id"), "text"))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(NUMBER))
    return rows.join(first, NUMBER, "left_semi").select(own.columns).toDF(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; items of fewer than LEAST_ITEM_WORDS words condemn none."""
    own = set_apart(docs)
    words = F.regexp_extract_all("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    items = spark.read.parquet(f"{root}/benchmark.parquet").where(F.size(words) >= LEAST_ITEM_WORDS)
    return contamination.find_benchmark_text(own, items, carry=own.columns).filter("size(matches) = 0").select(own.columns).toDF(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    own = set_apart(docs)
    text = secrets.masked("text", "secrets", MASK)
    count = {"n_chars": F.char_length("text").cast(own.schema["n_chars"].dataType)} if "n_chars" in own.columns else {}
    return secrets.find_secrets(own).withColumn("text", text).withColumns(count).select(own.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences: a row for each piece of a document, with its place."""
    return packing.pack_documents(docs, vocabulary=os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under root, each stored before the next begins."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
