"""The training-corpus pipeline: documents to packed sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again as the next
stage's documents.  All stages but the last return the columns of ``documents``; the last gives the place of every piece
of text in the packed sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.llm.packing import pack_documents
from provisio.llm.personal_data import mask_personal_data
from provisio.llm.quality import keep_good_documents
from provisio.llm.simhash import drop_near_duplicates
from provisio.llm.source_mix import mix_sources
from provisio.session import checkpoint_dir
from provisio.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules; the classifier trains on the labelled documents."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"), read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return drop_near_duplicates(docs).select(docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by marks that name its kind."""
    return _counted(mask_personal_data(docs))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reads each source up to its target, some documents twice, in mixed order."""
    return _counted(mix_sources(docs))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the tokens of all documents in sequences of fixed length."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table.

    Intermediate tables go to the shared checkpoint folder, or to the warehouse where none is set.
    """
    shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    docs, out = read_table(spark, folder, "documents"), f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
