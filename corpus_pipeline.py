"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet.  A run that is given its own folder can be
started again after a stop and loses one stage at most.  All stages but the last return the columns of the
documents.  Null texts count as empty, rows that repeat both id and text as one document, and an empty table
passes through every stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_dedup, mixing, packing, simhash, toxicity
from tillroll.llm.columns import read_documents
from tillroll.session import new_work_path
from tillroll.sinks.warehouse import Warehouse, list_dirs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the folder's labels does not take for toxic."""
    model = toxicity.train_on_folder(spark, sf_dir, docs)
    names = ["text" if name == "text" else f"column_{n}" for n, name in enumerate(docs.columns)]
    return (toxicity.score_toxicity(docs.toDF(*names), model).where("toxic_score < 0.5")
            .select(*names).toDF(*docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources repeated or cut to their share of the mix."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, piece by piece, with their places in the training sequences."""
    return packing.pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces.

    Stage outputs go to ``work_dir``, by default a new folder beside the session's checkpoints.  Stages that an
    earlier run on the same documents finished there are read instead of repeated.
    """
    outputs = Warehouse(spark, work_dir or new_work_path(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        tried = [found for found in list_dirs(spark, outputs.root) if found.startswith(f"{name}_try_")]
        done = next((found for found in tried if outputs.exists(found)), None)
        if done is None:
            done = f"{name}_try_{uuid.uuid4().hex[:12]}"  # what a stopped attempt left stays where it is
            stage(spark, docs, sf_dir).write.parquet(outputs.path(done))
        docs = outputs.read(done)
    return docs
