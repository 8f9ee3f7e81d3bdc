"""The corpus pipeline: from raw documents to token ids in five stages.

Documents that fail the quality rules go, one document of each group of near copies
stays, private details get surrogates, small languages are repeated towards their
target weight, and the texts are encoded.  Each stage reads what the one before it
wrote as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltflow.llm.byte_pairs import encode_texts, encoder_from
from meltflow.llm.frames import settled, use_checkpoint_dir
from meltflow.llm.jobs import labelled_languages, surrogate_key, table
from meltflow.llm.mixing import repeated_by_rate
from meltflow.llm.near_documents import near_duplicates
from meltflow.llm.quality_rules import apply_quality_rules
from meltflow.llm.surrogates import replace_private_details


def _with_text(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``like`` and the length of the present text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(like.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without boilerplate lines."""
    kept = apply_quality_rules(docs).where("kept").withColumn("text", F.col("clean_text"))
    return _with_text(kept, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose word runs agree to 80 percent."""
    copies = near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def hide_private_details(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of private details."""
    return _with_text(replace_private_details(docs, surrogate_key(spark)), docs)


def repeat_small_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their languages ask for, once at least."""
    return repeated_by_rate(docs, labelled_languages(docs, table(spark, sf_dir, "labels")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return encode_texts(docs, encoder_from())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_copies),
    ("private details", hide_private_details),
    ("language mix", repeat_small_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; intermediate files are removed again."""
    use_checkpoint_dir(spark)
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    result = settled(STAGES[-1][1](spark, docs, sf_dir))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result
