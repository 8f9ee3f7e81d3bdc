"""Corpus jobs over the tables of one folder, each taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltflow.llm import toxicity
from meltflow.llm.boosted_trees import train_on, with_scores
from meltflow.llm.byte_pairs import decode_ids, encode_texts, encoder_from
from meltflow.llm.main_text import learn_potentials, main_texts
from meltflow.llm.mixing import LETTER_SAMPLE, mix_documents, telling_letters, with_letter_counts
from meltflow.llm.near_documents import near_duplicates
from meltflow.llm.near_vectors import near_vectors
from meltflow.llm.quality_rules import apply_quality_rules
from meltflow.llm.shared_bytes import remove_shared_bytes
from meltflow.llm.shared_words import remove_shared_words
from meltflow.llm.surrogates import replace_private_details

#: Key of the surrogates where the session sets none under spark.meltflow.surrogateKey.
DEFAULT_KEY = "meltflow"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get("spark.meltflow.surrogateKey", DEFAULT_KEY)


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Letter counts of the documents that the labels cover, with their language as the domain to learn.

    Letters are counted before the join, which then moves no whole texts.
    """
    covered = labels.select("doc_id").distinct()
    texts = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    sample = covered.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LETTER_SAMPLE)
    letters = telling_letters(texts.join(F.broadcast(sample), "doc_id"))
    return with_letter_counts(texts, "text", letters).drop("text").join(covered, "doc_id")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of the stored vectors at a cosine of 0.9."""
    return near_vectors(table(spark, root, "embeddings"), limit=0.9)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = apply_quality_rules(table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_share"
    )


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Domain memberships and rates that lift small languages."""
    docs = table(spark, root, "documents")
    return mix_documents(docs, labelled_languages(docs, table(spark, root, "labels")))


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates in place of private details."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return replace_private_details(docs, surrogate_key(spark))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(table(spark, root, "pages"), learn_potentials())


def document_byte_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What 50-byte strings of earlier documents take from each document."""
    found = remove_shared_bytes(table(spark, root, "documents"), kept_as=lambda kept: F.sha2(kept, 256))
    return found.withColumnRenamed("kept", "kept_sha256")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned without those whose id has the checksum remainder 1."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    trees = train_on(docs, table(spark, root, "labels").where(~held_out))
    return with_scores(docs, trees).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned without those whose id has a checksum divisible by 5."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_on(docs, table(spark, root, "labels").where(~held_out))
    return toxicity.with_scores(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose five-word runs agree to 85 percent."""
    return near_duplicates(table(spark, root, "documents"), percent=85)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    encoder = encoder_from()
    ids = encode_texts(table(spark, root, "documents").select("doc_id", "text"), encoder).select("doc_id", "token_ids")
    return decode_ids(ids, encoder).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_word_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What 20-word passages that occur earlier take from each document."""
    found = remove_shared_words(table(spark, root, "documents"), kept_as=lambda kept: F.sha2(kept, 256))
    return found.withColumnRenamed("kept", "kept_sha256")
