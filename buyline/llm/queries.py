"""Ready-made jobs over a folder of documents, embeddings and labels.

Each function takes the session and the folder, applies one operator with production
settings to the whole table and reports what it did to each row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyline.llm.audit import audit_orders, failed_filters
from buyline.llm.lines import remove_repeated_passages
from buyline.llm.mixing import mix_sources
from buyline.llm.neighbours import top_inner_products
from buyline.llm.packing import added_tokens, pack_documents
from buyline.llm.quality import quality_score, train_quality
from buyline.llm.repeats import remove_repeats
from buyline.llm.simhash import near_duplicates
from buyline.llm.toxicity import toxicity_score, train_toxicity
from buyline.llm.urls import judge_pages
from buyline.llm.vectors import link_embeddings

#: One vocabulary in two files: the ranks that merge bytes, and the tokens added to them.
RANKS_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: A classifier's yes.
ACCEPT = 0.7
#: Which hosts and paths to crawl: English pages of one mirror are blocked, save its main host.
URL_RULES_SQL = """
SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Is the document kept from training, to measure the model on?"""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def packed_sequences(docs: DataFrame) -> DataFrame:
    """All texts packed into sequences, with their token ids; the tokenizer lies in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(folder, RANKS_FILE), added_tokens(os.path.join(folder, TOKENIZER_FILE)))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with its ids' checksum."""
    return packed_sequences(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.col("offset").cast("long")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that saw two thirds of the labels."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(docs, table(spark, folder, "labels"), ~held_out(3, 1))
    return docs.select("doc_id", held_out(3, 1).alias("held_out"), toxicity_score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the multi-line passages that an earlier place holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, count_column="chunks_removed")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned, in random order."""
    return mix_sources(table(spark, folder, "documents"), copy_column="copy")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector, in steps of 1/1024."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    data = rows.where(finite).select("id", F.transform("embedding", lambda v: F.floor(v.cast("double") * 1024)).alias("vector"))
    return top_inner_products(data.where(F.col("id") % 100 == 0), data, k=10)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is 0.95 or more."""
    return link_embeddings(table(spark, folder, "embeddings"), cosine=0.95)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model that saw three quarters of the labels."""
    docs = table(spark, folder, "documents")
    model = train_quality(docs, table(spark, folder, "labels"), ~held_out(4, 2))
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), quality_score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is cut from each document as strings of 50 bytes that an earlier document holds."""
    cut = remove_repeats(table(spark, folder, "documents"), length=50)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by host and path rules and by the pages' canonical links."""
    judged = judge_pages(table(spark, folder, "pages"), spark.sql(URL_RULES_SQL))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each order they could run in, by source."""
    return audit_orders(failed_filters(table(spark, folder, "documents"), table(spark, folder, "labels")))
