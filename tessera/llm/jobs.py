"""The operators applied to the tables of a folder: ``documents``, ``labels``, ``benchmark``, ``embeddings``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import mark_contamination
from tessera.llm.licenses import scan_licenses
from tessera.llm.lines import drop_repeated_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import join_similar
from tessera.llm.passages import find_repeated_passages
from tessera.llm.quality import judge_quality
from tessera.llm.sharding import assign_shards
from tessera.llm.storage import stored
from tessera.llm.token_files import read_tokens, write_tokens
from tessera.llm.vector_codes import compress
from tessera.llm.vector_search import search
from tessera.llm.word_tokens import decode, encode, load_tokenizer
from tessera.session import new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id of documents that every label calls good and none calls toxic."""
    labels = table(spark, root, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard of at most 64 MB of text."""
    return assign_shards(table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document its class of near duplicates and its number of links."""
    return join_similar(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document the words that stand in passages of benchmark items, and a digest of the items."""
    marked = mark_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, "contaminated")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents sampled to smoothed shares of sources, languages and topics."""
    return mix_sources(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document its perplexity under trusted text, the cut, the word that trusted text avoids most, and the verdict."""
    docs = table(spark, root, "documents")
    return stored(judge_quality(docs, trusted_documents(spark, root)).drop("text"), "quality")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For one embedding in fifty, the five others with the highest inner product."""
    return search(table(spark, root, "embeddings"), "vec_id % 50 = 0")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per document the license phrases and notices that it holds."""
    return scan_licenses(table(spark, root, "documents"))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files, and index them from there.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = new_run_dir(spark, "token-files")
    write_tokens(table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).drop("ids")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that another document repeats."""
    return find_repeated_passages(table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the lines that an earlier one has in the same or a similar form."""
    return drop_repeated_lines(table(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as one byte for each of four parts, with its error and that of its label."""
    coded, books = compress(table(spark, root, "embeddings"))
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    coded = stored(coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def word_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of its token ids, and digests of the ids and of the text decoded from them.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = decode(encode(table(spark, root, "documents"), tokenizer), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
