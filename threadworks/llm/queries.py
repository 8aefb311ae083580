"""The operators applied to a folder of tables: each function takes (spark, root).

Tokenizer files come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadworks.llm import (
    chat_format, license_scan, near_duplicates, packing, personal_data, quality_rules, ranked_search, sentence_pieces, sharding, source_mixing,
    token_files, vector_search, whitening,
)
from threadworks.session import fresh_dir
from threadworks.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = vector_search.scaled_vectors(read_table(spark, root, "embeddings"))
    return vector_search.top_inner_products(vectors, vectors.where("id % 50 = 0"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation in a legal order of roles, rendered for training."""
    return chat_format.formatted_chats(read_table(spark, root, "conversations"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_digest(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    return packing.packed_digest(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def sentence_piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's pieces and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rows = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, model, keep_text=False), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of equal count that keep copies of a text together."""
    return sharding.shard_digest(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents at least 85% alike and the one to keep of each."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), percent=85)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the base and current policies."""
    ledger = quality_rules.quality_ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    measures = [m for m in quality_rules.MEASURES if m != "n_lines"]
    return ledger.select("doc_id", *measures, (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failed")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place and checksum, read back from compressed token files."""
    path = f"{fresh_dir(spark, 'token-files')}/files"
    docs = read_table(spark, root, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1, lower=True)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def ranked_benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    items = read_table(spark, root, "benchmark").select(F.col("item_id").alias("item"), "text")
    return ranked_search.ranked_documents(docs, items).select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the sixteen most variable directions, uncorrelated and of variance one."""
    return whitening.whitened(whitening.scaled_vectors(read_table(spark, root, "embeddings"))).withColumnRenamed("id", "vec_id")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    return source_mixing.mixing_digest(read_table(spark, root, "documents"))
