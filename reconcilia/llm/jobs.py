"""One function per corpus job: (spark, tables_dir) -> DataFrame over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.llm import ann, bpe, embeddings, language_model, manifest, mixing, phrases, quality, repeats, sharding, simhash, toxicity, warc
from reconcilia.llm.common import read_table


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 24 shards of nearly equal size through virtual slots."""
    return sharding.shard_documents(spark, read_table(spark, tables_dir, "documents"), shards=24)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id",
        F.col("m_size").alias("size"),
        F.col("m_source_size").alias("source_size"),
        F.col("m_target").alias("target"),
        (F.col("m_size") * F.col("m_copies")).cast("long").alias("taken"),
        "source",
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back: one row per page."""
    return warc.archived_pages(spark, read_table(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return ann.nearest(spark, vectors, F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoding."""
    coded = bpe.encode(read_table(spark, tables_dir, "documents"), vocabulary or bpe.default_vocabulary())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out third."""
    return toxicity.rate_documents(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that earlier documents have."""
    cut = repeats.remove_repeats(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("r_bytes").alias("n_bytes"), F.col("r_removed").alias("n_removed"), F.col("r_spans").alias("n_spans"), F.sha2("r_kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four in five documents."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1, F.lit(False))
    scored = language_model.score_texts(spark, read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(spark, read_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, checked after a fifth of the texts lost their capital letters."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return manifest.build(spark, read_table(spark, tables_dir, "documents"), F.when(tampered, manifest.lower_cased()))


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    return embeddings.rate_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
