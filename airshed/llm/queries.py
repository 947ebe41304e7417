"""Named corpus queries, each taking a SparkSession and a directory of input tables."""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad

from airshed.llm.exact_dedup import DigestIndex, exact_duplicate_groups
from airshed.llm.html_text import extract_text
from airshed.llm.language import identify_languages, train_language_filters
from airshed.llm.mixing import cyclic_weights, plan_mix
from airshed.llm.packing import pack_documents
from airshed.llm.quality import resample_by_quality
from airshed.llm.search import quantize, top_k_search
from airshed.llm.simhash import near_duplicate_groups
from airshed.llm.toxicity import score_toxicity, train_toxicity
from airshed.llm.vector_codes import quantize_vectors, with_label_errors
from airshed.session import scratch_folder
from airshed.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """Return the path of the tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(docs, labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, quantized to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_k_search(vectors, vectors.filter(col("vec_id") % 100 == 0), 10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), default_tokenizer()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    taken = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", taken, "source", "rate", "copies"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the copy of each text to keep, indexing older and newer documents as two batches."""
    index = DigestIndex(spark, scratch_folder(spark, "digests"))
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = exact_duplicate_groups(docs, index, deliveries=2)
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight codebook indices and the error for each embedding, quantized to 1/4096."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", 4096).alias("vector")
    )
    compressed = quantize_vectors(vectors, keep=["label"])
    codebooks_csv = ",".join(map(str, compressed.codebooks.ravel().tolist()))
    return with_label_errors(compressed.codes).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(sha256(codebooks_csv.encode()).hexdigest()).alias("codebooks_sha256"),
    )
