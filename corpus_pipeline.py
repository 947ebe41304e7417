"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last return complete input rows, regardless of column names. Texts are never truncated, a null id
is treated as a valid id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from airshed.llm.language import filter_by_language, train_language_filters
from airshed.llm.mixing import cyclic_weights, mix_documents
from airshed.llm.packing import pack_documents
from airshed.llm.quality import filter_by_quality
from airshed.llm.queries import SOURCE_WEIGHTS, default_tokenizer, read_corpus_table
from airshed.llm.simhash import drop_near_duplicates
from airshed.session import materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality.

    Null, empty and blank texts are dropped. Rows that share an id are kept or dropped together.
    """
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def select_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain no letters or match none of the corpus's languages.

    Each row is classified independently. Rows with a null ``lang`` are excluded from training but
    are still classified.
    """
    return filter_by_language(docs, train_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    A null id is kept only if its group has no other id. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 5, 2 and 1.

    The null source sorts last, duplicate rows count separately, and a row with no words is
    included once.
    """
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and split it into segments of 4,096-token sequences.

    Rows that share an id are numbered as copies. A null or empty text yields only the end token.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", select_quality),
    ("language", select_languages),
    ("near_dedup", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
