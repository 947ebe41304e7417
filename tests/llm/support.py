"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.llm.text import PIECE_BYTES
from airshed.session import create_small_df
from tests.support import get_data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """score label fingerprint component_id size copies copy shard sketch guess key row
    origin weight feature n selected license rank chosen_id identity""".split()
)


def generate_text(seed: int, num_words: int, alphabet: str = "aeinorst") -> str:
    rng = random.Random(seed)
    suffixes = [""] * 9 + ["."]
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) + rng.choice(suffixes)
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, PIECE_BYTES // 3)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", None),
    (4, "12 + 34 !", None, "b"),
    (5, LONG_TEXT, "en", "a"),
    (6, "Ünï cödé 漢字 🙂 a b", "en", "é"),
    (7, generate_text(1, 60), "en", "b"),
    (7, generate_text(1, 60), "en", "b"),
    (2**62, generate_text(1, 60).upper(), "en", "B"),
    (None, generate_text(2, 60), "en", "a"),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_small_df(
        spark, padded, "doc_id bigint, text string, lang string, source string"
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and long texts, a duplicate, and conflicting columns."""
    return (
        make_documents(spark, EDGE_CASE_ROWS)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x")))
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def read_parquet_table(name: str, scale: str = "sf0.001") -> pd.DataFrame:
    return pd.read_parquet(f"{get_data_dir(scale)}/{name}.parquet")


def shingles(text: str | None, size: int) -> list[bytes]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return [b" ".join(words[start : start + size]) for start in starts]
