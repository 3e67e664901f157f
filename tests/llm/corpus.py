"""Helpers for building small test corpora. All prose is synthetic, generated from random syllables."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ba", "re", "mi", "to", "su", "len", "kar", "dis", "on", "ve", "pa", "ril")
COMMON_WORDS = ("the", "of", "and", "to", "a", "in", "is", "it")


def generate_words(
    n_words: int, seed: object, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_prose(n_words: int, seed: object) -> str:
    """Generate sentences in which about a third of the words are stop words."""
    rng = random.Random(str(seed))
    words = [
        rng.choice(COMMON_WORDS) if rng.random() < 1 / 3 else word
        for word in generate_words(n_words, seed)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "\x00nul\x00 İß ǅ   \u0085 日本語 🙂 ▁",
    "1234 5678 ...",
    "again " * 3000,
    "x" * 1_200_000,
    generate_prose(200_000, "very long"),
]


def create_documents_df(
    spark: SparkSession, texts: Mapping | Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping, or from an iterable of texts with ids starting at 0."""
    texts = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    table = {
        "doc_id": pa.array(texts.keys(), pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
    }
    table |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(table))


def create_edge_case_documents_df(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Create documents from `EDGE_CASE_TEXTS`, plus a duplicate of document 3, a null-id row and dummy columns."""
    docs = create_documents_df(spark, EDGE_CASE_TEXTS).union(
        create_documents_df(spark, {3: EDGE_CASE_TEXTS[3], None: "no id"})
    )
    return docs.withColumns(
        {name: lit("clash") for name in (*conflicting_columns, "lang", "odd name.")}
    )


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
