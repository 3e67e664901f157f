"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Its output is written to
shared storage and read back by the next stage, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from wardlight.llm.decontamination import remove_leaks
from wardlight.llm.jaccard_join import drop_near_duplicates
from wardlight.llm.secret_scan import mask_secrets
from wardlight.llm.tables import read_corpus_table, read_documents
from wardlight.llm.tokenization import encode_and_decode, load_piece_model
from wardlight.llm.toxicity import fit_toxicity_model, score_toxicity
from wardlight.sources.tables import write_table
from wardlight.workspace import resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`. Keep texts with no words."""
    model = fit_toxicity_model(
        read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(docs.select(*DOCUMENT_COLUMNS), model)
        .where(~col("is_toxic"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (Jaccard >= 0.8 on 5-word shingles), plus all blank documents."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the benchmark and drop documents that are mostly contaminated."""
    return _recompute_n_chars(
        remove_leaks(
            docs.select(*DOCUMENT_COLUMNS),
            read_corpus_table(spark, sf_dir, "benchmark"),
        )
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return _recompute_n_chars(mask_secrets(docs.select(*DOCUMENT_COLUMNS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token `ids`, a token count and a flag for whether they decode to the text. Null text has no tokens."""
    return encode_and_decode(docs.select(*DOCUMENT_COLUMNS), load_piece_model()).select(
        *DOCUMENT_COLUMNS,
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_text),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, write each output under its stage name, and return the final output."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
