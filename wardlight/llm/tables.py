"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet using its schema in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw documents table."""
    return read_corpus_table(spark, data_dir, "documents")
