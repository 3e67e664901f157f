"""Reports that run each operator on a full table in a data directory and return one row per document or page."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    raise_error,
    sha2,
    size,
    substring_index,
    to_json,
    transform,
    when,
)

from wardlight.frames import ensure_min_parallelism
from wardlight.llm.decontamination import decontaminate
from wardlight.llm.examples import in_fold
from wardlight.llm.jaccard_join import near_duplicate_groups
from wardlight.llm.language_id import fit_language_model, identify_languages
from wardlight.llm.passage_dedup import remove_repeated_passages
from wardlight.llm.quality import judge_quality
from wardlight.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from wardlight.llm.segments import SimilarityConfig
from wardlight.llm.sharding import write_shards
from wardlight.llm.tables import read_corpus_table, read_documents
from wardlight.llm.tokenization import encode_and_decode, load_piece_model
from wardlight.llm.toxicity import fit_toxicity_model, score_toxicity
from wardlight.llm.warc import extract_page_id, read_archives, write_archives
from wardlight.workspace import resolve_output_dir


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts by pattern, a digest of the pattern matches, and all spans.

    A span covers the whole match, so for an assignment it includes the variable name.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s.kind, s.start - s.name_length, s.end)
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda s: s.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda s: s.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out from training to measure accuracy."""
    docs = ensure_min_parallelism(read_documents(spark, data_dir)).withColumn(
        "held_out", in_fold(0, 5)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir),
        SimilarityConfig(width=3, threshold=Fraction(9, 10)),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the items it matches, and a digest of its decontaminated text."""
    decontaminated = decontaminate(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontaminated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        sha2("clean_text", 256).alias("clean_sha256"),
    )


def token_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and of the decoded text."""
    tokenized = encode_and_decode(
        ensure_min_parallelism(read_documents(spark, data_dir)),
        load_piece_model(model_path),
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality counts, its distances from the language reference, and whether it is kept."""
    return judge_quality(ensure_min_parallelism(read_documents(spark, data_dir)))


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the text and source IDs."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    has_repeats = col("n_removed") > 0
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        has_repeats.alias("has_repeats"),
        "source_ids",
        "text",
    )


def shard_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 24
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size, and report each document's shard assignment."""
    sharded = write_shards(
        read_documents(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/shards",
        shards,
    )
    return sharded.select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are held out from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(ensure_min_parallelism(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("is_toxic").cast("int").alias("predicted"),
    )


def archive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the web pages to WARC archives and report the records read back. An invalid record fails the query."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    validation_error = raise_error(
        format_string("%s at byte %d of %s", "error", "offset", "archive")
    )
    return read_archives(spark, archive_dir).select(
        when(col("error").isNull(), extract_page_id("record_id"))
        .otherwise(validation_error)
        .alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )
