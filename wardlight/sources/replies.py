"""Parse stored replies from the external text service that rewrites feed notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    try_variant_get,
)

from wardlight.frames import with_non_inlined_columns

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_SCHEMA = "reply struct<choices: array<variant>>, size int"


def get_latest_valid_replies(replies: DataFrame) -> DataFrame:
    """Return the `reply_id` and `content` of the latest successful, non-empty reply for each `file_id`."""
    parsed = with_non_inlined_columns(
        replies.where(col("http_status") == 200), envelope=_parse(col("body"))
    )
    content = try_variant_get(
        get("envelope.reply.choices", 0), "$.message.content", "variant"
    )
    valid_replies = (
        parsed.where(
            (col("envelope.size") == octet_length("body"))
            & (schema_of_variant(content) == "STRING")
        )
        .withColumn("content", content.try_cast("string"))
        .where(col("content") != "")
    )
    return (
        valid_replies.groupBy("file_id")
        .agg(F.max(struct("replied_at", "reply_id", "content")).alias("latest"))
        .select("file_id", "latest.reply_id", "latest.content")
    )


def _parse(body: Column) -> Column:
    """Parse the JSON body inside an envelope whose trailing `size` field serves as a sentinel.

    Spark's JSON readers stop after the first value and return partial results for malformed input.
    The parser only reaches `size`, the body's byte length, if the whole body is a single valid JSON value.
    """
    envelope = concat(
        lit('{"reply":'),
        body,
        lit(',"size":'),
        octet_length(body).cast("string"),
        lit("}"),
    )
    return from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
