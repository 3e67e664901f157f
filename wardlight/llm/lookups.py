"""Join results for a subset of documents back to the corpus while shuffling as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from wardlight.operators import skew

# Maximum number of Bloom filter rows (two numbers each), sized to fit within the broadcast limit.
FILTER_WORDS = 2**21


def join_to_documents(
    docs: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join materialized `findings` to `docs` on `doc_id`. `how` is 'inner' or a left join type; null ids never match.

    `findings` is broadcast if its estimated size is small enough. Otherwise a Bloom filter of its ids is broadcast,
    and only documents that pass it are shuffled. The full corpus is shuffled only if the ids would saturate the
    filter. All strategies return the same result.
    """
    if skew.estimate_size_in_bytes(findings) <= skew.BROADCAST_LIMIT_BYTES:
        return docs.join(broadcast(findings), "doc_id", how)
    if findings.count() > skew.MAX_KEYS_PER_WORD * FILTER_WORDS:
        return skew.salted_join(docs, findings, ["doc_id"], ["text"], how)
    candidates, unmatched = _prefilter_documents(docs, findings)
    joined = skew.salted_join(
        candidates, findings, ["doc_id"], ["text"], how, probe=docs
    )
    # The optimizer rewrites a join with an empty relation as a projection, or prunes it along with its scan.
    return joined.union(unmatched.join(findings.limit(0), "doc_id", how))


def _prefilter_documents(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` with a Bloom filter into possible matches for `findings` and definite non-matches."""
    return skew.split_by_bloom_filter(
        docs, findings, xxhash64(col("doc_id").cast("bigint")), FILTER_WORDS
    )
