import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from tests.llm.corpus import create_documents_df, stored
from tests.support import get_physical_plan
from wardlight.llm.queries import shard_report
from wardlight.llm.sharding import assign_shards


def assert_balanced_and_gapless(rows, n_shards: int, tolerance: float = 0.002) -> None:
    target_bytes = sum(row.size for row in rows) / n_shards
    cumulative_bytes = 0
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        cumulative_bytes += sum(row.size for row in shard_rows)
        assert abs(cumulative_bytes - target_bytes * (shard + 1)) <= max(
            tolerance * target_bytes, *(row.size for row in rows)
        )
    assert cumulative_bytes == sum(row.size for row in rows)


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_balances_shard_bytes_with_skewed_texts(spark, shards):
    texts = [
        "the same " * 9 if i % 3 == 0 else f"{i} " + "é" * (i % 97) for i in range(6000)
    ]
    rows = assign_shards(create_documents_df(spark, texts), shards).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == list(enumerate(texts))
    assert_balanced_and_gapless(rows, shards)


def test_colocates_small_duplicate_groups_and_ignores_input_partitioning(spark):
    docs_df = create_documents_df(spark, [f"text {i // 2}" for i in range(2000)])
    rows = assign_shards(docs_df, 7, tolerance=0).collect()
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert sorted(rows) == sorted(
        assign_shards(docs_df.repartition(5), 7, tolerance=0).collect()
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        assign_shards(spark.read.parquet(f"{small_dir}/documents.parquet"), 3)
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_shuffles_only_document_columns_and_partition_key(spark, capsys):
    docs_df = create_documents_df(spark, ["one", "two"])
    assign_shards(docs_df, 3).explain("formatted")
    (exchange_input,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert re.findall(r"(\w+)#", exchange_input) == [*docs_df.columns, "_part"]


def test_orders_null_empty_and_duplicate_rows_by_hash_then_id(spark):
    pairs = [
        (1, None),
        (2, ""),
        (3, None),
        (None, "é"),
        (4, "é"),
        (4, "é"),
        (-1, "é"),
        (4, "other"),
        (None, None),
    ]
    docs_df = spark.createDataFrame(
        [("stale", *pair) for pair in pairs], "size string, doc_id bigint, text string"
    )
    sharded_df = assign_shards(docs_df, 2)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]

    rows = (
        sharded_df.withColumn("hash", xxhash64(coalesce("text", lit(""))))
        .orderBy("shard", "slot")
        .collect()
    )
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        pairs, key=repr
    )
    assert all(row.size == len((row.text or "").encode()) + 8 for row in rows)
    unsigned_keys = [(row.hash % 2**64, (row.doc_id or 0) % 2**64) for row in rows]
    assert unsigned_keys == sorted(unsigned_keys)
    assert_balanced_and_gapless(rows, 2)


def test_report_matches_written_shards(spark, medium_dir, tmp_path):
    rows = shard_report(spark, medium_dir, str(tmp_path)).collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in stored(medium_dir)}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 24
    assert_balanced_and_gapless(rows, 24)
