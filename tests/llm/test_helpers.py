import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from tests.support import column, executed_plan, sorted_rows
from yeartwo.llm import bloom
from yeartwo.llm.batches import hash_spans
from yeartwo.llm.components import find_connected_components
from yeartwo.llm.expressions import extract_host
from yeartwo.llm.frames import skew_join_groups
from yeartwo.operators.sizing import estimated_bytes
from yeartwo.sources.literals import local_table


def test_span_hashes_match_only_for_equal_bytes():
    rng = random.Random(1)
    data = bytes(rng.choices(b"\0a", weights=[1, 30], k=400))
    spans = [
        (start, stop)
        for start in range(400)
        for stop in range(start, min(start + 70, 401))
    ]
    hashes = hash_spans(data, *np.array(spans).T).tolist()
    contents = [data[start:stop] for start, stop in spans]
    assert (
        len(set(hashes))
        == len(set(contents))
        == len(set(zip(hashes, contents, strict=True)))
    )


def test_bloom_filter_finds_all_duplicates_across_partitions_with_few_false_positives(
    spark,
):
    hashes_df = spark.range(60_000, numPartitions=5).select(
        xxhash64(col("id") % 59_000).alias("value")
    )
    hits_df = (
        hashes_df.filter(bloom.build_duplicate_filter(hashes_df, 60_000)(col("value")))
        .groupBy("value")
        .count()
    )
    counts = column(hits_df, "count")
    assert counts.count(2) == 1000 and counts.count(1) < 600


def test_bloom_filter_needs_capacity_only_for_duplicates(spark):
    hashes_df = spark.range(400_000, numPartitions=5).select(
        xxhash64(col("id") % 399_800).alias("value")
    )
    might_be_duplicate = bloom.build_duplicate_filter(
        hashes_df, 400_000, max_bytes=1024
    )
    counts = column(
        hashes_df.filter(might_be_duplicate(col("value"))).groupBy("value").count(),
        "count",
    )
    assert counts.count(2) == 200 and counts.count(1) < 1000


@pytest.mark.parametrize("n_rows", [3000, 30_000_000_000])
def test_bloom_filter_has_no_false_negatives_at_any_table_size(spark, n_rows):
    might_contain = bloom.build_membership_filter(
        spark.range(3000).select(xxhash64(col("id") % 1000)), n_rows
    )
    matched_ids = set(
        column(spark.range(50_000).filter(might_contain(xxhash64("id"))), "id")
    )
    assert matched_ids >= set(range(1000)) and len(matched_ids) < 1150


def test_skew_join_distributes_hot_and_null_keys_without_broadcasting_groups(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    groups_df = skewed_df.dropna().groupBy("k").count()
    joined_df = skew_join_groups(skewed_df, groups_df, "k", "count", "id", "left")
    assert sorted_rows(joined_df) == sorted_rows(skewed_df.join(groups_df, "k", "left"))
    partition_ids = column(joined_df.withColumn("task", spark_partition_id()), "task")
    assert np.bincount(partition_ids).max() < 0.15 * len(
        partition_ids
    ) and "SortMergeJoin" in executed_plan(joined_df)


@pytest.mark.parametrize("links_per_task", [3, 1000])
def test_connected_components_of_shuffled_chain_star_and_self_loop(
    spark, links_per_task
):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, leaf) for leaf in range(100, 130)],
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = (
        [(n, 0) for n in range(1, 40)]
        + [(n, 100) for n in [*range(101, 130), 200]]
        + [(302, 301)]
    )
    edges_df = local_table(
        spark, random.Random(4).sample(edges, len(edges)), "a long, b long"
    )
    assert sorted_rows(find_connected_components(edges_df, links_per_task)) == expected


def test_size_estimates_do_not_compound_across_iterations(spark):
    components_df = find_connected_components(
        spark.range(6).selectExpr("id", "id + 1 AS next"), links_per_task=1
    )
    assert (
        column(components_df, "root") == [0] * 6
        and estimated_bytes(components_df) < 2**64
    )


@pytest.mark.parametrize(
    ("url", "host"),
    [
        ("HTTPS://me@Blog.Example.org:8080/a b?c#d", "blog.example.org"),
        ("//[::1]/", "[::1]"),
        ("/path", None),
    ],
)
def test_extracts_host_from_url(spark, url, host):
    assert spark.range(1).select(extract_host(lit(url))).first()[0] == host
