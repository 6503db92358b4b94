"""Check partitioned operators against brute-force references, with rows spread over several partitions."""

import statistics
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, col, desc

from tests.support import column, few_examples, pairwise_auc, sorted_rows
from yeartwo.operators.distributions import describe, histogram
from yeartwo.operators.evaluation import binary_metrics
from yeartwo.operators.ordering import running_totals, top_k, with_ntile
from yeartwo.sources.keyed_table import latest_per_key
from yeartwo.sources.literals import local_table

pytestmark = pytest.mark.usefixtures("as_if_large")

groups = st.sampled_from(["a", "a", "b", None])


@few_examples
@given(
    values=st.lists(st.none() | st.integers(0, 3), max_size=40), tiles=st.integers(1, 6)
)
@example(values=[1] * 10, tiles=4)
@example(values=[2, None], tiles=4)
def test_with_ntile_matches_sql_ntile(spark, values, tiles):
    df = local_table(spark, enumerate(values), "id int, x int")
    expected_df = df.selectExpr("*", f"ntile({tiles}) OVER (ORDER BY x NULLS LAST, id)")
    assert sorted_rows(
        with_ntile(df, [asc_nulls_last("x"), "id"], tiles, "tile")
    ) == sorted_rows(expected_df)


def test_running_totals_reset_per_group_and_span_partitions(spark):
    data = [
        (row_id, [None, "hot", "hot", "cold"][row_id % 4], row_id % 7)
        for row_id in range(400)
    ]
    df = local_table(spark, data, "id int, g string, x int")
    expected = [
        (
            i,
            g,
            x,
            sum(v for j, h, v in data if h == g and j >= i),
            sum(v for _, h, v in data if h == g),
        )
        for i, g, x in data
    ]
    assert (
        sorted_rows(running_totals(df, [desc("id")], {"sum": col("x")}, ["g"]))
        == expected
    )


@few_examples
@given(
    data=st.lists(
        st.tuples(groups, st.none() | st.sampled_from([0.0, 1.0, 2.0, 3.0, 9.5])),
        max_size=30,
    )
)
@example(
    data=[("a", 0.0), ("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 1.0), (None, None)]
)
def test_describe_matches_statistics_module(spark, data):
    group_stats = describe(
        local_table(spark, data, "g string, x double"), "x", ["g"]
    ).collect()
    assert {row.g for row in group_stats} == {group for group, _ in data}
    for row in group_stats:
        values = [x for group, x in data if group == row.g and x is not None]
        assert row.n == len(values)
        assert row.median == (statistics.median(values) if values else None)
        assert row.mean == (pytest.approx(statistics.mean(values)) if values else None)
        assert row.stddev == (
            pytest.approx(statistics.stdev(values)) if len(values) > 1 else None
        )


@few_examples
@given(
    data=st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 10).map(lambda k: k / 10)),
        max_size=40,
    )
)
@example(data=[(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)])
@example(data=[(0, 0.5), (0, 0.5)])
def test_ranking_metrics_match_reference(spark, data):
    metrics = binary_metrics(
        local_table(spark, [*data, (1, None)], "y int, p double"), "y", "p"
    ).first()
    precisions = [
        statistics.mean(y for y, score in data if score >= p)
        for label, p in data
        if label
    ]
    assert metrics.n == len(data)
    assert metrics.roc_auc == pytest.approx(
        pairwise_auc([y for y, _ in data], [p for _, p in data])
    )
    assert metrics.pr_auc == (
        pytest.approx(statistics.mean(precisions)) if precisions else None
    )
    assert metrics.true_positive == sum(y == 1 and p >= 0.5 for y, p in data)


@pytest.mark.parametrize(
    "units", [[0, 250, 750, 2999, 3000, 10000], [1, 2, 4], [1234, 1234]]
)
def test_histogram_bins_boundary_values_exactly(spark, units):
    low, high = (
        (min(units), max(units))
        if len(set(units)) > 1
        else (units[0] - 5000, units[0] + 5000)
    )
    bin_indices = [
        min(int(Fraction(40 * (unit - low), high - low)), 39) for unit in units
    ]
    df = local_table(spark, [(unit / 10000,) for unit in units] + [(None,)], "x double")
    bins = histogram(df, "x", 40, 4).orderBy("bin_index").collect()
    assert [row.n for row in bins] == [bin_indices.count(index) for index in range(40)]
    assert (bins[0].bin_start, bins[-1].bin_end) == (low / 10000, high / 10000)


def test_top_k_and_latest_per_key(spark):
    df = local_table(
        spark,
        [("a", None), ("a", 2), ("a", 2), ("b", None), ("c", 1)],
        "k string, t int",
    )
    assert sorted_rows(latest_per_key(df, ["k"], ["t"])) == [
        ("a", 2),
        ("b", None),
        ("c", 1),
    ]
    assert column(top_k(df, [desc("k")], 2), "k") == ["c", "b"]
