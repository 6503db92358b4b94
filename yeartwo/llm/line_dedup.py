"""Per-host boilerplate line removal using only built-in Spark functions.

Line frequencies are computed per host, so a phrase that is common across the web is kept while a small site's
footer is removed. Only line hashes are aggregated. Each host's boilerplate hashes are stored in one array whose
size is bounded by the host's mean lines per page divided by ``max_ratio``, regardless of its page count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from yeartwo.llm.expressions import extract_host, let, null_to_empty
from yeartwo.llm.frames import skew_join_groups, unique_column_name, with_struct_fields
from yeartwo.session import checkpoint

# For hosts with 60 or more pages the ratio is the stricter threshold, so an article served at three URLs is kept.
MAX_RATIO = 0.05
MIN_PAGES = 3

_WHITE_SPACE = " \t\r\v\f"


def find_boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    url: str = "url",
    text: str = "text",
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``n_pages``, ``host_pages`` and ``ratio`` for each host and boilerplate line.

    A line is boilerplate if it appears on more than ``max_ratio`` of the host's pages. It must also appear on at
    least ``min_pages`` pages; otherwise every line of a small site would be removed.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The ratio must lie above 0 and at most at 1.")
    pages_with_host = pages.select(
        extract_host(url).alias("host"), null_to_empty(text).alias("text")
    ).filter(col("host").isNotNull())
    host_totals = pages_with_host.groupBy("host").agg(count("*").alias("host_pages"))
    line_hashes = array_distinct(
        array_compact(transform(split("text", "\n"), _line_hash))
    )
    repeated_lines = checkpoint(
        pages_with_host.select("host", explode(line_hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    line_counts = skew_join_groups(
        repeated_lines,
        host_totals,
        "host",
        "host_pages",
        "line_hash",
        payload_bytes=octet_length("host"),
    )
    return line_counts.withColumn("ratio", col("n_pages") / col("host_pages")).filter(
        col("ratio") > max_ratio
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    url: str = "url",
    text: str = "text",
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped_lines``.

    See ``find_boilerplate_lines`` for the criteria. Lines are split on line feeds, trimmed for comparison and
    counted once per page. Blank lines and lines exactly at ``max_ratio`` are kept, and line order is preserved.
    Null text becomes an empty string with zero lines. Pages whose URL is null or has no host keep all their lines.
    Duplicate rows count as separate pages. Existing columns with the same names are overwritten. Empty input
    produces an empty DataFrame.
    """
    host_col, page_count_col, boilerplate_col = (
        unique_column_name(pages, name)
        for name in ("_host", "_host_pages", "_boilerplate")
    )
    boilerplate_by_host = (
        find_boilerplate_lines(pages, max_ratio, min_pages, url, text)
        .groupBy(col("host").alias(host_col), col("host_pages").alias(page_count_col))
        .agg(sort_array(collect_list("line_hash")).alias(boilerplate_col))
    )
    payload_bytes = octet_length(host_col) + 8 * size(boilerplate_col)
    salt_key = struct(url, spark_partition_id())
    joined_df = skew_join_groups(
        pages.withColumn(host_col, extract_host(url)),
        boilerplate_by_host,
        host_col,
        page_count_col,
        salt_key,
        "left",
        payload_bytes,
    )

    def remove_boilerplate(lines: Column) -> Column:
        filtered_lines = F.filter(
            lines,
            lambda line: ~let(
                _line_hash(line),
                lambda line_hash: _sorted_array_contains(
                    line_hash, col(boilerplate_col)
                ),
            ),
        )
        n_lines = when(lines == array(lit("")), 0).otherwise(size(lines))
        return let(
            filtered_lines,
            lambda content_lines: struct(
                array_join(content_lines, "\n").alias(text),
                n_lines.cast("long").alias("n_lines"),
                (size(lines) - size(content_lines))
                .cast("long")
                .alias("n_dropped_lines"),
            ),
        )

    return with_struct_fields(
        joined_df, let(split(null_to_empty(text), "\n"), remove_boilerplate)
    ).drop(host_col, page_count_col, boilerplate_col)


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    return let(
        btrim(line, lit(_WHITE_SPACE)),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, so a page of n lines costs O(n log n) even if all of them are boilerplate."""
    exponents = sequence(
        floor(log2(greatest(size(sorted_array), lit(1)))).cast("int"), lit(0)
    )

    def advance_index(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    return coalesce(
        get(sorted_array, aggregate(exponents, lit(0), advance_index)) == value,
        lit(False),
    )
