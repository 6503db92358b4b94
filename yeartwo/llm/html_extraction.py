"""Main-text extraction by consensus among the pages of a host.

Per-page heuristics are unreliable: a comment section may be longer than the article. Pages on the same site
share a template, so each page votes for the generalised path of its best container. Spark aggregates the votes
per host, and a second pass extracts each page's text using its host's consensus paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from yeartwo.llm.batches import iter_texts
from yeartwo.llm.expressions import extract_host, null_to_empty
from yeartwo.llm.frames import skew_join_groups, unique_column_name, with_struct_fields
from yeartwo.llm.page_layout import Page
from yeartwo.session import checkpoint

MIN_SHARE = 0.1
MIN_VOTES = 2


def find_consensus_paths(
    pages: DataFrame,
    min_share: float = MIN_SHARE,
    min_votes: int = MIN_VOTES,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return one row per ``host`` with its page count (``host_pages``) and consensus path hashes (``paths``).

    Paths are ordered by descending vote count, then by hash. A path needs at least ``min_votes`` votes and
    ``min_share`` of the host's pages. This allows several templates per site, up to 1 / ``min_share``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("The share must lie above 0 and at most at 1.")

    @arrow_udf("long")
    def best_path(html_batch: pa.Array) -> pa.Array:
        containers = (
            Page(source).best_container() for source in iter_texts(html_batch)
        )
        return pa.array(
            [container and container.path for container in containers], pa.int64()
        )

    pages_with_host = pages.select(
        extract_host(url).alias("host"), null_to_empty(html).alias("html")
    ).filter(col("host").isNotNull())
    vote_counts = checkpoint(
        pages_with_host.select("host", best_path("html").alias("path"))
        .groupBy("host", "path")
        .count()
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("count").alias("host_pages"))
    votes = col("count")
    is_consensus = (
        col("path").isNotNull()
        & (votes >= min_votes)
        & (votes / col("host_pages") >= min_share)
    )
    return (
        skew_join_groups(
            vote_counts,
            host_totals,
            "host",
            "host_pages",
            spread_by="path",
            payload_bytes=octet_length("host"),
        )
        .groupBy("host", "host_pages")
        .agg(
            sort_array(collect_list(when(is_consensus, struct(-votes, "path"))))[
                "path"
            ].alias("paths")
        )
    )


def extract_main_text(
    pages: DataFrame,
    min_share: float = MIN_SHARE,
    min_votes: int = MIN_VOTES,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add the main ``text``, its ``content_path``, and a ``by_consensus`` flag for how the path was selected.

    The text is the article without menus, page headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments. Text blocks are decoded, whitespace-normalised and joined by blank lines.

    A page with no host, or with none of its host's consensus paths, falls back to its own best container. A page
    that is null, empty or has no article yields empty text and a null path. Long or malformed pages are parsed in
    full. Every row gets a vote, including duplicates, and ties are broken by the lower path hash. Existing columns
    with the same names are overwritten. Empty input produces an empty DataFrame.
    """
    result_type = pa.struct(
        {"text": pa.string(), "content_path": pa.string(), "by_consensus": pa.bool_()}
    )

    @arrow_udf("text string, content_path string, by_consensus boolean")
    def main_text(html_batch: pa.Array, consensus_paths: pa.Array) -> pa.Array:
        rows = zip(iter_texts(html_batch), consensus_paths.to_pylist(), strict=True)
        return pa.array(
            [Page(source).main_text(paths or []) for source, paths in rows], result_type
        )

    host_col, page_count_col, paths_col = (
        unique_column_name(pages, name) for name in ("_host", "_host_pages", "_paths")
    )
    paths_by_host = find_consensus_paths(pages, min_share, min_votes, url, html).toDF(
        host_col, page_count_col, paths_col
    )
    payload_bytes = octet_length(host_col) + 8 * size(paths_col)
    salt_key = struct(url, spark_partition_id())
    joined_df = skew_join_groups(
        pages.withColumn(host_col, extract_host(url)),
        paths_by_host,
        host_col,
        page_count_col,
        salt_key,
        "left",
        payload_bytes,
    )
    return with_struct_fields(
        joined_df, main_text(null_to_empty(html), paths_col)
    ).drop(host_col, page_count_col, paths_col)
