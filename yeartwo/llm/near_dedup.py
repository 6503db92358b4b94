"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each text without a shuffle, then deduplicate texts with identical shingle sets.
2. Build an inverted index of the sketch values. Near duplicates share many values, so each document can skip
   its longest posting lists (prefix filtering), and boilerplate alone does not produce candidates.
3. Posting lists with the same head document form a candidate group. Each task compares the sketches in one tile
   of a group. Texts are fetched only for documents that still have a candidate match, which is then verified on
   the full shingle sets. Tasks emit only the edges that merge components, never all pairs.
4. A group too large for one tile is hash-partitioned into blocks twice, which connects a large cluster of near
   duplicates in linear work. Documents that remain disconnected, and are not pruned by an exact bound, have
   their sketches compared across block pairs. Candidates are never capped.

Null texts, texts without words and rows with a null id never match. Rows that share an id are treated as one
document with the edges of all its texts. The similarity threshold is inclusive. Texts are never truncated.
Ids must be integers. Empty input produces an empty result.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from yeartwo.llm import bloom
from yeartwo.llm.components import find_connected_components
from yeartwo.llm.expressions import null_to_empty
from yeartwo.llm.frames import skew_join_groups
from yeartwo.llm.sketches import (
    SimilarityConfig,
    parity_bitmap,
    find_candidate_groups,
    shingle_sets,
    find_spanning_edges,
)
from yeartwo.session import checkpoint, get_shuffle_partitions

BLOCK_DOCS = 1024

# A document with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 512
# A sketch value is a hot key if it occurs in at least this many sampled documents. The sample targets the same
# number of documents per shuffle partition, and is capped to bound the broadcast size.
_HOT_KEY_MIN_DOCS = 4
_MAX_SAMPLE = 1 << 14


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component; the document with that id is kept.
    ``block_docs`` controls per-task memory use and does not affect the result. Other columns are ignored.
    """
    texts = docs.select(
        col(key).cast("long").alias("doc"), null_to_empty(text).alias("text")
    )
    sketched = checkpoint(
        texts.select("doc", _sketch_column(similarity).alias("set")).select(
            "doc", "set.*"
        )
    )
    eligible = sketched.filter(col("doc").isNotNull() & (col("n_shingles") > 0))
    n_rows = eligible.count()
    distinct_sketches, duplicate_edges = _deduplicate_shingle_sets(eligible, n_rows)

    members = checkpoint(
        _with_block_counts(
            _assign_candidate_groups(
                _build_postings(distinct_sketches, n_rows), similarity
            ),
            block_docs,
        )
    )
    edges = _confirm(
        _sift(_assign_initial_tiles(members), eligible, similarity), texts, similarity
    )
    roots = find_connected_components(duplicate_edges.union(edges))
    multi_block_members = members.filter(col("n_blocks") > 1).drop("n_blocks")
    if (
        multi_block_members.count()
        and (
            unresolved := checkpoint(_unresolved_members(multi_block_members, roots))
        ).count()
    ):
        tiles = checkpoint(
            _build_block_pair_tiles(
                _with_max_partner_size(unresolved, texts, similarity), block_docs
            )
        )
        if tiles.count():
            roots = find_connected_components(
                roots.union(
                    _confirm(_sift(tiles, eligible, similarity), texts, similarity)
                )
            )

    return _with_component(sketched, roots).select(
        col("doc").alias(key),
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicates``, preserving all columns regardless of name.

    All rows with a null id are kept. Only texts whose id may be dropped or duplicated are shuffled.
    """
    keep_flags = checkpoint(
        find_near_duplicates(docs, similarity, key, text, block_docs).select(
            key, "kept"
        )
    )
    dropped_ids = keep_flags.filter(~col("kept")).select(key)
    id_hashes = keep_flags.select(key).union(dropped_ids).select(xxhash64(key))
    is_candidate = bloom.build_duplicate_filter(id_hashes, id_hashes.count())(
        xxhash64(col(key).cast("long"))
    )
    is_candidate &= col(key).isNotNull()
    retained = (
        docs.filter(is_candidate)
        .select(key, struct("*").alias(f"{key}_row"))
        .join(dropped_ids, key, "left_anti")
    )
    return docs.filter(~is_candidate).union(
        retained.dropDuplicates([key]).select(f"{key}_row.*")
    )


def _sketch_column(similarity: SimilarityConfig) -> Column:
    fields = {
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "sketch": pa.list_(pa.int64()),
        "bitmap": pa.binary(),
    }

    def build_sketch_row(shingles: np.ndarray) -> tuple:
        sketch = shingles[: similarity.sketch_size].copy()
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            sketch,
            parity_bitmap(shingles),
        )

    @arrow_udf("n_shingles long, set_key binary, sketch array<long>, bitmap binary")
    def bottom_k_sketch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(build_sketch_row, shingle_sets(texts, similarity.shingle_words))),
            pa.struct(fields),
        )

    return bottom_k_sketch("text")


def _deduplicate_shingle_sets(
    sketched: DataFrame, n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, keyed by its smallest id, and edges from its duplicates to that id.

    Only likely duplicates are shuffled.
    """
    set_hash = xxhash64("set_key")
    is_candidate = bloom.build_duplicate_filter(sketched.select(set_hash), n_rows)(
        set_hash
    )
    candidates = sketched.filter(is_candidate)
    columns = ["doc", "n_shingles", "sketch"]
    groups = checkpoint(
        candidates.groupBy("set_key", "n_shingles").agg(
            F.min("doc").alias("doc"),
            count("*").alias("n_copies"),
            first("sketch").alias("sketch"),
        )
    )
    roots = groups.select("set_key", "n_copies", col("doc").alias("root"))
    edges = skew_join_groups(
        candidates.select("set_key", "doc").distinct(),
        roots,
        "set_key",
        "n_copies",
        "doc",
    )
    return sketched.filter(~is_candidate).select(columns).union(
        groups.select(columns)
    ), edges.select("doc", "root")


def _build_postings(sketches: DataFrame, n_rows: int) -> DataFrame:
    """Return one row per document and shared posting list, with the list's ``length`` and ``head`` document.

    The postings are shuffled once. Lists too long for one task are detected up front from a sample, which supplies
    their head and estimated length. These only need to be consistent, so sampling affects cost but not the result.
    """
    sample_size = min(
        _HOT_KEY_MIN_DOCS * get_shuffle_partitions(sketches.sparkSession), _MAX_SAMPLE
    )
    stride = max(n_rows // sample_size, 1)
    sketch_value = explode("sketch").alias("value")
    hot_keys = (
        sketches.filter(xxhash64("doc") % stride == 0)
        .limit(2 * _MAX_SAMPLE)
        .select("doc", sketch_value)
        .groupBy("value")
        .agg((count("*") * stride).alias("length"), F.min("doc").alias("head"))
        .filter(col("length") >= _HOT_KEY_MIN_DOCS * stride)
    )
    list_window = Window.partitionBy("list")
    return (
        sketches.select("doc", "n_shingles", sketch_value)
        .join(broadcast(checkpoint(hot_keys)), "value", "left")
        .withColumn(
            "list",
            when(col("head").isNull(), col("value")).otherwise(
                xxhash64("value", "doc")
            ),
        )
        .select(
            "doc",
            "n_shingles",
            coalesce("length", count("*").over(list_window)).alias("length"),
            coalesce("head", F.min("doc").over(list_window)).alias("head"),
        )
        .filter(col("length") > 1)
    )


def _assign_candidate_groups(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each document to the ``head`` of each of its shortest posting lists. ``home`` is its most frequent head.

    This is prefix filtering: if two sketches share n values, the rarest of them is not among the n - 1 most
    frequent values of either sketch.
    """
    numerator, denominator = similarity.ratio
    min_overlap = least(
        ceil(col("n_shingles") * numerator / denominator), lit(similarity.least_shared)
    )
    prefix_length = greatest(count("*") - min_overlap + 1, lit(0)).cast("int")
    prefix_heads = F.slice(
        sort_array(collect_list(struct("length", "head")))["head"], 1, prefix_length
    )
    # A partition rarely holds two postings of the same document, so map-side aggregation would only add overhead.
    per_doc = (
        postings.repartition("doc")
        .groupBy("doc", "n_shingles")
        .agg(prefix_heads.alias("heads"))
    )

    def frequency_sort_key(head: Column) -> Column:
        return struct(
            -size(F.filter("heads", lambda other: other == head)), head.alias("head")
        )

    with_home = per_doc.withColumn(
        "home",
        array_min(transform(array_distinct("heads"), frequency_sort_key))["head"],
    )
    return with_home.select(
        explode(array_distinct("heads")).alias("head"), "doc", "n_shingles", "home"
    )


def _with_block_counts(members: DataFrame, block_docs: int) -> DataFrame:
    """Add each candidate group's block count to its members.

    Drops singleton groups and redundant ones, whose members all share another ``home`` group and are compared there.
    """
    members = checkpoint(members)
    is_redundant = (F.min("home") == F.max("home")) & (F.min("home") != col("head"))
    group_sizes = members.groupBy("head").agg(
        count("*").alias("n_members"),
        _block_count(block_docs),
        is_redundant.alias("meet_elsewhere"),
    )
    required_groups = group_sizes.filter(
        (col("n_members") > 1) & ~col("meet_elsewhere")
    ).drop("meet_elsewhere")
    return skew_join_groups(members, required_groups, "head", "n_members", "doc").drop(
        "n_members"
    )


def _block_count(block_docs: int) -> Column:
    slots = greatest(col("n_shingles") / _SHINGLES_PER_SLOT, lit(1))
    return ceil(F.sum(slots) / block_docs).alias("n_blocks")


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign single-block groups to one tile, and partition larger groups into blocks with two independent hashes."""
    blocks = [
        pmod(xxhash64("doc", lit(salt)), "n_blocks") * 2 + salt for salt in range(2)
    ]
    tiles = when(col("n_blocks") > 1, array(*blocks)).otherwise(array(blocks[0]))
    return members.select(
        "head",
        explode(tiles).alias("tile"),
        "doc",
        col("doc").alias("component"),
        "home",
    )


def _bloom_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``doc``, pruning ``right`` with a Bloom filter before the shuffle and deduplicating it afterwards."""
    might_contain = bloom.build_membership_filter(
        left.select(xxhash64("doc")), left.count()
    )
    pruned = right.filter(might_contain(xxhash64("doc"))).repartition("doc").distinct()
    # Force a sort-merge join: Spark underestimates string and array sizes and would otherwise broadcast this side.
    return left.join(pruned.hint("merge"), "doc")


def _sift(
    tiles: DataFrame, sketched: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare sketches within each tile and return each ``group`` of possible matches, deduplicated across tiles."""

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc"].to_numpy()
        group_ids = np.zeros(len(tile), np.uint64)
        for rows in find_candidate_groups(tile, similarity):
            group_ids[rows] = (
                xxhash.xxh3_64_intdigest(np.sort(doc_ids[rows]).tobytes()) | 1
            )
        return (
            tile.select(["doc", "component"])
            .append_column("group", [group_ids.view(np.int64)])
            .filter(group_ids > 0)
        )

    sketches = sketched.select("doc", "n_shingles", "sketch", "bitmap")
    tile_sketches = _bloom_join(tiles, sketches).withColumn(
        "away", col("home") != col("head")
    )
    candidates = tile_sketches.groupBy("head", "tile").applyInArrow(
        find_tile_candidates, "doc long, component long, group long"
    )
    return checkpoint(candidates.distinct())


def _confirm(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each group on its full shingle sets and return the edges between components.

    Texts are shuffled instead of shingle sets because they are smaller.
    """

    def find_group_edges(group: pa.Table) -> pa.Table:
        sets = list(shingle_sets(group["text"], similarity.shingle_words))
        edges = find_spanning_edges(group["component"].to_numpy(), sets, similarity)
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
        )

    return (
        _bloom_join(groups, texts)
        .groupBy("group")
        .applyInArrow(find_group_edges, "node long, root long")
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
    return joined.withColumn("component", coalesce("root", "doc")).drop("root")


def _unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-block groups that still span multiple components.

    ``in_largest`` flags the members of each group's largest component.
    """
    members = checkpoint(_with_component(members, roots))
    unresolved_groups = (
        members.groupBy("head", "component")
        .count()
        .groupBy("head")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("n_members"),
        )
        .filter(col("largest.count") < col("n_members"))
    )
    unresolved = skew_join_groups(
        members, unresolved_groups, "head", "n_members", spread_by="doc"
    )
    return unresolved.select(
        *members.columns,
        (col("component") == col("largest.component")).alias("in_largest"),
    )


def _with_max_partner_size(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could match another component, and add ``reach``, the largest set size they could match.

    A document's overlap with any one match is bounded by its overlap with all other components combined. The
    cross-component shingles are stored in a Bloom filter, whose false positives can only loosen that bound.
    """

    @arrow_udf("array<long>")
    def shingle_set(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(shingle_sets(batch, similarity.shingle_words)), pa.list_(pa.int64())
        )

    member_texts = checkpoint(
        _bloom_join(unresolved.select("doc", "component").distinct(), texts)
    )
    shared_shingles = checkpoint(
        member_texts.select(
            "component",
            explode(shingle_set.asNondeterministic()("text")).alias("shingle"),
        )
        .groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("crosses"))
        .filter("crosses")
        .select("shingle")
    )
    shared_filter = bloom.build_membership_filter(
        shared_shingles, shared_shingles.count()
    )

    @arrow_udf("long")
    def count_shared_shingles(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, similarity.shingle_words)
        return pa.array(
            [shared_filter.holds(shingles).sum() for shingles in sets], pa.int64()
        )

    overlap_bounds = member_texts.groupBy("doc").agg(
        F.max(count_shared_shingles("text")).alias("count")
    )
    numerator, denominator = similarity.ratio
    return (
        unresolved.join(overlap_bounds, "doc")
        .filter(col("count") * denominator >= col("n_shingles") * numerator)
        .withColumn(
            "reach",
            floor(col("count") * (denominator + numerator) / numerator)
            - col("n_shingles"),
        )
    )


def _build_block_pair_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Build two-block tiles that cover every pair of members that could still match.

    In such a pair, at least one member is outside the largest component, and the smaller set's ``reach`` is at least
    its own size. Those two flags form the blocking key, ``kind``, and combinations that cannot match are skipped.
    """
    flags = [col("in_largest"), (col("reach") >= col("n_shingles")).alias("reaches_up")]
    members = checkpoint(members.withColumn("kind", struct(*flags)))
    size_aggs = [
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("reach"),
        count("*").alias("n_members"),
    ]
    kind_stats = (
        members.groupBy("head", "kind")
        .agg(_block_count(block_docs), *size_aggs)
        .groupBy("head")
        .agg(
            collect_list(struct("kind", "n_blocks", "smallest", "reach")).alias(
                "kinds"
            ),
            F.sum("n_members").alias("n_members"),
        )
    )
    n_blocks = F.filter("kinds", lambda entry: entry["kind"] == col("kind"))[0][
        "n_blocks"
    ]
    member_block = struct("kind", pmod(xxhash64("doc"), n_blocks).alias("block"))
    return (
        skew_join_groups(
            members, kind_stats, "head", "n_members", spread_by="doc", payload_bytes=256
        )
        .withColumn("other", explode("kinds"))
        .filter(~(col("kind.in_largest") & col("other.kind.in_largest")))
        .filter(col("kind.reaches_up") | col("other.kind.reaches_up"))
        .filter(
            (col("reach") >= col("other.smallest"))
            & (col("other.reach") >= col("n_shingles"))
        )
        .withColumn("block", explode(sequence(lit(0), col("other.n_blocks") - 1)))
        .withColumn(
            "tile",
            sort_array(array(member_block, struct("other.kind", "block"))).cast(
                "string"
            ),
        )
        .select("head", "tile", "doc", "component", "home")
    )
