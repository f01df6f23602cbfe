"""Find connected components by exact Jaccard similarity, without materializing all pairs.

Identical sets are deduplicated first. Sets that share a probe (a blocking key) form a candidate
group, and links only occur within a group. Small groups are batched into shared tasks. In a large
group, the core sets near a common centre are all linked by the triangle inequality, so they are
never compared with each other; the remaining work is split into tiles. Each tile pair compares only
the sets that share a probe with the other tile. Tasks return a spanning forest and link counts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tieout.llm.contraction import contract_components, union_components
from tieout.llm.shared_keys import disable_broadcast, settle
from tieout.llm.signature_tree import Level, find_similar_pairs, token_bitmaps
from tieout.operators.layout import union_by_name
from tieout.operators.running import with_running_total
from tieout.operators.scaling import broadcast_if_small, join_on_hot_key

# A set's load is its token count plus a fixed overhead. The tile load bounds both the row count and
# the width of a task's bitmaps: the leaves of two tiles need at most 64 MB.
LOAD_PER_SET = 256
DEFAULT_TILE_LOAD = 2**19

MEMBER_COLUMNS = ["group", "node", "size", "copies", "tokens"]

# A task either self-joins its sets (WITHIN) or compares its LEFT sets with its RIGHT sets.
WITHIN, LEFT, RIGHT = range(3)


def set_key(item: Column, size: Column, tokens: Column) -> Column:
    """Return a 128-bit hash shared by identical sets. Sets with omitted tokens get unique keys."""
    hash_inputs = [sort_array(tokens), when(size > F.size(tokens), item)]
    return concat_ws(
        "-", *[F.hex(xxhash64(lit(seed), *hash_inputs)) for seed in range(2)]
    )


def link_similar_sets(
    sets: DataFrame, percent: int, tile_load: int = DEFAULT_TILE_LOAD
) -> DataFrame:
    """Return ``(set_key, component, n_links)`` for each distinct set.

    ``component`` is the smallest item in the connected component, and ``n_links`` is the number of
    items directly linked to each item with that key.

    Args:
        sets: One row per ``item``, with its ``set_key``, ``size``, distinct ``tokens`` and
            ``probes``. Tokens that are unique to one set may be omitted.
        percent: Minimum Jaccard similarity for a link. No link is missed between sets that share
            a probe.
        tile_load: Target load per tile.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"The similarity must be from 1 to 100 percent, not {percent}")
    distinct_sets = settle(
        sets.groupBy("set_key").agg(
            F.min("item").alias("node"),
            count("*").alias("copies"),
            first(F.size("tokens") + LOAD_PER_SET).alias("load"),
            first("probes").alias("probes"),
        )
    )
    # Tokens are the bulk of the data, so shuffle them only after the groups are assigned.
    payloads = sets.select(
        col("item").alias("node"), "set_key", "size", "tokens", "probes"
    )
    join_keys = ["node", "set_key"]
    members = payloads.join(
        disable_broadcast(_assign_candidate_groups(distinct_sets)), join_keys
    ).dropDuplicates(join_keys)
    links = settle(_find_verified_links(settle(members), percent, tile_load))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_other"))
    return (
        distinct_sets.join(contract_components(links, "node", "linked"), "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "set_key",
            coalesce("root", "node").alias("component"),
            (coalesce("n_other", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )


def _assign_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that share a probe with another set, each with its candidate ``group``."""
    probes = distinct_sets.select("node", explode("probes").alias("probe"))
    probe_stats = probes.groupBy("probe").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    collisions = join_on_hot_key(probes, probe_stats.filter("n > 1"), "probe")
    edges = settle(
        collisions.filter("node <> first").select("node", "first").distinct()
    )
    non_roots = contract_components(edges, "node", "first").withColumnRenamed(
        "root", "group"
    )
    roots = non_roots.select(col("group").alias("node"), "group").distinct()
    return distinct_sets.join(non_roots.unionByName(roots), "node").drop("probes")


def _find_verified_links(members: DataFrame, percent: int, tile_load: int) -> DataFrame:
    """Return spanning edges ``(node, linked, n_links)`` with partial counts to sum per node."""
    group_loads = members.groupBy("group").agg(F.sum("load").alias("group_load"))
    large_groups = broadcast_if_small(
        settle(group_loads.filter(col("group_load") > tile_load).select("group"))
    )
    small_group_sets = members.join(large_groups, "group", "left_anti").withColumn(
        "side", lit(WITHIN)
    )
    links = _compare(small_group_sets, _hash_batch_id(members, tile_load), percent)
    if large_groups.isEmpty():
        return links
    tiled = _assign_tiles(
        members.join(large_groups, "group", "left_semi"), percent, tile_load
    )
    return union_by_name(
        [links, _compare_tile_pairs(tiled, percent, tile_load), _link_core_sets(tiled)]
    )


def _assign_tiles(members: DataFrame, percent: int, tile_load: int) -> DataFrame:
    """Add a ``tile`` column, which is negative for core sets.

    Core sets are within half the Jaccard distance threshold of their group's centre.
    """
    n_omitted = col("size") - F.size("tokens")
    centre_tokens = min_by("tokens", struct(n_omitted, -col("copies"), "node"))
    centres = members.groupBy("group").agg(centre_tokens.alias("centre"))
    overlap = F.size(array_intersect("tokens", "centre")).cast("long")
    in_core = (300 + percent) * overlap >= (100 + percent) * (
        col("size") + F.size("centre")
    )
    flagged = join_on_hot_key(members, centres, "group").withColumn("in_core", in_core)
    sort_keys = [array_min("probes"), "size", "node"]
    with_totals = with_running_total(
        flagged.drop("centre"), ["group", "in_core"], sort_keys, "load"
    )
    tile_index = floor(col("running_total") / tile_load)
    tile = when(col("in_core"), -1 - tile_index).otherwise(tile_index)
    return settle(
        with_totals.select(*MEMBER_COLUMNS, "load", "probes", tile.alias("tile"))
    )


def _link_core_sets(tiled: DataFrame) -> DataFrame:
    core = tiled.filter("tile < 0").select("group", "node", "copies")
    core_stats = core.groupBy("group").agg(
        F.min("node").alias("linked"), F.sum("copies").alias("n")
    )
    n_links = col("n") - col("copies")
    return join_on_hot_key(core, core_stats, "group").select(
        "node", "linked", n_links.alias("n_links")
    )


def _compare_tile_pairs(tiled: DataFrame, percent: int, tile_load: int) -> DataFrame:
    """Compare the sets in each tile pair. Large pairs get a task each; small pairs are batched."""
    assignments = settle(_assign_tile_pairs(tiled, percent))
    pair_loads = assignments.groupBy("meeting").agg(F.sum("load").alias("meeting_load"))
    pair_members = (
        assignments.join(disable_broadcast(pair_loads), "meeting")
        .join(
            disable_broadcast(tiled.select("node", "size", "copies", "tokens")), "node"
        )
        .withColumnRenamed("meeting", "group")
    )
    batch_id = _hash_batch_id(assignments, tile_load)
    task_id = when(col("meeting_load") > tile_load, xxhash64("group")).otherwise(
        batch_id
    )
    return _compare(pair_members, xxhash64(task_id, col("side") == WITHIN), percent)


def _assign_tile_pairs(tiled: DataFrame, percent: int) -> DataFrame:
    """Assign sets to tile pairs as ``(node, load, meeting, side)``; ``meeting`` is the pair's key.

    A set is paired with a tile only if the tile has one of its probes in a compatible size range.
    In a chain-shaped group, each set is thus replicated to a few neighbouring tiles instead of all.
    """
    probes = tiled.select("*", explode("probes").alias("probe"))
    size_ranges = probes.groupBy("probe", col("tile").alias("other_tile")).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        count("*").alias("n"),
    )
    non_core_matches = join_on_hot_key(probes.filter("tile >= 0"), size_ranges, "probe")
    core_matches = join_on_hot_key(
        probes.filter("tile < 0"), size_ranges.filter("other_tile >= 0"), "probe"
    )
    tile = col("tile")
    other_tile = col("other_tile")
    tile_pair = least(tile, other_tile).alias("left"), greatest(tile, other_tile).alias(
        "right"
    )
    side = (
        when(tile < other_tile, LEFT).when(tile > other_tile, RIGHT).otherwise(WITHIN)
    )
    return (
        non_core_matches.unionByName(core_matches)
        .filter((tile != other_tile) | (col("n") > 1))
        .filter(100 * col("size") >= percent * col("smallest"))
        .filter(100 * col("largest") >= percent * col("size"))
        .select(
            "node",
            "load",
            struct("group", *tile_pair).alias("meeting"),
            side.alias("side"),
        )
        .distinct()
    )


def _hash_batch_id(sets: DataFrame, tile_load: int) -> Column:
    """Hash-partition whole groups into batches that average a quarter of ``tile_load``."""
    total_load = sets.agg(F.sum("load")).first()[0]
    return pmod(xxhash64("group"), lit(math.ceil(4 * (total_load or 1) / tile_load)))


def _compare(members: DataFrame, task: Column, percent: int) -> DataFrame:
    def compare_sets(sets: pa.Table) -> pa.Table:
        return _find_spanning_links(sets, percent)

    node_type = members.schema["node"].dataType.simpleString()
    return (
        members.select(task.alias("task"), "side", *MEMBER_COLUMNS)
        .withColumn("group", xxhash64("group"))
        .groupBy("task")
        .applyInArrow(
            compare_sets, f"node {node_type}, linked {node_type}, n_links long"
        )
    )


def _find_spanning_links(sets: pa.Table, percent: int) -> pa.Table:
    """Return the local component root and link count of each set with a link in its group."""
    sets = sets.sort_by([(name, "ascending") for name in ("side", "group", "size")])
    groups, sizes, copies = (
        sets[name].to_numpy() for name in ("group", "size", "copies")
    )
    tokens = sets["tokens"].combine_chunks()
    parent_indices = pc.list_parent_indices(tokens).to_numpy()
    bitmaps = token_bitmaps(tokens.flatten().to_numpy(), parent_indices, len(sets))

    node_order = (
        pc.sort_indices(sets, [("node", "ascending")]).to_numpy().astype(np.int64)
    )
    ranks = np.argsort(node_order)
    roots = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    for a, b in _find_similar_rows(
        Level(bitmaps, sizes, sizes), sets["side"].to_numpy(), percent
    ):
        same_group = groups[a] == groups[b]
        a, b = a[same_group], b[same_group]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        roots = union_components(roots, ranks[a], ranks[b])
    root_nodes = sets["node"].take(node_order[roots[ranks]])
    links = pa.table({"node": sets["node"], "linked": root_nodes, "n_links": n_links})
    return links.filter(n_links > 0)


def _find_similar_rows(
    leaves: Level, sides: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar pairs from leaves sorted by side. All-LEFT or all-RIGHT input yields none."""
    n_left = np.count_nonzero(sides == LEFT)
    if sides[0] == WITHIN:
        yield from find_similar_pairs(leaves, None, percent)
    elif 0 < n_left < len(sides):
        left = Level(*(values[:n_left] for values in leaves))
        right = Level(*(values[n_left:] for values in leaves))
        yield from (
            (a, b + n_left) for a, b in find_similar_pairs(left, right, percent)
        )
