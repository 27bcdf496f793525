"""Exact Jaccard self-join on word shingles, using the size-aware algorithm (Deng, Tao and Li, 2018).

With shingles sorted by ascending frequency, two similar sets share two shingles in their *prefixes*
(Wang, Li and Feng, 2012), so boilerplate rarely produces candidates. Candidates are generated in two ways:

- Small sets enumerate the two-shingle subsets of their prefixes and join to other small sets on those
  subsets. This produces a quadratic number of index entries, but the posting lists are short even for
  common shingles, unless they always co-occur.
- Large sets scan the posting list of each prefix shingle and count the matches per set. The cost is
  the total length of those lists.

The size boundary between small and large sets is chosen to minimise the estimated total cost.
Candidates that pass the positional and bitmap filters are verified against their full sets.

A large cluster of near-duplicates would still generate all of its pairs. When computing connected
components, the members of each posting list are therefore first compared with a single *pivot*. After that,
only sets in different components need comparing, and long posting lists are split into tiles for the join.
"""

import logging
import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from dealvault.llm.runtime import to_id_column, store
from dealvault.llm.shingles import (
    BITMAP_WORDS,
    SimilaritySettings,
    summarise_shingle_sets,
    find_candidate_sets,
)
from dealvault.operators.columns import with_columns_no_pushdown
from dealvault.operators.components import connected_components
from dealvault.operators.joins import MaterializedLookup, lookup, semi_join, anti_join
from dealvault.session import materialize

log = logging.getLogger(__name__)

SUBSET_SIZE = 2
# Approximate cost of shuffling and joining one index entry, relative to scanning one.
ENTRY_COST = 100
# Costs are tracked per set size up to this limit; larger sets always scan posting lists.
MAX_BOUNDARY = 4096
TILE_MEMBERS = 256
BITMAP_COLUMNS = [f"bits_{word}" for word in range(BITMAP_WORDS)]


def similar_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    boundary: int | None = None,
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns doc_id, n_shingles and component_id (the smallest doc_id in the component) for each input row.

    ``boundary`` overrides the minimum size of a large set and does not affect the result. Text that is
    null or has no words matches nothing. Rows with the same id are treated as one document with the
    matches of all their texts. Rows with a null id match nothing and have no component.
    Extra columns are ignored, and empty input produces empty output.
    """
    summaries = summarise_shingle_sets(docs, similarity)
    sets = find_candidate_sets(docs, summaries, similarity)
    postings = _build_inverted_index(sets, similarity, boundary)
    pivot_edges = _verified(
        _find_pivot_candidates(postings, similarity), sets, similarity
    )
    groups = MaterializedLookup(
        connected_components(pivot_edges.select("a", "b")).toDF("set_id", "group")
    )
    cross_group_edges = _verified(
        _find_remaining_candidates(_with_groups(postings, groups), similarity),
        sets,
        similarity,
    )
    duplicate_edges = summaries.filter("doc_id != copy_of").select("doc_id", "copy_of")
    components = connected_components(
        pivot_edges.union(cross_group_edges)
        .select("doc_a", "doc_b")
        .union(duplicate_edges)
    )
    min_doc_ids = MaterializedLookup(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    doc_components = MaterializedLookup(
        min_doc_ids.add_to(components, ["component"]).selectExpr(
            "node AS doc_id", "least"
        )
    )
    return doc_components.add_to(summaries, ["doc_id"]).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(least, doc_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (doc_a, doc_b, jaccard) and the duplicate mapping (doc_id, copy_of).

    Documents with identical sets are represented by their smallest id. Unlike ``similar_groups``,
    this has to enumerate every pair in a cluster of near-duplicates, since the pairs are the output.
    """
    summaries = summarise_shingle_sets(docs, similarity)
    sets = find_candidate_sets(docs, summaries, similarity)
    ungrouped_postings = _build_inverted_index(sets, similarity, boundary).selectExpr(
        "*", "set_id AS group", "pivot.set_id AS pivot_group"
    )
    pairs = _verified(
        _find_remaining_candidates(ungrouped_postings, similarity), sets, similarity
    )
    pairs = pairs.selectExpr(
        "least(doc_a, doc_b) AS doc_a", "greatest(doc_a, doc_b) AS doc_b", "jaccard"
    )
    return (
        pairs.filter("jaccard < 1").distinct(),
        summaries.select("doc_id", "copy_of").dropna(),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate each ``similar_groups`` cluster, keeping the row with the smallest id unchanged.

    Ties are broken by keeping the greatest text. Rows with a null id are always kept.
    """
    groups = (
        similar_groups(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicate_ids = materialize(groups.filter("doc_id != component_id OR count > 1"))
    rows = docs.select(to_id_column(), struct("*").alias("row"))
    tied_rows = semi_join(
        rows, duplicate_ids.filter("doc_id = component_id").select("doc_id")
    )
    deduplicated = tied_rows.groupBy("doc_id").agg(
        max_by("row", struct("row.text")).alias("row")
    )
    return (
        anti_join(rows, duplicate_ids.select("doc_id"))
        .union(deduplicated)
        .select("row.*")
    )


def choose_size_boundary(prefixes: DataFrame, similarity: SimilaritySettings) -> int:
    """Return the small/large size boundary that minimises the estimated cost of subsets, index entries and scans."""
    prefix_length = F.size("prefix").cast("double")
    stats_by_size = prefixes.groupBy(least("size", lit(MAX_BOUNDARY))).agg(
        F.sum(prefix_length * (prefix_length - 1) / 2),
        F.sum(prefix_length),
        F.sum("met_by_subsets"),
        F.sum("met_by_shingles"),
    )
    sizes, subset_counts, entry_counts, subset_scan_costs, shingle_scan_costs = (
        np.array(stats_by_size.collect(), float).reshape(-1, 5).T
    )

    def estimate_cost(boundary: int) -> float:
        is_large = sizes >= boundary
        is_indexed = 100 * sizes >= similarity.percent * boundary
        scan_cost = (
            subset_scan_costs[~is_large].sum() + shingle_scan_costs[is_large].sum()
        )
        return (
            ENTRY_COST
            * (subset_counts[~is_large].sum() + entry_counts[is_indexed].sum())
            + scan_cost
        )

    boundary = min(range(1, MAX_BOUNDARY + 1), key=estimate_cost)
    log.info("sets of %d shingles or more scan inverted lists", boundary)
    return boundary


def compute_prefixes(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each set's ``shared`` shingle count, ``prefix`` and estimated candidate count for both strategies.

    The prefix holds the rarest shared shingles. Shingles unique to a set sort first and cannot match another
    set, so they shorten its prefix. The probability that two shingles have the same minimum set_id approximates
    the overlap of their posting lists, which is used to estimate the posting list lengths of the subsets.
    """
    set_shingles = sets.select("set_id", explode("shingles").alias("shingle"))
    shingle_stats = set_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("first")
    )
    sorted_shingles = lookup(
        set_shingles, shingle_stats.filter("holders > 1"), ["shingle"], "inner"
    ).groupBy("set_id")
    sorted_shingles = sorted_shingles.agg(
        sort_array(collect_list(struct("holders", "shingle", "first"))).alias(
            "by_rarity"
        )
    )
    shared_count = F.size("by_rarity").cast("bigint")
    overlap_slack = shared_count - similarity.least_overlap(col("size"))
    prefix = F.slice("by_rarity", lit(1), (overlap_slack + SUBSET_SIZE).cast("int"))
    pair_frequencies = zip_with(
        prefix,
        F.slice(prefix, 2, F.size(prefix)),
        lambda a, b: when(a.first == b.first, a.holders).otherwise(1),
    )
    return (
        sorted_shingles.join(sets.select("set_id", "size", "bitmap"), "set_id")
        .filter(overlap_slack >= 0)
        .select(
            "set_id",
            "size",
            "bitmap",
            shared_count.alias("shared"),
            prefix["shingle"].alias("prefix"),
            aggregate(prefix["holders"], lit(0.0), operator.add).alias(
                "met_by_shingles"
            ),
            (
                aggregate(pair_frequencies, lit(0.0), operator.add) * F.size(prefix) / 2
            ).alias("met_by_subsets"),
        )
    )


def _build_inverted_index(
    sets: DataFrame, similarity: SimilaritySettings, boundary: int | None
) -> DataFrame:
    """Return the entries of all posting lists with at least two ``members``, each with its list's ``pivot``.

    ``list`` is the index key: a shingle or a subset hash. ``probes`` marks entries that search the list for
    matches. ``reach`` is an upper bound on a pair's overlap, provided this list is one of the first two they share.
    ``strong`` means that bound is enough to match a set of equal size, which must hold for the smaller set of any pair.
    """
    prefixes = materialize(compute_prefixes(sets, similarity))
    boundary = boundary or choose_size_boundary(prefixes, similarity)
    size = col("size")
    # Subsets would miss sets small enough to match on a single shingle, so treat those as large.
    max_single_overlap_size = 100 // similarity.percent
    is_large = (size >= boundary) | (size <= max_single_overlap_size)
    can_match_large = (100 * size >= similarity.percent * boundary) | (
        similarity.percent * size <= 100 * max_single_overlap_size
    )
    common_columns = [
        "set_id",
        "size",
        *(col("bitmap")[word].alias(name) for word, name in enumerate(BITMAP_COLUMNS)),
    ]
    prefix_shingles = prefixes.select(
        "*", posexplode("prefix").alias("position", "shingle")
    )
    shingle_postings = prefix_shingles.filter(can_match_large).select(
        *common_columns,
        col("shingle").alias("list"),
        lit(1).alias("evidence"),
        is_large.alias("probes"),
        expr("shared - greatest(position - 1, 0) AS reach"),
    )
    subset_postings = (
        prefix_shingles.filter(~is_large)
        .withColumn("earlier", expr("explode(slice(prefix, 1, position))"))
        .select(
            *common_columns,
            xxhash64("earlier", "shingle").alias("list"),
            lit(SUBSET_SIZE).alias("evidence"),
            lit(True).alias("probes"),
            expr("shared - position + 1 AS reach"),
        )
    )
    postings = shingle_postings.union(subset_postings).withColumn(
        "strong", similarity.suffices(col("reach"), size, size)
    )
    # Use the most representative set as the pivot: the one with the smallest fraction of shingles before this key.
    pivot = min_by(
        struct("set_id", "size", "reach", *BITMAP_COLUMNS),
        struct(size / col("reach"), "set_id"),
    )
    list_stats = postings.groupBy("list").agg(
        count("*").alias("members"),
        count_if("strong").alias("strong_members"),
        pivot.alias("pivot"),
    )
    return store(
        lookup(
            postings,
            list_stats.filter("members > 1 AND strong_members > 0"),
            ["list"],
            "inner",
        )
    )


def _find_pivot_candidates(
    postings: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    candidates = postings.alias("member").filter(
        _is_candidate_pair("member", "pivot", similarity)
    )
    return (
        candidates.filter("set_id != pivot.set_id")
        .selectExpr("set_id AS a", "pivot.set_id AS b")
        .distinct()
    )


def _with_groups(postings: DataFrame, groups: MaterializedLookup) -> DataFrame:
    """Add the current component of each entry's set (``group``) and of its pivot (``pivot_group``)."""
    with_group = groups.add_to(postings, ["set_id"]).withColumn(
        "group", coalesce("group", "set_id")
    )
    with_pivot_group = groups.add_to(
        with_group.selectExpr("struct(*) AS entry", "pivot.set_id"), ["set_id"]
    )
    return with_pivot_group.selectExpr(
        "entry.*", "coalesce(group, set_id) AS pivot_group"
    )


def _find_remaining_candidates(
    postings: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find pairs of sets in different groups that share a subset or co-occur in two shingle posting lists.

    At least one set in each pair is outside the pivot's group, so only those entries scan their list.
    ``strong`` entries scan the whole list; the others scan only the ``strong`` entries of the pivot's group.
    """
    postings = postings.withColumn("outside", col("group") != col("pivot_group")).drop(
        "pivot"
    )
    num_tiles = ceil(expr("if(whole, members, strong_members)") / TILE_MEMBERS)
    index_side = postings.selectExpr(
        "*",
        "explode(if(strong AND NOT outside, array(true, false), array(true))) AS whole",
    )
    index_side = index_side.withColumn("tile", pmod(xxhash64("set_id"), num_tiles))
    scan_side = postings.filter("outside").selectExpr("*", "strong AS whole")
    scan_side = scan_side.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    is_symmetric_duplicate = expr("y.outside AND y.strong AND y.set_id < x.set_id")
    matches = (
        scan_side.alias("x")
        .join(index_side.alias("y"), ["list", "whole", "tile"])
        .filter(
            expr("x.group != y.group AND (x.probes OR y.probes)")
            & ~is_symmetric_duplicate
            & _is_candidate_pair("x", "y", similarity)
        )
    )
    single_overlap_suffices = similarity.suffices(lit(1), col("x.size"), col("y.size"))
    pairs = matches.groupBy(
        least("x.set_id", "y.set_id").alias("a"),
        greatest("x.set_id", "y.set_id").alias("b"),
    )
    flagged_pairs = pairs.agg(
        ((F.sum("x.evidence") >= SUBSET_SIZE) | some(single_overlap_suffices)).alias(
            "enough"
        )
    )
    return flagged_pairs.filter("enough").select("a", "b")


def _is_candidate_pair(one: str, other: str, similarity: SimilaritySettings) -> Column:
    """Return whether two index entries pass the positional (``reach``) and bitmap filters."""
    size = col(f"{one}.size")
    other_size = col(f"{other}.size")
    hamming_distance = reduce(
        operator.add,
        (
            expr(f"bit_count({one}.{column} ^ {other}.{column})")
            for column in BITMAP_COLUMNS
        ),
    )
    max_overlap = least(
        col(f"{one}.reach"),
        col(f"{other}.reach"),
        shiftright(size + other_size - hamming_distance, 1),
    )
    return similarity.suffices(max_overlap, size, other_size)


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the candidate pairs (a, b) that meet the similarity threshold, with doc_a, doc_b and jaccard."""
    pairs = candidates = materialize(candidates)
    for side in ("a", "b"):
        side_sets = sets.selectExpr(
            f"set_id AS {side}", f"doc_id AS doc_{side}", f"shingles AS set_{side}"
        )
        pairs = lookup(
            pairs, semi_join(side_sets, candidates.select(side)), [side], "inner"
        )
    size = F.size("set_a").cast("bigint")
    other_size = F.size("set_b")
    overlap = col("overlap")
    with_overlap = with_columns_no_pushdown(
        pairs, overlap=F.size(array_intersect("set_a", "set_b")).cast("bigint")
    )
    similar_pairs = with_overlap.filter(similarity.suffices(overlap, size, other_size))
    jaccard = overlap / (size + other_size - overlap)
    return materialize(
        similar_pairs.select("a", "b", "doc_a", "doc_b", jaccard.alias("jaccard"))
    )
