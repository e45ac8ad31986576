"""Exact n-gram Jaccard self-join using the size-aware algorithm (Deng, Tao and Li, 2018).

With shingles sorted by ascending document frequency, two similar sets share two shingles in their
short prefixes. Small sets are joined on the two-element subsets of their prefixes. Large sets have
too many subsets, so they scan the posting lists of their prefix shingles and count hits. The size
boundary between the two is chosen to minimise the estimated cost.

Only connected components are needed, so sets that are already connected are never compared. Posting
lists are scanned in rounds. Early rounds compare against the most central member of each list and a
small random sample, which connects a large cluster of near-duplicates in linear work. The final
round checks every remaining pair that spans two components.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from freightloom.llm.components import connected_components, with_component_id
from freightloom.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    store,
    stores_only_result,
    hash_uniform,
)
from freightloom.llm.shingles import (
    find_candidate_docs,
    ceil_percent,
    shingle_sets,
    shingle_sketches,
)
from freightloom.operators.lookup import lookup, prefilter_by_keys

# Prefix shingles a candidate pair must share. Distinct sets over 50% similar share at least two.
MIN_SHARED_SHINGLES = 2

# Approximate number of comparisons per posting in the first round. Grows with each later round.
INITIAL_FAN_OUT = 4
FAN_OUT_GROWTH = 16

# Cost of writing one posting, relative to reading one from a posting list.
POSTING_COST = 1


@stores_only_result
def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component).

    A document's shingles are the distinct ``width``-word n-grams of its full ``text``, with A-Z
    lower-cased; a shorter text is a single shingle. Two documents are linked when their Jaccard
    similarity is at least ``percent`` percent. No link is missed, barring a 64-bit hash collision.

    A text that is null or has no words has no shingles and is never linked. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are ignored.
    """
    if width < 1 or not 50 < percent <= 100:
        raise ValueError(
            "The width must be positive, and percent above 50 and at most 100."
        )
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    sketches = store(shingle_sketches(docs, width, percent), "shingle-sketches")

    # Deduplicate identical sets before the join, using the smallest id as the representative.
    representatives = (
        sketches.where("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    representatives = store(representatives, "distinct-sets")
    members = lookup(
        sketches, representatives, ["fingerprint"], row_id="doc_id", how="left"
    )
    members = members.select(
        "doc_id", "size", coalesce("first", "doc_id").alias("first")
    )
    members = store(members, "set-members")
    duplicate_ids = store(members.where("doc_id != first").select("doc_id"), "copies")
    distinct_sketches = sketches.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )

    candidate_ids = store(find_candidate_docs(distinct_sketches, percent), "suspects")
    candidate_docs = docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
    sets = store(shingle_sets(candidate_docs, width), "shingle-sets")
    prefixes = store(_build_prefixes(sets, percent), "prefixes")
    postings = _build_postings(prefixes, size_boundary(prefixes), percent)
    clustered = with_component_id(
        members, "first", _find_components(postings, sets, percent)
    )
    return clustered.select("doc_id", col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the row with the smallest id in each component and all null-id rows, unchanged."""
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = jaccard_components(unique_docs, width, percent).where(
        "doc_id != component_id"
    )
    duplicate_ids = broadcast_if_small(
        store(duplicates.select("doc_id"), "near-duplicates")
    )
    return docs.where(isnull("doc_id")).unionByName(
        unique_docs.join(duplicate_ids, "doc_id", "left_anti")
    )


def size_boundary(prefixes: DataFrame) -> int:
    """Return the set size up to which enumerating subsets is cheaper than scanning posting lists.

    Returns 0 if it is never cheaper.
    """
    prefix_length = F.size("prefix").cast("long")
    subset_cost = prefix_length * (prefix_length - 1) / 2 * (POSTING_COST + 1)
    scan_cost = aggregate(
        "prefix.holders",
        lit(0.0),
        lambda cost, doc_freq: cost
        + POSTING_COST
        + least(doc_freq - 1, lit(INITIAL_FAN_OUT)),
    )
    size_buckets = prefixes.groupBy(floor(log2("size") * 4))
    bucket_costs = sorted(
        size_buckets.agg(F.max("size"), F.sum(subset_cost - scan_cost)).collect()
    )
    cumulative_deltas = accumulate(delta for *_, delta in bucket_costs)
    return min(
        [(0, 0), *zip(cumulative_deltas, (size for _, size, _ in bucket_costs))]
    )[1]


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute each set's ``prefix`` and its count of ``shared`` shingles.

    Each prefix element holds a shingle (``key``) and its document frequency (``holders``). Shingles
    unique to one set sort first and are omitted.
    """
    postings = sets.select("doc_id", "size", explode("shingles").alias("key"))
    doc_freqs = (
        postings.groupBy("key").agg(count("key").alias("holders")).where("holders > 1")
    )
    rarest_first = sort_array(collect_list(struct("holders", "key")))
    shared_postings = lookup(
        postings, store(doc_freqs, "list-lengths"), ["key"], row_id="doc_id"
    )
    sorted_sets = shared_postings.groupBy("doc_id", "size").agg(
        rarest_first.alias("order"), count("key").alias("shared")
    )
    overlap_slack = col("shared") - ceil_percent(col("size"), percent)
    prefix = F.slice(
        "order", 1, (overlap_slack + MIN_SHARED_SHINGLES).cast("int")
    ).alias("prefix")
    return sorted_sets.where(overlap_slack >= 0).select(
        "doc_id", "size", "shared", prefix
    )


def _build_postings(
    prefixes: DataFrame, size_threshold: int, percent: int
) -> DataFrame:
    """Build the inverted index postings, where ``key`` is a shingle or a hashed pair of shingles.

    A match on a key counts as ``hits`` shared shingles. ``reach`` is an upper bound on the overlap
    if these are among the first shingles two sets share. A posting can be on the probe side
    (``probes``), the index side (``is_listed``), or both. Only the smaller set of a pair needs to
    be indexed, so a shorter prefix is enough on the index side.
    """
    size = col("size")
    is_small = col("size") <= size_threshold
    shingles = prefixes.select("*", posexplode("prefix.key").alias("place", "key"))
    shingles = shingles.withColumn(
        "reach", col("shared") - col("place") + MIN_SHARED_SHINGLES - 1
    )
    preceding_key = explode(F.slice("prefix.key", 1, col("place"))).alias("earlier")
    subsets = shingles.where(is_small).select("*", preceding_key)
    subsets = subsets.withColumn("key", xxhash64("earlier", "key"))

    def to_postings(df: DataFrame, hits: int, is_probe: Column) -> DataFrame:
        return df.select(
            "key",
            "doc_id",
            "size",
            "reach",
            lit(hits).alias("hits"),
            is_probe.alias("probes"),
            _is_similar(col("reach"), size, size, percent).alias("is_listed"),
        )

    return to_postings(shingles, 1, ~is_small).union(
        to_postings(subsets, MIN_SHARED_SHINGLES, lit(True))
    )


def _is_similar(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return overlap.cast("long") * (100 + percent) >= (size + other_size) * percent


def _find_components(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Find connected components in sampled rounds, then check all remaining pairs in a final round.

    The final round runs as soon as the remaining pairs fit within the first round's budget.
    """
    components = sets.select("doc_id", "doc_id").toDF("node", "component_id").limit(0)
    postings = postings.where("probes OR is_listed").withColumn(
        "component_id", col("doc_id")
    )
    fan_out, pair_budget = INITIAL_FAN_OUT, None
    while True:
        active_lists = store(_get_active_posting_lists(postings), "open-lists")
        num_postings, num_pairs, max_pairs_per_posting = active_lists.agg(
            F.sum("members"), F.sum("pairs"), F.max(col("pairs") / col("members"))
        ).first()
        if not num_pairs:
            return components
        pair_budget = pair_budget or num_postings * INITIAL_FAN_OUT
        is_final_round = num_pairs <= pair_budget or max_pairs_per_posting <= fan_out
        sample_fraction = (
            lit(1.0) if is_final_round else fan_out * col("members") / col("pairs")
        )
        is_sampled = (hash_uniform("doc_id") < sample_fraction) | (
            _centrality() == col("most_central")
        )
        sampled_postings = (
            postings.where("is_listed").join(active_lists, "key").where(is_sampled)
        )
        candidates = store(
            _candidates(postings, store(sampled_postings, "tried"), percent),
            "candidates",
        )
        links = store(_verified(candidates, sets, percent), "links")
        if not links.isEmpty():
            components = connected_components(links.union(components))
        if is_final_round:
            return components
        active_postings = postings.drop("component_id").join(
            active_lists, "key", "left_semi"
        )
        postings = store(
            with_component_id(active_postings, "doc_id", components), "entries"
        )
        fan_out *= FAN_OUT_GROWTH


def _centrality() -> Column:
    """Score postings, favouring sets with the fewest rarer shingles, such as an original text."""
    return col("reach") / col("size") + hash_uniform("doc_id") * 1e-9


def _get_active_posting_lists(postings: DataFrame) -> DataFrame:
    """Return ``members`` and ``pairs`` counts for posting lists that have cross-component pairs."""
    component_stats = postings.groupBy("key", "component_id").agg(
        count("key").alias("members"),
        count_if("probes").cast("decimal(18)").alias("probing"),
        count_if("is_listed").alias("listed"),
        F.max(when(col("is_listed"), _centrality())).alias("most_central"),
    )
    num_pairs = F.sum("probing") * F.sum("listed") - F.sum(
        col("probing") * col("listed")
    )
    list_stats = component_stats.groupBy("key").agg(
        F.sum("members").alias("members"),
        num_pairs.cast("double").alias("pairs"),
        F.max("most_central").alias("most_central"),
    )
    return list_stats.where("pairs > 0")


def _candidates(
    postings: DataFrame, sampled_postings: DataFrame, percent: int
) -> DataFrame:
    """Pair probes with sampled postings from other components, keeping pairs with enough hits.

    Probes are first joined to one summary per key and component, which avoids enumerating pairs
    within their own component.
    """
    size = col("size")
    other_size = col("other_size")
    max_overlap = least("reach", "other_reach", size)
    index_side = sampled_postings.select(
        "key", "component_id", "doc_id", "size", least("reach", "size")
    )
    index_side = index_side.toDF(
        "key", "other_component", "other_id", "other_size", "other_reach"
    )
    summaries = index_side.groupBy("key", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    return (
        postings.where("probes")
        .join(summaries, "key")
        .where("component_id != other_component")
        .where(_is_similar(max_overlap, size, other_size, percent))
        .drop("other_size", "other_reach")
        .join(index_side, ["key", "other_component"])
        .where(_is_similar(max_overlap, size, other_size, percent))
        .groupBy("doc_id", "other_id")
        .agg(F.sum("hits").alias("hits"))
        .where(col("hits") >= MIN_SHARED_SHINGLES)
        .select(greatest("doc_id", "other_id"), least("doc_id", "other_id"))
        .toDF("doc_id", "other_id")
        .distinct()
    )


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    candidate_ids = store(
        candidates.select(explode(array("*")).alias("doc_id")).distinct(), "compared"
    )
    sets = prefilter_by_keys(sets, candidate_ids, "doc_id")
    other_sets = sets.toDF("other_id", "other_size", "other_shingles")
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    is_match = _is_similar(overlap, col("size"), col("other_size"), percent)
    pairs = candidates.join(sets, "doc_id").join(other_sets, "other_id")
    return pairs.where(is_match).select("doc_id", "other_id")
