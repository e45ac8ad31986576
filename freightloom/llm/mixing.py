"""Mix sources to target weights using capped water-filling.

The mix plan is a table with one row per source. Documents only look up their source in it, so text
is never sorted or grouped, regardless of source size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from freightloom.llm.frames import store
from freightloom.operators.lookup import lookup, shuffle_partitions
from freightloom.operators.sliced_window import SlicedWindow

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The number of hash ranges (bands) per source exceeds both this and the shuffle partition count.
MIN_BANDS = 1000


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``repeats`` to every row.

    A total of ``budget`` times the corpus size is allocated to sources by weight. ``weights`` is
    either a mapping from source to weight (default 0) or a sequence cycled over the sources in code
    point order. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. If every source is capped, the remaining budget is unused.

    Every document is repeated once per full epoch of its source. The fractional epoch samples
    documents in order of a hash of ``seed`` and ``doc_id``, meeting the target to within half a
    document. Rows with a duplicate or null id all count and are sampled together. A null source is
    a separate source that sorts last, a null text has size 0, and a source with no words is not
    sampled. Existing columns with the four output names are replaced.
    """
    planned = _compute_repeats(docs, weights, budget, max_epochs, seed)
    plan_columns = ["source_size", "target", "repeats"]
    doc_columns = [
        col("doc")[name].alias(name)
        for name in docs.drop("size", *plan_columns).columns
    ]
    return planned.select(
        *doc_columns, _word_count(col("doc.text")).alias("size"), *plan_columns
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated as ``plan_mix`` specifies."""
    planned = _compute_repeats(docs, weights, budget, max_epochs, seed)
    copies = explode(array_repeat(lit(0), col("repeats")))
    return planned.select("doc", copies).select("doc.*")


def _word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _compute_repeats(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its source's plan columns and its ``repeats``."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, budget or cap."
        )

    # The join key is never null and preserves the source sort order, with nulls last.
    source_key = coalesce(concat(lit("0"), "source"), lit("1")).alias("key")
    sample_hash = xxhash64(lit(seed), "doc_id").alias("draw")
    doc_sizes = docs.groupBy(source_key, sample_hash).agg(
        F.sum(_word_count(col("text"))).alias("size")
    )
    doc_sizes = store(doc_sizes, "document-sizes")
    sources = store(
        doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = _allocate_budget(
        store(_assign_source_weights(sources, weights), "weights"), budget, max_epochs
    )
    plan = store(
        sources.join(_find_sampling_thresholds(doc_sizes, sources), "key", "left"),
        "mix-plan",
    )

    keyed_docs = docs.select(struct("*").alias("doc"), source_key, sample_hash)
    planned = lookup(keyed_docs, plan, ["key"], row_id="draw")
    extra_repeat = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return planned.withColumn("repeats", col("whole_epochs") + extra_repeat)


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = ["1" if source is None else f"0{source}" for source in weights]
        weight_map = map_from_arrays(
            lit(keys), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn("weight", coalesce(weight_map[col("key")], lit(0.0)))
    ranked = SlicedWindow(sources, [], ["key"]).running_sums(sources, place=lit(1))
    weight_cycle = lit([float(weight) for weight in weights])
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "key", "source_size", get(weight_cycle, weight_index).alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling, adding ``target`` and ``whole_epochs`` per source."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size) * budget - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        level = remaining_budget / uncapped_weight
        prev_capped_count = capped_count
    target = least(cap, weight * level)
    whole_epochs = floor(target / greatest(size, lit(1))).cast("int")
    return sources.withColumns({"target": target, "whole_epochs": whole_epochs}).drop(
        "weight"
    )


def _find_sampling_thresholds(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's largest hash with more than half its words inside the fractional epoch.

    Sizes are first aggregated by hash band, so only the band containing the cutoff is fully sorted.
    """
    size, remaining = col("size"), col("left")
    preceding_size = F.sum(size).over(Window.partitionBy("key").orderBy("draw")) - size
    sample_target = col("target") - col("whole_epochs") * col("source_size")
    band_bits = max(MIN_BANDS, shuffle_partitions(doc_sizes)).bit_length()
    doc_sizes = doc_sizes.withColumn("band", shiftright("draw", 64 - band_bits))

    bands = doc_sizes.groupBy("key", "band").agg(
        F.sum(size).alias("size"), F.max("draw").alias("draw")
    )
    sampled_bands = (
        bands.join(sources, "key")
        .withColumn("left", sample_target - preceding_size)
        .where(remaining > 0)
    )
    sampled_bands = store(sampled_bands.select(*bands.columns, "left"), "bands")
    cutoff_bands = sampled_bands.where(size >= remaining).select("key", "band", "left")
    candidates = doc_sizes.join(cutoff_bands, ["key", "band"]).withColumn(
        "fits", preceding_size + size / 2 < remaining
    )
    sampled_hashes = candidates.where("fits").select("key", "draw")
    sampled_hashes = sampled_hashes.union(
        sampled_bands.where(size < remaining).select("key", "draw")
    )
    return sampled_hashes.groupBy("key").agg(F.max("draw").alias("last_draw"))
