"""Mix sources to target weights using weighted sampling without replacement. Runs entirely in the JVM.

Each source's word budget is first filled with full epochs. The remainder is sampled as in Efraimidis and Spirakis,
"Weighted Random Sampling with a Reservoir" (2006): each document's sampling key is an exponential variate divided by
its quality, and documents are selected in ascending key order until their sizes add up to the remainder.

To avoid sorting a whole source in one task, its n keys are bucketed into about sqrt(n) ranges. Sizes are summed per
range, and only the range containing the budget cutoff is sorted. The resulting plan has one row per source, so
applying it does not shuffle any text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    percentile_approx,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from quayside.errors import ConfigurationError
from quayside.llm.stages import StageStore, keep, unpack_documents
from quayside.llm.words import NON_WHITESPACE_PATTERN, tokenize
from quayside.operators.keys import join_on

MIN_QUALITY = 1e-6


def prose_ratio(text: Column) -> Column:
    """Return the fraction of characters that are not ASCII digits or punctuation, as a cheap quality heuristic."""
    return 1 - try_divide(regexp_count(text, lit(r"[\p{Punct}0-9]")), length(text))


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus word count, split across sources by ``weights``.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence assigned cyclically to the
    sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight. Change ``seed`` to draw a different sample.
    """

    weights: Mapping[str, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ConfigurationError(
                "give at least one weight; weights, budget and epochs may not be negative"
            )


def mix_sources(
    docs: DataFrame, settings: MixSettings, quality: Column | None = None
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the number of ``copies`` in the mix to each document.

    Sizes are counts of whitespace-separated words. The word count selected from a ``source`` is within half a document
    of its target. ``quality`` is a column expression over the documents and defaults to :func:`prose_ratio`. Documents
    whose quality is null, NaN or not positive are almost always sampled last.

    A null text has size 0, and a null source is treated as its own source. Sampling keys derive from the seed, id and
    text, so results are deterministic. Rows with equal keys, such as duplicates, count as one large document: either
    all are sampled or none.
    """
    result_cols = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_documents(_plan_mix(docs, settings, quality), **result_cols)


def sample_mix(
    docs: DataFrame, settings: MixSettings, quality: Column | None = None
) -> DataFrame:
    """Return one row per document copy selected by :func:`mix_sources`, with a 1-based ``epoch``."""
    epochs = when(col("copies") > 0, sequence(lit(1), col("copies")))
    return unpack_documents(
        _plan_mix(docs, settings, quality).withColumn("epoch", explode(epochs)),
        epoch=col("epoch"),
    )


def _plan_mix(
    docs: DataFrame, settings: MixSettings, quality: Column | None
) -> DataFrame:
    """Pack each row into a ``doc`` struct and add its source's sampling plan and its number of ``copies``."""
    quality = (prose_ratio(col("text")) if quality is None else quality).cast("double")
    uniform = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        "source",
        F.size(tokenize(col("text"), NON_WHITESPACE_PATTERN))
        .cast("long")
        .alias("size"),
        (-log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))).alias(
            "key"
        ),
    )
    with StageStore(docs.sparkSession) as stages:
        keys = stages.keep(keyed_docs.drop("doc"))
        sources = _assign_weights(_aggregate_sources(keys), settings.weights)
        sources = stages.keep(
            _allocate_targets(sources, settings.budget, settings.max_epochs)
        )
        plan = keep(
            join_on(sources, _find_cutoff_keys(keys, sources), ["source"], "left")
        )
    extra_copy = expr(
        "CASE WHEN key < last_key OR (key = last_key AND fits) THEN 1 ELSE 0 END"
    )
    return join_on(keyed_docs, plan, ["source"]).withColumn(
        "copies", col("epochs") + extra_copy
    )


def _aggregate_sources(keys: DataFrame) -> DataFrame:
    return keys.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(sqrt(count("*"))).alias("ranges"),
        percentile_approx("key", 0.5, 100).alias("median_key"),
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = create_map(
            *chain.from_iterable(
                (lit(name), lit(float(w))) for name, w in weights.items()
            )
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source"), lit(0.0))
        )
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), rank % len(weights))
    )


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a remainder, ``rest``.

    Sources reach their caps in order of cap per unit weight. For each source, assuming that all earlier ones are capped
    gives a candidate rate of words per unit weight for the others; the actual rate is the largest candidate. The
    unpartitioned windows hold only one row per source.
    """
    size = col("source_size")
    weight = col("weight")
    cap = when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    window = Window.orderBy(try_divide(cap, weight), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words_left = budget * F.sum(size).over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    weight_left = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    rate = struct(
        try_divide(words_left, weight_left),
        words_left.alias("words"),
        weight_left.alias("weight"),
    )
    with_rate = sources.withColumn("share", rate).withColumn(
        "share", F.max("share").over(full_window)
    )
    target = least(cap, try_divide(col("share.words") * weight, col("share.weight")))
    epochs = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    return with_rate.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    ).drop("share")


def _find_cutoff_keys(keys: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the cutoff ``last_key`` of each source with a remainder, and whether at least half its text ``fits``."""
    # Monotonic in the key, and spreads the keys roughly evenly regardless of the scale of the quality scores.
    scaled_key = coalesce(
        1 - try_divide("median_key", col("key") + col("median_key")), lit(0.0)
    )
    candidates = join_on(keys, sources.filter("rest > 0"), ["source"])
    bucketed = candidates.withColumn("range", floor(scaled_key * col("ranges")))
    cutoff_ranges = _compute_remaining_budget(bucketed, "range", col("rest")).filter(
        "wanted > 0 AND wanted <= size"
    )
    keys_in_range = join_on(
        bucketed, cutoff_ranges.select("source", "range", "wanted"), ["source", "range"]
    )
    cutoffs = _compute_remaining_budget(keys_in_range, "key", col("wanted")).filter(
        "wanted > 0 AND wanted <= size"
    )
    return cutoffs.select(
        "source",
        col("key").alias("last_key"),
        (2 * col("wanted") >= col("size")).alias("fits"),
    )


def _compute_remaining_budget(
    df: DataFrame, order_col: str, budget: Column
) -> DataFrame:
    """Sum ``size`` by source and ``order_col``, with the word budget remaining before each group as ``wanted``."""
    totals = df.groupBy("source", order_col).agg(
        F.sum("size").alias("size"), F.max(budget).alias("wanted")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    return totals.withColumn("wanted", col("wanted") - preceding_size)
