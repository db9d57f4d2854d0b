"""Removal of duplicate and near-duplicate lines using an exact set-similarity join.

The join uses prefix filtering from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008):
with every line's words sorted in one global order, rarest first, two similar lines must share a word in their prefixes.
Long lines must share several (Wang, Li and Feng, SIGMOD 2012), and a parity bitmap gives a lower bound on the number of
words that differ (Sandes et al., Information Systems 2020). None of these filters produces false negatives. Runs
entirely in the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.errors import ConfigurationError
from quayside.llm.lookups import build_dense_array, fetch_texts
from quayside.llm.stages import (
    PLAIN_ENCODING_OPTIONS,
    StageStore,
    select_keyed_texts,
    keep,
    unpack_documents,
    join_results,
)
from quayside.llm.words import ALNUM_WORD_PATTERN, tokenize

# The required prefix overlap grows by one for each multiple of this many words in a line.
WORDS_PER_PREFIX_MATCH = 64

# Lines with at least this many words saturate the 64-bit parity bitmap, so pairs of them are compared on 64 more bits.
WIDE_BITMAP_WORDS = 80


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, bucket_bits: int = 21
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` (the original line count) and ``n_removed``.

    Texts are split on line feeds, and lines are compared as sets of lower-cased words without ASCII punctuation. A line
    is removed if its Jaccard similarity to any earlier input line is at least ``threshold``, even if that line is also
    removed. Lines are ordered by ``doc_id``, then by position. Word frequencies are counted over all distinct lines in
    ``2 ** bucket_bits`` one-byte hash buckets; this affects performance but never the result.

    Lines without words are always kept. A null text stays null and has no lines. Rows with a null id are excluded from
    deduplication and pass through unchanged. Duplicate rows count as one document and all get its result; different
    texts with the same id are ordered by their hash.
    """
    deduped_df = _remove_duplicate_lines(docs, threshold, bucket_bits)
    return unpack_documents(
        deduped_df, **{name: col(name) for name in ("text", "n_lines", "n_removed")}
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, bucket_bits: int = 21
) -> DataFrame:
    """Like :func:`dedup_lines`, but add no columns and drop documents that lose all their words."""
    return unpack_documents(
        _remove_duplicate_lines(docs, threshold, bucket_bits).filter("NOT emptied"),
        text=col("text"),
    )


def _remove_duplicate_lines(
    docs: DataFrame, threshold: float, bucket_bits: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ConfigurationError(
            f"the threshold must lie above 0 and not above 1, not at {threshold}"
        )
    filters = _SimilarityFilters(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = select_keyed_texts(docs)
    with StageStore(docs.sparkSession) as stages:
        distinct_lines = stages.keep(
            _get_first_occurrences(texts), **PLAIN_ENCODING_OPTIONS
        )
        frequency_levels = build_dense_array(
            _compute_frequency_levels(distinct_lines, bucket_bits), stages
        )
        candidates = stages.keep(
            _find_candidate_entries(
                distinct_lines,
                _build_prefix_index(
                    distinct_lines, frequency_levels, bucket_bits, filters
                ),
                filters,
            )
        )
        word_sets = stages.keep(_build_word_sets(texts, candidates, stages))

        # Resolve large clusters of near-duplicates first, by comparing each member with only the earliest one.
        first_pass_duplicates = stages.keep(
            _verify_pairs(
                _select_best_candidate_pairs(candidates, filters), word_sets, filters
            )
        )
        remaining_candidates = candidates.join(
            first_pass_duplicates, "place", "left_anti"
        )
        duplicates = first_pass_duplicates.union(
            _verify_pairs(
                _find_candidate_pairs(remaining_candidates, candidates, filters),
                word_sets,
                filters,
            )
        )

        retained_lines = (
            distinct_lines.select("place")
            .join(duplicates, "place", "left_anti")
            .select("place.*")
        )
        retained_by_doc = keep(
            retained_lines.groupBy("doc_id", "digest").agg(
                collect_list("line_no").alias("kept")
            )
        )
    return _rebuild_texts(docs, retained_by_doc)


@dataclass(frozen=True)
class _SimilarityFilters:
    """Bounds and filters for a Jaccard threshold of ``numerator / denominator``, in integer arithmetic.

    The aliases ``a`` and ``b`` refer to the prefix index entries on either side of a join.
    """

    numerator: int
    denominator: int

    def reached(self, intersection_size: Column, union_size: Column) -> Column:
        return (
            intersection_size.cast("long") * self.denominator
            >= union_size.cast("long") * self.numerator
        )

    def least_overlap(self, size: Column) -> Column:
        return _ceil_div(size.cast("long") * self.numerator, self.denominator)

    def prefix_length(self, size: Column) -> Column:
        return (size - self.least_overlap(size) + self.shared_in_prefix(size)).cast(
            "int"
        )

    def shared_in_prefix(self, size: Column) -> Column:
        return least(1 + _div(size, WORDS_PER_PREFIX_MATCH), self.least_overlap(size))

    def pair_overlap(self, size: Column, other_size: Column) -> Column:
        return _ceil_div(
            (size + other_size).cast("long") * self.numerator,
            self.numerator + self.denominator,
        )

    @property
    def band_width(self) -> float:
        return max(2 * math.log(self.denominator / self.numerator), 0.1)

    def band_of(self, size: Column) -> Column:
        return floor(log(size) / self.band_width)

    def length_bands(self, size: Column) -> Column:
        """Return the length bands from the line's own up to that of its longest possible match."""
        max_size = _div(size.cast("long") * self.denominator, self.numerator)
        return sequence(self.band_of(size), self.band_of(max_size))

    def prefix_in_band(self, size: Column, band: Column) -> Column:
        """Return the prefix length to index in a band. Longer matches need more overlap, so a shorter prefix suffices."""
        # The epsilon prevents floating-point error from rounding the band's minimum length up by one.
        min_size = ceil(exp(band * self.band_width) - 1e-3)
        reduced_length = (
            size - self.pair_overlap(size, min_size) + self.shared_in_prefix(size)
        ).cast("int")
        return when(band > self.band_of(size), reduced_length).otherwise(
            self.prefix_length(size)
        )

    def may_match(self) -> Column:
        """Return a join condition that combines the bitmap, length and positional filters."""
        size_a, size_b = col("a.size"), col("b.size")
        full_xor = col("a.all_bits").bitwiseXOR(col("b.all_bits"))
        half_xor = coalesce(col("a.half_bits").bitwiseXOR(col("b.half_bits")), lit(0))
        hamming_distance = bit_count(half_xor) + bit_count(
            full_xor.bitwiseXOR(half_xor)
        )
        n_remaining = least(size_a - col("a.position"), size_b - col("b.position"))
        return (
            self.reached(
                size_a + size_b - hamming_distance, size_a + size_b + hamming_distance
            )
            & self.reached(least(size_a, size_b), greatest(size_a, size_b))
            & (
                n_remaining + self.shared_in_prefix(least(size_a, size_b))
                > self.pair_overlap(size_a, size_b)
            )
        )


def _div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _ceil_div(value: Column, divisor: int) -> Column:
    return _div(value + (divisor - 1), divisor)


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, which unlike a projection is not re-evaluated in later filters or loops."""
    return df.withColumn(name, explode(array(value)))


def _tokenize(text: Column) -> Column:
    return tokenize(lower(text), ALNUM_WORD_PATTERN)


def _hash_bucket(token: Column, bucket_bits: int) -> Column:
    return shiftrightunsigned(token, 32 - bucket_bits)


def _get_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the hash (``key``), first location (``place``) and word hashes (``tokens``) of each distinct line.

    Lines without words are skipped. Partial aggregation limits skew: even a line that occurs in a third of the documents
    shuffles only one row per task.
    """
    lines = texts.select(
        "doc_id", "digest", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hashed_lines = lines.filter(col("line").rlike(ALNUM_WORD_PATTERN)).select(
        struct("doc_id", "digest", "line_no").alias("place"),
        xxhash64("line").alias("key"),
        array_distinct(
            transform(_tokenize(col("line")), lambda word: F.hash(word))
        ).alias("tokens"),
    )
    grouped_lines = hashed_lines.groupBy("key", xxhash64("tokens").alias("check"))
    return grouped_lines.agg(
        F.min("place").alias("place"), any_value("tokens").alias("tokens")
    ).drop("check")


def _compute_frequency_levels(distinct_lines: DataFrame, bucket_bits: int) -> DataFrame:
    """Return the log-scaled token count, as a byte, of each hash bucket with more than one occurrence."""
    tokens = distinct_lines.select(explode_outer("tokens").alias("token"))
    level = least(log2(count("*")) * 3, lit(127)).cast("byte")
    return (
        tokens.groupBy(_hash_bucket(col("token"), bucket_bits).alias("index"))
        .agg(level.alias("value"))
        .filter("value > 0")
    )


def _build_prefix_index(
    distinct_lines: DataFrame,
    frequency_levels: Column,
    bucket_bits: int,
    filters: _SimilarityFilters,
) -> DataFrame:
    """Index each line by its rarest words.

    The ``token`` join key includes a length band, so lines of very different lengths are never compared.
    """

    def to_sort_key(token: Column) -> Column:
        level = shiftleft(
            get("levels", _hash_bucket(token, bucket_bits)).cast("long"), 32
        )
        # Spark sorts a numeric array without boxing only if its elements are non-nullable.
        return coalesce(level + token, token, lit(0))

    def flip_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), token))

    def flip_bit_if_negative(bitmap: Column, token: Column) -> Column:
        return call_function("if", token < 0, flip_bit(bitmap, token), bitmap)

    size = F.size("tokens")
    empty_bitmap = lit(0).cast("long")
    sorted_tokens = sort_array(transform("tokens", to_sort_key))
    # A lambda cannot contain a subquery, but can reference a column defined by one. The optimiser inlines it again.
    lines = distinct_lines.withColumn("levels", frequency_levels).select(
        "key",
        size.alias("size"),
        aggregate("tokens", empty_bitmap, flip_bit).alias("all_bits"),
        when(
            size >= WIDE_BITMAP_WORDS,
            aggregate("tokens", empty_bitmap, flip_bit_if_negative),
        ).alias("half_bits"),
        F.slice(sorted_tokens, 1, filters.prefix_length(size)).alias("prefix"),
    )
    banded_lines = lines.withColumn("band", explode(filters.length_bands(col("size"))))
    band_prefix = F.slice("prefix", 1, filters.prefix_in_band(col("size"), col("band")))
    entries = banded_lines.select(
        "*", posexplode_outer(band_prefix).alias("position", "ranked")
    )
    return entries.select(
        "key",
        "size",
        "all_bits",
        "half_bits",
        "position",
        F.hash("ranked", "band").alias("token"),
    )


def _find_candidate_entries(
    distinct_lines: DataFrame, entries: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return the index entries that may match another line, using a semi-join to avoid materialising pairs."""
    join_condition = (
        (col("a.token") == col("b.token"))
        & filters.may_match()
        & (col("a.key") != col("b.key"))
    )
    # A sort-merge join keeps a token's entries contiguous, which makes comparing them twice as fast as in a hash join.
    candidates = entries.alias("a").join(
        entries.alias("b").hint("merge"), join_condition, "left_semi"
    )
    return candidates.join(distinct_lines.select("key", "place"), "key").drop("key")


def _build_word_sets(
    texts: DataFrame, candidates: DataFrame, stages: StageStore
) -> DataFrame:
    """Return each candidate line's distinct ``words`` as a space-separated string, which is far smaller than an array."""
    locations = candidates.select("place.*").distinct()
    line_numbers = locations.groupBy("doc_id", "digest").agg(
        collect_list("line_no").alias("at")
    )
    split_texts = _with_column_evaluated_once(
        fetch_texts(stages.keep(line_numbers), texts, stages),
        "lines",
        split("text", "\n"),
    )
    words = array_join(array_distinct(_tokenize(get("lines", "line_no"))), " ")
    location = struct("doc_id", "digest", "line_no")
    return split_texts.withColumn("line_no", explode("at")).select(
        location.alias("place"), words.alias("words")
    )


def _find_candidate_pairs(
    later_entries: DataFrame, earlier_entries: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return the (line, earlier line) pairs that pass the filters and share a sufficient ``count`` of prefix words."""
    join_condition = (
        col("a.token").eqNullSafe(col("b.token"))
        & filters.may_match()
        & (col("b.place") < col("a.place"))
    )
    min_prefix_overlap = filters.shared_in_prefix(least("a.size", "b.size")).alias(
        "needed"
    )
    prefix_matches = later_entries.alias("a").join(
        earlier_entries.alias("b"), join_condition
    )
    return (
        prefix_matches.groupBy(
            "a.place", col("b.place").alias("earlier"), min_prefix_overlap
        )
        .count()
        .filter("count >= needed")
    )


def _select_best_candidate_pairs(
    candidates: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Select one pair per line: among the earliest lines for each of its prefix words, the one with the most overlap."""
    earliest_entries = (
        candidates.groupBy("token")
        .agg(min_by(struct("*"), "place").alias("entry"))
        .select("entry.*")
    )
    best_candidate = min_by("earlier", struct(-col("count"), "earlier"))
    return (
        _find_candidate_pairs(candidates, earliest_entries, filters)
        .groupBy("place")
        .agg(best_candidate.alias("earlier"))
    )


def _verify_pairs(
    pairs: DataFrame, word_sets: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return the distinct locations of the later lines in pairs whose exact Jaccard similarity meets the threshold."""
    pairs_with_words = pairs.join(
        word_sets.toDF("earlier", "earlier_words"), "earlier"
    ).join(word_sets, "place")
    words = split("words", " ")
    earlier_words = split("earlier_words", " ")
    sizes_df = _with_column_evaluated_once(
        pairs_with_words,
        "sizes",
        array(
            F.size(array_intersect(words, earlier_words)),
            F.size(words) + F.size(earlier_words),
        ),
    )
    intersection_size = col("sizes")[0]
    total_size = col("sizes")[1]
    return (
        sizes_df.filter(
            filters.reached(intersection_size, total_size - intersection_size)
        )
        .select("place")
        .distinct()
    )


def _rebuild_texts(docs: DataFrame, retained_by_doc: DataFrame) -> DataFrame:
    """Rebuild each text from its retained lines and the lines exempt from deduplication."""
    joined_df = join_results(docs, retained_by_doc).select(
        "doc", "kept", split("doc.text", "\n").alias("lines")
    )
    exempt_indices = transform(
        "lines",
        lambda line, index: when(
            col("doc.doc_id").isNull() | ~line.rlike(ALNUM_WORD_PATTERN), index
        ),
    )
    retained_indices = sort_array(
        concat(array_compact(exempt_indices), coalesce("kept", array()))
    )
    joined_df = joined_df.withColumn("staying", retained_indices)
    n_lines = coalesce(array_size("lines"), lit(0)).cast("long")
    is_eligible = col("doc.doc_id").isNotNull() & coalesce(
        col("doc.text").rlike(ALNUM_WORD_PATTERN), lit(False)
    )
    return joined_df.select(
        "doc",
        array_join(transform("staying", lambda index: get("lines", index)), "\n").alias(
            "text"
        ),
        n_lines.alias("n_lines"),
        (n_lines - coalesce(array_size("staying"), lit(0))).alias("n_removed"),
        (col("kept").isNull() & is_eligible).alias("emptied"),
    )
