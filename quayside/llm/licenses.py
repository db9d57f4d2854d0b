"""License notice detection by n-gram matching and diagonal voting. Runs entirely in the JVM.

Each n-gram of a text is joined to an index of template n-grams. An occurrence of a template produces many hits on the
same diagonal (text position minus template position), each counting as one vote. Inserted or deleted words shift the
rest of a notice to a nearby diagonal, so nearby diagonals are merged into bands. The span of each band is then
compared with the template text. Hits include the few context words needed for this comparison, so the full texts are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.errors import ConfigurationError
from quayside.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from quayside.llm.words import ALNUM_WORD_PATTERN, ascii_lower, tokenize

NGRAM_SIZE = 3
# Maximum gap between merged diagonals. Also determines how many words after a hit are kept to verify the span.
ALIGNMENT_TOLERANCE = 3
# Templates are broadcast, so their total size is capped. All well-known licenses combined are far below this limit.
MAX_TEMPLATE_CHARS = 10_000_000

_DOCUMENT_COLUMNS = ["doc_id", "digest", "n_words"]


def find_license_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NOTICE_TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected ``notices``, ordered by position, for each document.

    A notice has zero-based ``first_word`` and ``last_word`` positions, the ``label`` and index of its ``template``, and
    a ``score``: one minus the edit distance between the span and the template, normalised by the longer length. A match
    must reach ``min_score`` and contain the template's keywords; exact templates must match word for word. Overlapping
    notices from different templates are all reported. Matching ignores ASCII case and ASCII punctuation.

    A null text has no words. Duplicate rows produce one output row. Rows with a null or shared id are distinguished by
    their text.
    """
    if (
        not templates
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ConfigurationError(
            f"give at least one template, and at most {MAX_TEMPLATE_CHARS} characters of them per scan"
        )
    templates_df = _build_template_table(docs.sparkSession, templates)
    spans = _aggregate_diagonal_bands(_match_ngrams(docs, templates_df)).join(
        broadcast(templates_df), "template", "left"
    )

    # Skip the edit distance for spans that match fewer than half of the template's n-grams.
    template_text = array_join("words", " ")
    span_text = array_join("span", " ")
    similarity = 1 - levenshtein(span_text, template_text) / greatest(
        length(span_text), length(template_text)
    )
    is_candidate = (2 * col("votes") >= size("words") - col("k")) & (
        size(array_except("keys", "span")) == 0
    )
    scored_spans = spans.withColumn("score", when(is_candidate, similarity))
    is_match = col("score") >= when(col("exact"), 1.0).otherwise(min_score)
    notice = when(
        is_match, struct("first_word", "last_word", "label", "template", "score")
    )
    return (
        scored_spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list(notice)).alias("notices"))
        .drop("digest")
    )


def _tokenize(text: Column) -> Column:
    return tokenize(ascii_lower(text), ALNUM_WORD_PATTERN)


def _ngram_at(position_col: str) -> list[Column]:
    """Return the ``k`` words starting at ``position_col``, padded with nulls to ``NGRAM_SIZE``."""
    return [
        when(col("k") > offset, get("words", col(position_col) + offset))
        for offset in range(NGRAM_SIZE)
    ]


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    fields = [
        lit([getattr(template, name) for template in templates]).alias(name)
        for name in LicenseTemplate._fields
    ]
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(arrays_zip(*fields)).alias("template", "given")
    )
    words = _tokenize(col("given.text"))
    keywords = _tokenize(col("given.key"))
    k = least(size(words), lit(NGRAM_SIZE))
    return templates_df.select(
        "template",
        "given.label",
        "given.exact",
        words.alias("words"),
        keywords.alias("keys"),
        k.alias("k"),
    )


def _match_ngrams(docs: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Join document n-grams to template n-grams. A null-template row per document preserves unmatched documents."""
    nonempty_templates = templates_df.filter("k > 0")
    ngram_sizes = sorted(
        row.k for row in nonempty_templates.select("k").distinct().collect()
    ) or [NGRAM_SIZE]
    template_offsets = nonempty_templates.select(
        "*", explode(sequence(lit(0), size("words") - col("k"))).alias("offset")
    )
    ngram_index = template_offsets.select(
        xxhash64(*_ngram_at("offset")).alias("gram"), "k", "template", "offset", "exact"
    )

    texts = docs.select(
        "doc_id",
        xxhash64("text").alias("digest"),
        _tokenize(col("text")).alias("words"),
    )
    texts = texts.withColumn("n_words", size("words").cast("long"))
    ngrams = texts.select(
        "*", explode(sequence(lit(-1), size("words") - 1)).alias("position")
    )
    ngrams = ngrams.select("*", explode(lit(ngram_sizes)).alias("k"))
    ngrams = ngrams.withColumn(
        "gram", when(col("position") >= 0, xxhash64(*_ngram_at("position")))
    )
    hits = ngrams.join(broadcast(ngram_index), ["gram", "k"], "left").filter(
        "template IS NOT NULL OR position < 0"
    )
    context = F.slice(
        "words", greatest("position", lit(0)) + 1, col("k") + ALIGNMENT_TOLERANCE + 1
    )
    hit = when(
        col("template").isNotNull(), struct("position", "k", context.alias("context"))
    )
    diagonal = col("position") - col("offset")
    return hits.select(
        *_DOCUMENT_COLUMNS,
        "template",
        "exact",
        diagonal.alias("diagonal"),
        hit.alias("hit"),
    )


def _aggregate_diagonal_bands(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return each band's ``votes``, ``first_word``, ``last_word`` and ``span``."""
    partitioned_hits = hits.repartition(*_DOCUMENT_COLUMNS)
    diagonals = partitioned_hits.groupBy(
        *_DOCUMENT_COLUMNS, "template", "exact", "diagonal"
    ).agg(collect_set("hit").alias("hits"))
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    is_new_band = col("exact") | (
        col("diagonal") - lag("diagonal").over(window) > ALIGNMENT_TOLERANCE
    )
    banded_diagonals = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(window)
    )
    merged_hits = sort_array(flatten(collect_list("hits"))).alias("hits")
    bands = banded_diagonals.groupBy(*_DOCUMENT_COLUMNS, "template", "band").agg(
        merged_hits
    )

    def slice_to_next_hit(hit: Column, index: Column) -> Column:
        return F.slice(
            hit["context"],
            1,
            coalesce(get("hits", index + 1)["position"] - hit["position"], hit["k"]),
        )

    first_hit = get("hits", 0)
    last_hit = get("hits", size("hits") - 1)
    return bands.select(
        *_DOCUMENT_COLUMNS,
        "template",
        size("hits").alias("votes"),
        first_hit["position"].cast("long").alias("first_word"),
        (last_hit["position"] + last_hit["k"] - 1).cast("long").alias("last_word"),
        flatten(transform("hits", slice_to_next_hit)).alias("span"),
    )
