"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

All word windows (n-grams) of the benchmark questions and answers go into one automaton, which is built once and
broadcast. Each text is normalised in the same way and scanned once, and matches are mapped back to its original
character offsets. The documents are not shuffled. A benchmark too large for one automaton is split across several, and
the texts are then scanned once per automaton.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.errors import ConfigurationError
from quayside.llm import batches
from quayside.llm.stages import keep, unpack_documents
from quayside.llm.words import ALNUM_WORD_PATTERN, ascii_lower, tokenize

_SPAN_SCHEMA = "struct<first_word: long, last_word: long, start: long, end: long>"
_MATCHES_SCHEMA = (
    f"struct<n_words: long, spans: array<{_SPAN_SCHEMA}>, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_chars: int = 4_000_000,
) -> DataFrame:
    """Annotate documents with ``n_words``, the matched word count ``n_hit``, and matched ``spans`` and ``item_ids``.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer. Matching ignores ASCII
    case and ASCII punctuation. A word matches if it is part of a sequence equal to ``window`` consecutive words of
    a field, or to an entire shorter field. A span is a maximal run of matched words: ``text[start:end]`` in character
    offsets of the original text. Item ids are returned as sorted, distinct strings. Each automaton holds windows
    totalling about ``automaton_chars`` characters and uses up to about 50 bytes per character.

    Null texts and fields have no words. An item with a null id still matches but is not listed. Items that share a
    window are all listed. Each row is evaluated independently, regardless of its id.
    """
    scanned = _scan_documents(docs, benchmark, window, fields, automaton_chars)
    spans = col("found.spans")
    n_hit = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span.last_word - span.first_word + 1,
    )
    return unpack_documents(
        scanned,
        n_words=col("found.n_words"),
        n_hit=n_hit,
        spans=spans,
        item_ids=col("found.item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_chars: int = 4_000_000,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match and return the rest unchanged."""
    return (
        _scan_documents(docs, benchmark, window, fields, automaton_chars)
        .filter(size("found.spans") == 0)
        .select("doc.*")
    )


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    fields: Sequence[str],
    max_chars: int,
) -> DataFrame:
    """Return each input row as the struct ``doc``, with its benchmark matches in ``found``."""
    if window < 1:
        raise ConfigurationError(f"a window needs at least one word, not {window}")
    sc = docs.sparkSession.sparkContext
    first_scan, *remaining_scans = (
        batches.map_texts(
            col("doc.text"),
            partial(_scan_texts, sc.broadcast(automaton)),
            _MATCHES_SCHEMA,
        )
        for automaton in _build_automata(
            _build_benchmark_windows(benchmark, window, fields), max_chars
        )
    )
    scanned = docs.select(struct("*").alias("doc")).withColumn("found", first_scan)
    for scan in remaining_scans:
        # Materialize the rows between scans so that a task never holds more than one automaton.
        scanned = keep(scanned).withColumn("more", scan)
        scanned = scanned.select(
            "doc", _merge_matches(col("found"), col("more")).alias("found")
        )
    return scanned


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, fields: Sequence[str]
) -> DataFrame:
    """Return each distinct ``window`` in sorted order, with the ids of the ``items`` that contain it."""
    texts = benchmark.select(
        col("item_id").cast("string").alias("item"),
        explode(array(*fields)).alias("text"),
    )
    words = tokenize(ascii_lower(col("text")), ALNUM_WORD_PATTERN)
    items = texts.select("item", words.alias("words")).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    exploded = items.select("item", explode(windows).alias("window"))
    return (
        exploded.groupBy("window")
        .agg(collect_set("item").alias("items"))
        .orderBy("window")
    )


def _build_automata(
    windows: DataFrame, max_chars: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield at least one automaton. Windows are streamed, so only the automaton being built is held in memory."""
    automaton, n_chars = ahocorasick.Automaton(), 0
    for window, item_ids in windows.toLocalIterator():
        if n_chars >= max_chars:
            automaton.make_automaton()
            yield automaton
            automaton, n_chars = ahocorasick.Automaton(), 0
        pattern = f" {window} ".encode().decode("latin-1")
        automaton.add_word(pattern, (window.count(" ") + 1, tuple(item_ids)))
        n_chars += len(pattern)
    automaton.make_automaton()
    yield automaton


def _scan_texts(automaton: Broadcast, texts: pa.Array) -> pa.Array:
    words = batches.TokenizedBlock(texts, batches.ALNUM_MASK, lower=True)
    word_bytes, starts = words.spelled()
    # Latin-1 decodes one character per byte. With a leading space, the space before word i is at starts[i].
    normalised = " " + word_bytes.decode("latin-1")
    match_ends = []
    match_lengths = []
    items_by_row = defaultdict(set)
    for row, (start, end) in enumerate(
        pairwise(starts[words.first].tolist()) if len(automaton.value) else ()
    ):
        for match_end, (length, item_ids) in automaton.value.iter(
            normalised[start : end + 1]
        ):
            match_ends.append(start + match_end)
            match_lengths.append(length)
            items_by_row[row].update(item_ids)

    end_indices = np.searchsorted(starts, match_ends)
    match_start, match_end = words.runs(
        batches.interval_mask(
            end_indices - np.array(match_lengths, np.int64), end_indices, len(words)
        )
    )
    rows = words.rows[match_start]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    text_start, start, end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (
            words.origins[rows],
            words.starts[match_start],
            words.ends[match_end],
        )
    )
    spans = pa.StructArray.from_arrays(
        [
            words.positions[match_start],
            words.positions[match_end],
            start - text_start,
            end - text_start,
        ],
        ["first_word", "last_word", "start", "end"],
    )
    item_ids = pa.array(
        [sorted(items_by_row.get(row, ())) for row in range(len(texts))],
        pa.list_(pa.string()),
    )
    return pa.StructArray.from_arrays(
        [
            words.counts,
            batches.to_list_array(spans, np.bincount(rows, minlength=len(texts))),
            item_ids,
        ],
        ["n_words", "spans", "item_ids"],
    )


def _merge_matches(left: Column, right: Column) -> Column:
    """Combine the matches from two scans of the same text, merging overlapping or adjacent spans."""

    def add_span(spans: Column, span: Column) -> Column:
        last = get(spans, size(spans) - 1)
        extended = last.withField("last_word", greatest(last.last_word, span.last_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = concat(F.slice(spans, 1, size(spans) - 1), array(extended))
        return when(span.first_word <= last.last_word + 1, merged).otherwise(
            concat(spans, array(span))
        )

    spans = aggregate(
        sort_array(concat(left.spans, right.spans)),
        array().cast(f"array<{_SPAN_SCHEMA}>"),
        add_span,
    )
    item_ids = sort_array(array_union(left.item_ids, right.item_ids))
    return struct(
        left.n_words.alias("n_words"), spans.alias("spans"), item_ids.alias("item_ids")
    )
