"""Tests for all queries and pipeline stages on the sample corpus, edge-case rows and empty tables."""

import re
import zlib

import pyarrow as pa
import pytest

import corpus_pipeline
from quayside.llm import queries, queries_sql
from quayside.scratch import Scratch
from tests.compare import assert_tables_equal, run_sql
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_random_words,
    read,
    make_random_text,
    write_corpus,
)

PER_DOCUMENT_QUERIES = [
    queries.jaccard_join,
    queries.license_scan,
    queries.language_id,
    queries.lattice_scores,
    queries.decontamination,
    queries.source_mix,
    queries.substring_dedup,
    queries.quality_scores,
    queries.line_dedup,
]
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "digest",
    "size",
    "key",
    "score",
    "label",
    "words",
    "kept",
    "found",
    "copies",
    "copy",
    "a.b c",
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    benchmark_text = make_random_text("item", 14)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        make_random_text("long", 30_000),
        "z" * 100_000,
        f"CC-BY cc by, {benchmark_text.upper()}\nAll rights reserved",
        f"{make_random_text('long', 40)} General Public License",
    ]
    rows = [
        (n, text, [None, "en", "fr"][n % 3], [None, "a"][n % 2], None)
        for n, text in enumerate(texts, start=-3)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        CONFLICTING_COLUMNS,
        documents=rows,
        labels=[(n, [1, None][n % 5 == 0], None) for n in range(-5, 30)],
        benchmark=[
            (1, benchmark_text),
            (12, benchmark_text),
            (12, benchmark_text),
            (None, "x"),
            (2, None),
            (3, "ha ha"),
        ],
        embeddings=[(0, [1.0, 2.0], None), (1, None, None), (2, [2.0, 1.0], None)],
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, snapshot_dir, odd_dir):
    return snapshot_dir if request.param == "sample" else odd_dir


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.decontamination, queries_sql.BENCHMARK_OVERLAP, id="decontamination"
        ),
        pytest.param(
            queries.substring_dedup, queries_sql.REPEATED_WINDOWS, id="substring_dedup"
        ),
        pytest.param(
            queries.license_scan, queries_sql.LICENSE_FAMILY_PHRASES, id="license_scan"
        ),
        pytest.param(
            queries.lattice_scores, queries_sql.ADD_ONE_WORD_SCORES, id="lattice_scores"
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    docs = read(corpus_dir, "documents")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    tables = {
        "documents": docs.select(["doc_id", "text"]),
        "benchmark": read(corpus_dir, "benchmark").select([0, 1]),
    }
    expected = run_sql(sql, None, folds=folds, **tables)
    assert_tables_equal(
        query(spark, corpus_dir).select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    "query", PER_DOCUMENT_QUERIES, ids=lambda query: query.__name__
)
def test_returns_one_row_per_document_for_edge_case_and_empty_input(
    spark, odd_dir, empty_dir, query
):
    result = query(spark, odd_dir).toArrow()
    empty_result = query(spark, empty_dir).toArrow()
    assert (
        sorted(result["doc_id"].to_pylist())
        == read(odd_dir, "documents")["doc_id"].to_pylist()
    )
    assert (len(empty_result), empty_result.column_names) == (0, result.column_names)


def test_nearest_neighbours_handles_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir
):
    assert queries.nearest_neighbours(spark, odd_dir).collect() == [(0, 1, 2, 4.0)]
    assert queries.nearest_neighbours(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.license_scan, queries.source_mix, queries.line_dedup]
)
def test_query_plans_have_no_python_operators_or_cross_joins(
    spark, odd_dir, monkeypatch, capsys, query
):
    original_keep = Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda self, df, **kwargs: df.explain() or original_keep(self, df, **kwargs),
    )
    query(spark, odd_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_each_stage_preserves_all_columns_of_edge_case_rows(spark, odd_dir, empty_dir):
    docs = queries.read_table(spark, odd_dir, "documents")
    input_dtypes = docs.dtypes
    docs = docs.union(docs.limit(12)).union(
        docs.limit(6).withColumn("doc_id", docs["n_chars"])
    )
    with Scratch(spark) as scratch:
        for name, stage in corpus_pipeline.STAGES:
            docs = scratch.keep(stage(spark, docs, odd_dir))
            assert docs.dtypes == input_dtypes + [("epoch", "int")] * (name == "mixing")
            assert {tuple(row[5 : len(input_dtypes)]) for row in docs.collect()} == {
                CONFLICTING_COLUMNS
            }
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()


def test_each_stage_removes_expected_documents(spark, tmp_path):
    def wrap_words(words: list[str], width: int) -> str:
        return "\n".join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    texts = {
        doc_id: wrap_words(make_random_words(doc_id, 120), 30) for doc_id in range(40)
    }
    # Synthetic low-quality documents.
    texts |= {
        doc_id: " ### ".join(make_random_words(doc_id, 60)) for doc_id in range(40, 60)
    }
    texts[60] = texts[0]
    texts[61] = f"{make_random_text(61, 50)}\n{texts[1].splitlines()[0]}"
    texts[62] = wrap_words(replace_random_words(make_random_words(2, 120), 62, 1), 120)
    texts[63] = f"{make_random_text(63, 50)} {make_random_text('item', 12)}"
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "ab"[doc_id % 2], len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id < 40), 0) for doc_id in range(55)],
        benchmark=[(1, make_random_text("item", 30))],
    )
    docs, remaining_ids, removed_ids_by_stage = (
        queries.read_table(spark, corpus_dir, "documents"),
        set(texts),
        [],
    )
    with Scratch(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, corpus_dir))
            rows_by_id = {row.doc_id: row for row in docs.collect()}
            removed_ids_by_stage.append(remaining_ids - set(rows_by_id))
            remaining_ids = set(rows_by_id)
    assert removed_ids_by_stage == [set(range(40, 60)), {60}, {62}, {63}]
    assert (rows_by_id[61].text, rows_by_id[61].n_chars) == (
        make_random_text(61, 50),
        len(make_random_text(61, 50)),
    )

    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    word_counts = {
        source: sum(
            len(brute.spaced_words(row.text))
            for row in mixed_rows
            if row.source == source
        )
        for source in "ab"
    }
    assert all(row[:5] == rows_by_id[row.doc_id] for row in mixed_rows)
    assert word_counts == pytest.approx({"a": 4850 * 5 / 7, "b": 4850 * 2 / 7}, abs=60)
