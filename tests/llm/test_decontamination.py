import pytest

from quayside.frames import create_local_dataframe
from quayside.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, make_documents_df_with_ids

# Synthetic benchmark questions and answers.
BENCHMARK_ITEMS = [
    (10, "Which river runs through the old town of Zürich?", "The Limmat"),
    (9, "which river runs through Bern", None),
    (None, "an unnamed item", ""),
    (3, "?!", None),
]


@pytest.fixture
def benchmark(spark):
    return create_local_dataframe(
        spark, BENCHMARK_ITEMS * 2, "item_id int, question string, answer string"
    )


@pytest.mark.parametrize("automaton_chars", [4_000_000, 60])
def test_match_spans_use_original_character_offsets(spark, benchmark, automaton_chars):
    texts = [
        "𝔘 é: WHICH river -- runs\nthrough the old town? No. Old town of Zürich... the  limmat!",
        "bathe limmat, the limmats, which river runs",
        "through an unnamed item",
        None,
    ]
    contamination_df = find_contamination(
        make_documents_df(spark, texts),
        benchmark,
        4,
        ("question", "answer"),
        automaton_chars,
    )
    rows = sorted(contamination_df.collect())
    passages = [[row.text[span.start : span.end] for span in row.spans] for row in rows]
    assert passages[0] == [
        "WHICH river -- runs\nthrough the old town",
        "Old town of Zürich... the  limmat",
    ]
    assert passages[1:] == [[], ["an unnamed item"], []]
    match_stats = [(row.n_words, row.n_hit, row.item_ids) for row in rows]
    assert match_stats == [(16, 13, ["10", "9"]), (7, 0, []), (4, 3, []), (0, 0, [])]


def test_drop_contaminated_filters_per_row_and_keeps_all_with_empty_benchmark(
    spark, benchmark
):
    rows = [(1, "The Limmat"), (1, "clean"), (None, "the limmat"), (2, None), (2, None)]
    docs_df = make_documents_df_with_ids(spark, rows)
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark, fields=["answer"]),
        [(1, "clean"), (2, None), (2, None)],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark.limit(0), fields=["answer"]), rows
    )
