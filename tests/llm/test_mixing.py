from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, lit

from quayside.frames import create_local_dataframe
from quayside.llm.mixing import MixSettings, mix_sources, sample_mix
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm import brute
from tests.llm.corpus import make_random_text

COUNTS = {"B": 2, "a": 900, "empty": 0, "z": 25, "é": 200, "𝔘": 150, None: 60}


@pytest.fixture
def docs(spark):
    sources = [source for source, count in COUNTS.items() for _ in range(count)]
    rows = [
        (doc_id, make_random_text(doc_id, 1 + doc_id % 20), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_local_dataframe(
        spark,
        [*rows, (-1, None, "empty"), (None, "", "a")],
        "doc_id long, text string, source string",
    )


@pytest.mark.parametrize(
    ("recipe", "weights"),
    [
        (MixSettings((5, 2, 1)), dict(zip(COUNTS, cycle((5, 2, 1))))),
        (
            MixSettings({"a": 1, "z": 3}, budget=0.4, max_epochs=1.5),
            dict.fromkeys(COUNTS, 0) | {"a": 1, "z": 3},
        ),
        (MixSettings((1,), budget=9), dict.fromkeys(COUNTS, 1)),
    ],
)
def test_targets_match_iterative_reallocation_and_are_met_within_half_a_document(
    docs, recipe, weights
):
    rows = mix_sources(docs, recipe).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += len(brute.spaced_words(row.text))
        sampled_sizes[row.source] += row.size * row.copies
    targets = brute.allocate_budget(
        source_sizes, weights, recipe.budget, recipe.max_epochs
    )
    assert len(rows) == docs.count()
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= 10 for source, target in targets.items()
    )
    assert all(
        abs(row.copies - row.target / row.source_size) < 1
        for row in rows
        if row.source_size
    )


def test_higher_quality_documents_are_sampled_more_often(docs):
    quality = element_at(
        lit([1.0, 10.0, None, float("nan"), -1.0]),
        (F.abs("doc_id") % 5 + 1).cast("int"),
    )
    sampled_df = sample_mix(docs, MixSettings({"a": 1}, budget=0.08), quality).filter(
        "text != ''"
    )
    bucket_counts = Counter(row.doc_id % 5 for row in sampled_df.collect())
    assert set(bucket_counts) == {0, 1} and bucket_counts[1] > 4 * bucket_counts[0]


def test_mix_depends_on_seed_but_not_partitioning(docs):
    mix_df = sample_mix(docs, MixSettings((5, 2, 1)))
    assert_tables_equal(sample_mix(docs.repartition(7), MixSettings((5, 2, 1))), mix_df)
    assert (
        not sample_mix(docs, MixSettings((5, 2, 1), seed=1)).exceptAll(mix_df).isEmpty()
    )
    assert_rows_equal(mix_df.filter("doc_id = 0").select("epoch"), [(1,), (2,), (3,)])


def test_duplicate_rows_are_sampled_all_or_none(spark):
    docs = create_local_dataframe(
        spark, [(1, "a b", "s")] * 5, "doc_id long, text string, source string"
    )
    assert [
        sample_mix(docs, MixSettings((1,), budget=budget)).count()
        for budget in (0.4, 0.6)
    ] == [0, 5]
