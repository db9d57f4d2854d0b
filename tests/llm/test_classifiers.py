import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quayside.frames import create_local_dataframe
from quayside.llm import quality, queries
from quayside.llm.language_id import fit_language_model
from quayside.llm.sampling import sample_per_label
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.llm.corpus import make_documents_df, read, make_random_text, write_corpus


def make_synthetic_language_text(seed: int, alphabet: str) -> str:
    """Generate text in a synthetic language that uses the given alphabet."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(60))


def evaluate_on_texts(spark, column_fn, texts):
    return [
        value
        for _, value in sorted(
            make_documents_df(spark, texts)
            .select("doc_id", column_fn(col("text")))
            .collect()
        )
    ]


def test_language_id_accuracy_on_held_out_documents(spark, snapshot_dir):
    docs_df = queries.read_table(spark, snapshot_dir, "documents")
    predictions_df = queries.language_id(spark, snapshot_dir).join(docs_df, "doc_id")
    rows = predictions_df.filter("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.96
    assert np.mean([row.rejected for row in rows]) < 0.05
    assert all(0 <= row.score <= 1 for row in rows)


def test_language_id_supports_multiple_scripts_and_rejects_outliers(spark):
    scripts = [("abcd", "two"), ("абвг", "two"), ("mnop", "one")]
    rows = [
        (make_synthetic_language_text(seed, alphabet), lang)
        for seed in range(20)
        for alphabet, lang in scripts
    ]
    model = fit_language_model(
        create_local_dataframe(
            spark, [*rows, (None, "one"), ("wxyz", None)], "text string, lang string"
        )
    )
    texts = [
        make_synthetic_language_text(99, alphabet) * 2
        + make_synthetic_language_text(98, alphabet)
        for alphabet in ("ABCD", "абвг", "mnop", "wxyz")
    ]
    predictions = evaluate_on_texts(
        spark, model.identify, [*texts, None, "", "12 — 34"]
    )
    assert [row.lang for row in predictions] == [
        "two",
        "two",
        "one",
        "und",
        "und",
        "und",
        "und",
    ]
    assert min(row.score for row in predictions[:3]) > 0.8
    assert predictions[3].nearest != "und"
    assert [(row.nearest, row.score) for row in predictions[4:]] == [("und", 0.0)] * 3


def test_language_id_breaks_ties_by_name_and_is_undetermined_without_training_data(
    spark,
):
    tied_df = create_local_dataframe(
        spark, [("same words", "b"), ("same words", "a")], "text string, lang string"
    )
    assert (
        evaluate_on_texts(spark, fit_language_model(tied_df).identify, ["same words"])[
            0
        ].lang
        == "a"
    )
    assert (
        evaluate_on_texts(
            spark, fit_language_model(tied_df.limit(0)).identify, ["same words"]
        )[0].nearest
        == "und"
    )


def test_quality_model_accuracy_on_held_out_documents(spark, snapshot_dir):
    labels_df = queries.read_table(spark, snapshot_dir, "labels")
    predictions_df = queries.quality_scores(spark, snapshot_dir).join(
        labels_df, "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.quality == 1]) > 0.97
    assert np.mean([row.predicted for row in rows if row.quality == 0]) < 0.2


def test_coordinate_descent_reaches_unit_margin_on_separable_data():
    texts = pa.array(
        [
            make_random_text(seed, 8) + suffix
            for seed in range(20)
            for suffix in (" ###", " fine")
        ]
    )
    labels = np.arange(40) % 2
    ratios = np.ones(quality.NUM_FEATURES, np.float32)
    sample = pa.table({"text": texts, "label": labels, "population": np.full(40, 20)})
    weights = quality._dual_coordinate_descent(sample, ratios, cost=10)
    row_indices, feature_indices, values = quality._vectorize(texts, ratios)
    margins = (
        np.bincount(row_indices, weights[feature_indices] * values) + weights[-1]
    ) * (2 * labels - 1)
    assert margins.min() == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([None, 7], 0), ([1, 1], 1), ([0, None], -1)]
)
def test_quality_model_handles_missing_classes(spark, labels, side):
    train_df = create_local_dataframe(
        spark, [("some text", label) for label in labels], "text string, label int"
    )
    scores = evaluate_on_texts(
        spark, quality.fit_quality_model(train_df).score, ["other words", "", None]
    )
    assert np.sign(np.array(scores) - 0.5).tolist() == [side] * 3


def test_held_out_labels_and_languages_do_not_leak_into_predictions(
    spark, data_dir, tmp_path
):
    original_dir = str(data_dir / "sf0.001")
    languages_df = queries.language_id(spark, original_dir)
    scores_df = queries.quality_scores(spark, original_dir)
    language_held_out_ids, quality_held_out_ids = (
        {row.doc_id for row in df.filter("held_out").collect()}
        for df in (languages_df, scores_df)
    )
    rows = to_sorted_rows(read(original_dir, "documents"))
    docs = [
        (doc_id, text, "xx" if doc_id in language_held_out_ids else lang, "s", 0)
        for doc_id, text, lang, *_ in rows
    ]
    labels = [
        (doc_id, 1 - label if doc_id in quality_held_out_ids else label, 0)
        for doc_id, label, _ in to_sorted_rows(read(original_dir, "labels"))
    ]
    relabeled_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert_tables_equal(queries.language_id(spark, relabeled_dir), languages_df)
    assert_tables_equal(queries.quality_scores(spark, relabeled_dir), scores_df)


def test_sample_per_label_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(0, f"{i:04}") for i in range(900)] + [
        (1, f"{i:040}") for i in range(50)
    ] * 3
    examples_df = create_local_dataframe(spark, rows, "label int, text string")
    sample_df = sample_per_label(examples_df, max_rows=30, max_bytes=400)
    assert to_sorted_rows(sample_df.groupBy("label", "population").count()) == [
        (0, 900, 30),
        (1, 50, 10),
    ]
    assert_tables_equal(
        sample_per_label(examples_df.repartition(5), max_rows=30, max_bytes=400),
        sample_df,
    )
