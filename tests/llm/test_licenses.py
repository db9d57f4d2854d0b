from quayside.llm.license_templates import LicenseTemplate
from quayside.llm.licenses import find_license_notices
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_documents_df_with_ids,
    make_random_text,
)

# Synthetic license notice for testing.
LICENSE_NOTICE = "anyone may copy this recipe and bake it at home as long as the baker keeps this line intact"


def notices(spark, texts, *templates):
    notices_df = find_license_notices(
        make_documents_df(spark, texts), *([templates] if templates else [])
    )
    return [row.notices for row in sorted(notices_df.collect())]


def test_adjacent_alignment_diagonals_merge_into_one_verified_span(spark):
    reworded = LICENSE_NOTICE.replace("recipe and", "old recipe and").replace(
        "the baker", "baker"
    )
    scrambled = " ".join(
        reversed(
            [
                " ".join(LICENSE_NOTICE.split()[start : start + 4])
                for start in range(0, 19, 4)
            ]
        )
    )
    texts = [
        f"{make_random_text(1, 7)} {LICENSE_NOTICE.upper()}. {LICENSE_NOTICE}",
        f"{reworded} {make_random_text(2, 9)}",
        scrambled,
        LICENSE_NOTICE[:45],
    ]
    exact_matches, fuzzy_matches, *other_matches = notices(
        spark, texts, LicenseTemplate("recipe", LICENSE_NOTICE)
    )
    assert [
        (notice.first_word, notice.last_word, notice.score) for notice in exact_matches
    ] == [(7, 25, 1.0), (26, 44, 1.0)]
    assert [(notice.first_word, notice.last_word) for notice in fuzzy_matches] == [
        (0, 18)
    ]
    assert fuzzy_matches[0].score == 1 - 8 / len(LICENSE_NOTICE)
    assert other_matches == [[], []]


def test_exact_phrases_match_all_occurrences_including_overlaps(spark):
    templates = (
        LicenseTemplate("twin", "la la", exact=True),
        LicenseTemplate("single", "Solo", exact=True),
        LicenseTemplate("none", "?"),
    )
    (matches,) = notices(spark, ["la-la, LA solo la"], *templates)
    assert [(notice.label, notice.first_word) for notice in matches] == [
        ("twin", 0),
        ("twin", 1),
        ("single", 3),
    ]


def test_builtin_templates_distinguish_licenses(spark):
    expected = {
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "Licensed under the Apache Software License, Version 2.0.": {"apache-2.0"},
        "Licensed under the Acme License, Version 2.0.": set(),
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "See the GNU General Public License, version 3. All rights reserved.": {
            "gpl",
            "gpl-3.0",
            "reserved",
        },
        "Released under the MIT License.": {"mit"},
        "Der Mann mit dem Hut, all rights not reserved": set(),
    }
    assert [
        {notice.label for notice in matches}
        for matches in notices(spark, list(expected))
    ] == list(expected.values())


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df_with_ids(
        spark, [(1, "cc by"), (1, "cc by"), (None, "cc by cc by"), (None, None)]
    )
    result_df = find_license_notices(docs).selectExpr(
        "doc_id", "n_words", "size(notices)"
    )
    assert_rows_equal(result_df, [(1, 2, 1), (None, 4, 2), (None, 0, 0)])
