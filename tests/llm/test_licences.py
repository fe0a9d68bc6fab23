"""All notices and names in these tests are synthetic or use standard wording from public licences."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillstar.llm.licences import (
    build_training_paragraphs,
    scan_licences,
    train_licence_model,
)
from tillstar.llm.queries import document_licences

# None of these notices appears in the training set.
UNSEEN_NOTICES = {
    "Copyright 2031 Quill & Co. This project is offered under the MIT license, see the file for details.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
    'documentation files (the "Software"), to deal\nin the Software without restriction, including without '
    "limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "THE CODE IS MADE AVAILABLE UNDER THE APACHE LICENCE": "Apache",
    "Frobnic is covered by the GNU General Public Licence, version 2 or later.": "GPL",
    "You may link to it under the GNU Lesser General Public License, version 3.": "LGPL",
    "Our server falls under the GNU Affero General Public License.": "AGPL",
    "Shared under a BSD 3-Clause License by the Larkspur lab.": "BSD",
    "Photo by N. Vole, CC BY 4.0": "CC-BY",
    "Map data shared as CC BY-SA 4.0": "CC-BY-SA",
    "Recipes on this blog: CC BY-NC 4.0": "CC-BY-NC",
    "© 2029 Marrow Press Ltd. All Rights Reserved": "proprietary",
    "My driving license expired while I was studying abroad.": "unknown",
    "The public library released a general guide to version 3 of its catalogue.": "unknown",
    "Apache trails cross the reserved land to the north.": "unknown",
    "We walked home in the rain.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    negative_examples = [
        f"It was day {day} of the work, and all was quiet.\nNobody came."
        for day in range(50)
    ]
    return train_licence_model(
        build_training_paragraphs(documents(spark, negative_examples + EDGE_CASE_TEXTS))
    )


def run_licence_scan(spark, model, texts) -> list:
    return scan_licences(documents(spark, texts), model).orderBy("doc_id").collect()


def test_classifies_unseen_notices_by_licence_family(spark, model):
    assert {
        row.text: row.licence
        for row in run_licence_scan(spark, model, list(UNSEEN_NOTICES))
    } == UNSEEN_NOTICES


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    [row] = run_licence_scan(
        spark, model, ["After MIT she finally got her pilot license."]
    )
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("MIT", False)
    ]
    assert (row.licence, row.families) == ("unknown", [])


def test_scans_every_paragraph_of_long_document(spark, model):
    text = (
        "Nothing to see.\n" * 20_000
        + "Released under the MIT License.\n\nLicensed under CC BY-NC 4.0."
    )
    [row] = run_licence_scan(spark, model, [text])
    assert [(notice.paragraph, notice.family) for notice in row.notices] == [
        (20_000, "MIT"),
        (20_001, "CC-BY-NC"),
    ]
    assert row.families == ["CC-BY-NC", "MIT"]


def test_edge_cases_have_unknown_licence_and_duplicates_get_same_prediction(
    spark, model
):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS + ["All rights reserved."] * 2,
        [None] * len(EDGE_CASE_TEXTS) + [1, 1],
    )
    result = scan_licences(
        with_conflicting_columns(docs).withColumn("licence", docs.doc_id), model
    )
    assert [row.licence for row in result.orderBy("doc_id").collect()] == [
        "unknown"
    ] * len(EDGE_CASE_TEXTS) + ["proprietary"] * 2
    assert_conflicting_columns_preserved(result)


def test_scan_plan_has_no_shuffle_or_python_udf(spark, model, sample_dir):
    plan = (
        scan_licences(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        keyword in plan.toString() for keyword in ("Exchange", "Python", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    assert (
        scan_licences(
            empty_docs, train_licence_model(build_training_paragraphs(empty_docs))
        ).count()
        == 0
    )


def test_sample_corpus_matches_declared_licences(spark, sample_dir, sample_texts):
    phrase_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = {
        doc_id: ",".join(
            family
            for family, phrase in phrase_by_family.items()
            if phrase.lower() in text.lower()
        )
        for doc_id, text in sample_texts.items()
    }
    assert {
        row.doc_id: row.families
        for row in document_licences(spark, sample_dir).collect()
    } == expected
