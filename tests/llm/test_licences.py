import re

import numpy as np
import pytest

from signalyard.llm.licences.model import generate_builtin_examples, fit_licence_model
from signalyard.llm.licences.notices import UNKNOWN, generate_labelled_paragraphs
from signalyard.llm.licences.scan import find_notices, licences_by_document
from signalyard.llm.queries import read_table
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import make_df, get_physical_plan, collect_rows

# Synthetic test cases whose wording does not appear in the training examples.
NOTICES = {
    "You may use my library according to the MIT licence, as long as you keep this notice.": "mit",
    "// Permission is hereby granted, free of charge, to any person\n// obtaining a copy of this software and\n"
    "// associated documentation files (the Software), to deal in it without restriction": "mit",
    "Copyright 2021 Acme. All rights reserved. Provided under the Apache License 2.0.": "apache",
    "SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "See the GNU Lesser General Public License for more details.": "lgpl",
    "You should have received a copy of the GNU Affero General Public License along with it.": "agpl",
    "You should have received a copy of the GNU General Public License along with it.": "gpl",
    "Photo by a reader, CC BY-SA 2.0, cropped": "cc-by-sa",
    "Except where noted, content here has a Creative Commons Attribution 4.0 International licence.": "cc-by",
    "Slides: CC BY-NC-SA 4.0": "cc-by-nc",
    "© 2020 Acme Ltd. All Rights Reserved.": "proprietary",
    "The font comes under the Ubuntu Font License, version 1.0.": UNKNOWN,
    "Licensed under the Common Development and Distribution License.": UNKNOWN,
    "His fishing licence ran out, so he walked along the river instead.": UNKNOWN,
    "Apache helicopters flew over the MIT campus.": UNKNOWN,
    "Wir fahren mit dem Zug, und alle Plätze sind frei.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(generate_builtin_examples(spark))


def test_classifies_unseen_notices_and_labels_other_text_unknown(spark, model):
    docs = make_df(spark, DOCS_SCHEMA, enumerate(NOTICES))
    actual = collect_rows(
        licences_by_document(docs, find_notices(docs, model)), "doc_id", "licence"
    )
    assert dict(zip(NOTICES, (licence for _, licence in actual))) == NOTICES


def test_sparse_model_is_accurate_and_calibrated_on_held_out_paragraphs(spark, model):
    examples = sorted(
        set(generate_labelled_paragraphs(per_family=40, seed=1))
        - set(generate_labelled_paragraphs())
    )
    notices = find_notices(
        make_df(spark, DOCS_SCHEMA, enumerate(text for _, text in examples)), model
    )
    predictions = collect_rows(notices, "doc_id", "family", "probability")
    outcomes = [
        (examples[doc_id][0] == family, probability)
        for doc_id, family, probability in predictions
    ]
    accuracy, confidence = np.mean(outcomes, axis=0)
    assert accuracy > 0.97 and abs(accuracy - confidence) < 0.02
    assert accuracy * len(outcomes) > 0.97 * sum(
        family != UNKNOWN for family, _ in examples
    )
    assert len(model.weights) < 1000


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "Released under the MIT License.")])
    notices = find_notices(
        docs, model, templates=[("mit", "released under the other terms")]
    )
    assert collect_rows(notices, "family", "similarity", "confirmed") == [
        ("mit", 0.5, False)
    ]
    assert collect_rows(licences_by_document(docs, notices)) == [
        (1, UNKNOWN, None, [], 0, 1)
    ]


def test_handles_edge_case_documents(spark, model):
    dual_licence_text = f"Released under the MIT License.\n{generate_text(1, 200_000)}\n\nLicensed under CC BY-NC 4.0."
    rows = [
        (1, None),
        (2, ""),
        (3, dual_licence_text),
        (3, dual_licence_text),
        (None, "All rights reserved."),
    ]
    docs = make_df(
        spark, f"{DOCS_SCHEMA}, family string", [(*row, "clash") for row in rows]
    )
    actual = collect_rows(
        licences_by_document(docs, find_notices(docs, model)),
        "doc_id",
        "licences",
        "n_confirmed",
    )
    assert actual == [
        (None, ["proprietary"], 1),
        (1, [], 0),
        (2, [], 0),
        (3, ["cc-by-nc", "mit"], 2),
    ]
    assert collect_rows(find_notices(docs.limit(0), model)) == []
    assert collect_rows(find_notices(docs, fit_licence_model(docs.limit(0)))) == []


def test_detects_sample_corpus_notices_without_python_udfs(spark, model, sample_data):
    phrases = {
        "apache": "Licensed under the Apache License",
        "cc-by-nc": "Licensed under CC BY-NC",
        "gpl": "under the GNU General Public License",
        "mit": "Released under the MIT License",
        "proprietary": "All rights reserved",
    }
    docs = read_table(spark, str(sample_data / "sf0.1"), "documents")
    result = licences_by_document(docs, find_notices(docs, model))
    texts = collect_rows(docs, "doc_id", "text")
    expected = [
        (doc_id, [family for family, phrase in phrases.items() if phrase in text])
        for doc_id, text in texts
    ]
    assert collect_rows(result, "doc_id", "licences") == expected
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(result))
