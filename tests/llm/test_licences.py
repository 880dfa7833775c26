"""Test licence detection on notices unseen in training. All copyright holders are fictional."""

import re

import pytest

from martwright.llm import queries
from martwright.llm.licence_notices import generate_labelled_paragraphs
from martwright.llm.licences import fit_licence_model, with_licences
from martwright.llm.tables import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tests.support import plan, rows

LICENCE_NOTICES = {
    "This library is made available under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
    'software and associated documentation\nfiles (the "Software"), to deal in it freely.': "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "FOO IS DISTRIBUTED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2 OR LATER.": "GPL",
    "Our code is released under the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "These files are licensed under the Mozilla Public License.": "MPL",
    "Figure 2 is licensed under CC BY 4.0.": "CC-BY",
    "Content is available under CC BY-SA 4.0 unless otherwise noted.": "CC-BY-SA",
    "Photos are released under Creative Commons Attribution-NonCommercial 4.0.": "CC-BY-NC",
    "The slides are licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA",
    "The data set is released under CC0 1.0 Universal.": "public-domain",
    "Copyright 2024 Madeup GmbH. Alle Rechte vorbehalten.": "proprietary",
    "(c) Nobody Inc., all rights reserved": "proprietary",
}
NON_LICENCE_TEXTS = [
    "He left MIT in 1999 and moved to Apache County.",
    "Her driving license was released by the police.",
    "The general was licensed to fly, under protest.",
    "All tables are reserved tonight.",
    "Wir gehen mit dem Hund.",
    "Bread is sold by weight, and the public likes it.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(documents(spark, [prose(n, 40) for n in range(30)]))


def test_classifies_unseen_notices_and_marks_other_text_unknown(spark, model):
    texts = [*LICENCE_NOTICES, *NON_LICENCE_TEXTS, *EDGE_CASE_TEXTS]
    assert not {text for _, text in generate_labelled_paragraphs()} & {
        *LICENCE_NOTICES,
        *NON_LICENCE_TEXTS,
    }
    detected = dict(
        rows(with_licences(documents(spark, texts), model), "text", "licence")
    )
    assert detected == dict.fromkeys(texts, "unknown") | LICENCE_NOTICES


def test_scans_every_paragraph_of_long_text(spark, model):
    filler = [f"{prose(n, 30)}." for n in range(3000)]
    text = "\n".join(
        ["All rights reserved.", *filler, "Released under the MIT License."]
    )
    (row,) = with_licences(documents(spark, [text]), model).collect()
    assert [
        (n.paragraph, n.family, n.template_share, n.confirmed) for n in row.notices
    ] == [
        (0, "proprietary", 1.0, True),
        (3001, "MIT", 1.0, True),
    ]
    assert row.licence == max(row.notices, key=lambda notice: notice.probability).family


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    docs = documents(
        spark, ["This work is licensed under the Madeup Public License, version 3."]
    )
    (row,) = with_licences(docs, model, least_chance=0.05).collect()
    assert (row.licence, [notice.confirmed for notice in row.notices]) == (
        "unknown",
        [False],
    )


def test_model_is_sparse_and_has_low_brier_score(spark, model):
    families, texts = zip(*generate_labelled_paragraphs())
    assert (
        sum(map(bool, sum(model.weights.values(), []))) < 0.3 * len(model.weights) * 17
    )
    scanned = with_licences(documents(spark, texts), model, least_chance=0)
    held_out = rows(scanned.where("crc32(text) % 5 = 0"), "doc_id", "notices")
    errors = [
        (n.probability - (n.family == families[doc_id])) ** 2
        for doc_id, (n,) in held_out
    ]
    assert sum(errors) / len(errors) < 0.03


def test_query_detects_licences_without_python_udfs_or_shuffle(spark, sample_dir):
    phrases = {
        "mit license": "MIT",
        "apache license": "Apache",
        "gnu general public": "GPL",
        "cc by-nc": "CC-BY-NC",
        "all rights reserved": "proprietary",
    }
    scanned = queries.licence_scan(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan(scanned))
    assert rows(scanned, "doc_id", "families") == [
        (
            doc_id,
            ",".join(
                sorted(
                    family
                    for phrase, family in phrases.items()
                    if phrase in text.lower()
                )
            ),
        )
        for doc_id, text in rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
