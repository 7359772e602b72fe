"""Licence notices in wordings that the classifier has not learned, and sentences that are none."""

from __future__ import annotations

from factorfold.llm import licences as found_by
from factorfold.llm.licence_families import notices

#: Made up for the test.
UNSEEN = {
    "Apache-2.0": ["# Licensed to you under the Apache License, Version 2.0 (the \"License\");",
                   "// SPDX-License-Identifier: Apache-2.0", "The code is under an Apache 2.0 licence"],
    "MIT": ["The MIT License (MIT)", "This package is open source, MIT licensed.",
            "* SPDX-License-Identifier: MIT"],
    "GPL": ["You may copy it under the GNU General Public License v2 or any later version",
            "# SPDX-License-Identifier: GPL-2.0-only"],
    "LGPL": ["The library is covered by the GNU Lesser General Public License, version 2.1"],
    "AGPL": ["The server is offered under the GNU Affero General Public License v3"],
    "BSD": ["BSD 2-Clause License", "The driver comes with a 3-clause BSD license"],
    "ISC": ["ISC License (ISC)", "/* SPDX-License-Identifier: ISC */"],
    "CC": ["Text and pictures: Creative Commons Attribution-ShareAlike 4.0", "Photos are licensed CC BY-SA 3.0"],
    "CC0": ["The data are dedicated to all under the Creative Commons Zero 1.0 licence",
            "SPDX-License-Identifier: CC0-1.0 "],
    "MPL": ["The module is covered by the Mozilla Public License 2.0"],
    "EPL": ["Eclipse Public License - v 2.0"],
    "EUPL": ["Licensed under the EUPL, Version 1.2 or later"],
    "CDDL": ["The contents are subject to the Common Development and Distribution License"],
    "Boost": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "Zlib": ["The compressor uses the zlib license"],
    "Unlicense": ["I publish all of it under the Unlicense"],
    "Artistic": ["The module may be used under the Artistic License 2.0"],
    "PostgreSQL": ["The extension has the PostgreSQL License"],
    "PSF": ["Covered by the Python Software Foundation License Version 2"],
    "OFL": ["The typeface comes with the SIL Open Font License, Version 1.1"],
    "MS-PL": ["The sample is subject to the Microsoft Public License"],
    "ODbL": ["The map data are offered under the Open Database License"],
    "AFL": ["Academic Free License version 3.0"],
    "ECL": ["Educational Community License, Version 2.0"],
    "proprietary": ["(c) 2021 The Authors, all rights reserved", "Confidential and proprietary software"],
    "unknown": ["Licensed under the terms of the Harbour Public License, version 4",
                "SPDX-License-Identifier: Lighthouse-1.0"],
}
NO_NOTICES = [
    "The MIT students released a project under the bridge.",
    "He drove without a licence for years and was fined.",
    "The public library opened a new branch in March.",
    "Mit dem Zug fahren wir in die Stadt.",
    "The museum shows open boxes and fonts from the last century.",
    "Python snakes live in warm regions.",
    "The committee discussed the terms of the European contract.",
    "You can modify the recipe and use less sugar.",
    "The attribution of the painting is disputed.",
    "It is free of charge for children under six.",
]


def test_families_of_unseen_wordings_and_false_alarms(spark):
    learned = {sentence for _, sentence in notices()}
    asked = [(family, text) for family, texts in UNSEEN.items() for text in texts]
    assert not learned & {text for _, text in asked}
    rows = asked + [(None, text) for text in NO_NOTICES]
    prose = ["The harbour was quiet and the ships lay in the morning sun, waiting for the crew",
             "Wir gehen mit den Kindern in den Garten und essen das Brot",
             "This is how the people of the valley use the water of the river"]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    corpus = spark.createDataFrame([(i, f"{prose[i % 3]} {i}") for i in range(90)], "doc_id long, text string")
    found = {r.doc_id: r.family for r in found_by.licences(docs, found_by.train(corpus)).collect()}

    wrong = {text: found.get(i) for i, (family, text) in enumerate(rows) if found.get(i) != family}
    right = {family: sum(text not in wrong for text in texts) / len(texts) for family, texts in UNSEEN.items()}
    assert not [text for text in NO_NOTICES if text in wrong], wrong
    assert min(right.values()) >= 0.5 and len(wrong) <= 2, (right, wrong)
