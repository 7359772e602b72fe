"""Licence families with their names and customary notices, and the sentences a classifier learns from."""

from __future__ import annotations

from typing import NamedTuple


class Family(NamedTuple):
    """Short identifiers, full names and sentences of a licence family."""

    ids: tuple[str, ...] = ()
    titles: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()


FAMILIES = {
    "Apache-2.0": Family(("Apache-2.0",), ("Apache License", "Apache Software License"), (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an \"AS IS\" BASIS")),
    "MIT": Family(("MIT",), ("MIT License",), (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so")),
    "GPL": Family(("GPL-3.0-only", "GPL-2.0-or-later", "GPLv3"), ("GNU General Public License", "GNU GPL"), (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License")),
    "LGPL": Family(("LGPL-2.1-or-later", "LGPL-3.0-only"), ("GNU Lesser General Public License", "GNU LGPL"), (
        "This library is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU Lesser General Public License",)),
    "AGPL": Family(("AGPL-3.0-only", "AGPL-3.0-or-later"), ("GNU Affero General Public License", "GNU AGPL"), (
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU Affero General Public License",)),
    "BSD": Family(("BSD-2-Clause", "BSD-3-Clause"), ("BSD License", "BSD-style license"), (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software")),
    "ISC": Family(("ISC",), ("ISC License",), (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",)),
    "CC": Family(("CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC BY-ND 4.0"),
                 ("Creative Commons Attribution", "Creative Commons License")),
    "CC0": Family(("CC0-1.0", "CC0"), ("Creative Commons Zero", "CC0 1.0 Universal"), (
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work",)),
    "MPL": Family(("MPL-2.0",), ("Mozilla Public License",), (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",)),
    "EPL": Family(("EPL-2.0", "EPL-1.0"), ("Eclipse Public License",), (
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",)),
    "EUPL": Family(("EUPL-1.2",), ("European Union Public Licence",)),
    "CDDL": Family(("CDDL-1.0",), ("Common Development and Distribution License",)),
    "Boost": Family(("BSL-1.0",), ("Boost Software License",)),
    "Zlib": Family(("Zlib",), ("zlib License", "zlib/libpng License"), (
        "Altered source versions must be plainly marked as such, and must not be misrepresented as "
        "being the original software",)),
    "Unlicense": Family(("Unlicense",), ("The Unlicense",), (
        "This is free and unencumbered software released into the public domain",)),
    "Artistic": Family(("Artistic-2.0",), ("Artistic License",)),
    "PostgreSQL": Family(("PostgreSQL",), ("PostgreSQL License",)),
    "PSF": Family(("PSF-2.0", "Python-2.0"), ("Python Software Foundation License", "PSF License")),
    "OFL": Family(("OFL-1.1",), ("SIL Open Font License",)),
    "MS-PL": Family(("MS-PL",), ("Microsoft Public License",)),
    "ODbL": Family(("ODbL-1.0",), ("Open Database License",)),
    "AFL": Family(("AFL-3.0",), ("Academic Free License",)),
    "ECL": Family(("ECL-2.0",), ("Educational Community License",)),
    "proprietary": Family(texts=(
        "All rights reserved.", "Copyright. All rights reserved.",
        "Unauthorized copying of this file is strictly prohibited",
        "This software is proprietary and confidential")),
}

#: Sentences that name a licence by its identifier or full name.
BY_ID = ("SPDX-License-Identifier: {}", "Licensed under {}.", "License: {}", "Released under the {} license",
         "The code is {} licensed")
BY_TITLE = ("{}", "Licensed under the {}", "Released under the {}.", "This project is available under the {}",
            "Distributed under the terms of the {}", "See the {} for more details.",
            "Use of this source code is governed by a {}", "This work is licensed under a {}")

#: Sentences made up for training: words of licensing that grant nothing.
ORDINARY = (
    "She has held a driving licence since May and sold her old car",
    "The town granted permission to build a school on the site",
    "The band released the album under a new name",
    "A copy of the book was distributed to all students free of charge",
    "The software runs on most computers and is used by the public",
    "The general spoke in public about the terms of the agreement",
    "Apache helicopters flew over the city in the morning",
    "Students of the MIT built the machine and released a film about it",
    "Mit dieser Software arbeiten wir in der Schule",
    "The project was finished under the direction of the university",
    "Human rights are not reserved for the few",
    "The eclipse was seen by the whole European Union",
    "He modified the source of the river on his map",
    "The following conditions are common in the cold months",
    "An artistic program with open doors for the community",
    "The restaurant lost its license to sell beer",
)


def notices() -> list[tuple[str, str]]:
    """(family, sentence) for all families, each name in every sentence that suits it.

    Long sentences come in halves too, since headers wrap them.
    """
    found = []
    for name, family in FAMILIES.items():
        found += [(name, form.format(i)) for i in family.ids for form in BY_ID]
        found += [(name, form.format(t)) for t in family.titles for form in BY_TITLE]
        for text in family.texts:
            words = text.split()
            half = len(words) // 2
            halves = [" ".join(words[:half]), " ".join(words[half:])] if half > 5 else []
            found += [(name, piece) for piece in (text, *halves)]
    return found
