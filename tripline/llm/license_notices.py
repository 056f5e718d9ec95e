"""Licence names, notices and non-granting mentions, and the synthetic training examples built from them."""

from __future__ import annotations

import random
import re

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Full names for each licence family. A standalone name is a title and counts as a licence declaration.
NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "Apache": (
        "Apache License",
        "Apache Licence",
        "Apache Software License",
        "Apache-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD Licence",
        "BSD-style license",
        "BSD 2-Clause",
        "BSD 3-Clause",
    ),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "Boost": ("Boost Software License",),
    "Artistic": ("Artistic License",),
    "GPL": ("GNU General Public License", "GNU General Public Licence"),
    "LGPL": (
        "Lesser General Public License",
        "Library General Public License",
        "GNU Lesser General Public License",
    ),
    "AGPL": ("GNU Affero General Public License",),
    "GFDL": ("GNU Free Documentation License",),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "EPL": ("Eclipse Public License",),
    "CC-BY": ("Creative Commons Attribution", "CC BY 2.0", "CC BY 4.0"),
    "CC-BY-SA": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Attribution-Share Alike",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Attribution-NoDerivs",
    ),
    "public-domain": ("CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
}
# Abbreviations, which are ambiguous outside a licensing context.
ABBREVIATIONS = {
    "GPL": ("GPL", "GNU GPL", "GPLv2", "GPLv3"),
    "LGPL": ("LGPL", "GNU LGPL", "LGPLv3"),
    "AGPL": ("AGPL", "GNU AGPL", "AGPLv3"),
    "GFDL": ("GFDL",),
    "CC-BY": ("CC BY",),
    "public-domain": ("CC0",),
}
# Short IDs that contain none of their family's names and declare a licence only within a tag.
SHORT_IDS = {
    "MIT": ("MIT", "Expat"),
    "Apache": ("Apache",),
    "BSD": ("BSD", "0BSD"),
    "ISC": ("ISC",),
    "Artistic": ("Artistic",),
    "MPL": ("MPL",),
    "EPL": ("EPL",),
}

# Standard notices in their original wording. Braces mark phrases distinctive enough to use as match templates.
_GNU_GRANT_TEMPLATE = (
    "This %s is free software; you can redistribute it and/or modify it under the terms of the GNU %s Public"
    " License as published by the Free Software Foundation; either version %s of the License, or (at your option)"
    " any later version."
)
_GNU_COPY_NOTICE_TEMPLATE = "You should have received a copy of the GNU %s Public License along with this %s; if not, write to the FSF."
NOTICES = {
    "MIT": (
        "{Permission is hereby granted, free of charge, to any person obtaining a copy} of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions:",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        "Apache License\nVersion 2.0, January 2004",
    ),
    "BSD": (
        "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided"
        " that the following conditions are met: 1. Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or {distribute this software for any purpose with or without fee is"
        " hereby granted}, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Zlib": (
        "{Permission is granted to anyone to use this software for any purpose}, including commercial applications,"
        " and to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    "Boost": (
        "Permission is hereby granted, free of charge, {to any person or organization obtaining a copy of the"
        " software and accompanying documentation} covered by this license to use, reproduce, display, distribute,"
        " execute, and transmit the Software",
    ),
    "Artistic": (
        "The intent of this document is to {state the conditions under which a Package may be copied}, such that the"
        " Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    "GPL": (
        _GNU_GRANT_TEMPLATE % ("program", "General", 2),
        _GNU_COPY_NOTICE_TEMPLATE % ("General", "program"),
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
    ),
    "LGPL": (
        _GNU_GRANT_TEMPLATE % ("library", "Lesser General", 2.1),
        _GNU_GRANT_TEMPLATE % ("program", "Library General", 2),
        _GNU_COPY_NOTICE_TEMPLATE % ("Lesser General", "library"),
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    ),
    "AGPL": (
        _GNU_GRANT_TEMPLATE % ("program", "Affero General", 3),
        _GNU_COPY_NOTICE_TEMPLATE % ("Affero General", "program"),
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
        " Documentation License, Version 1.3 or any later version published by the Free Software Foundation; with no"
        " Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " v1.0 which accompanies this distribution",
    ),
    "public-domain": (
        "This is free and unencumbered software {released into the public domain}.",
        "This work has been {dedicated to the public domain} by its author.",
        "To the extent possible under law, the author has {dedicated all copyright and related and neighboring rights}"
        " to this software to the public domain worldwide.",
        "This file {is in the public domain}.",
        "This code is hereby {placed in the public domain}; no copyright is claimed.",
    ),
    PROPRIETARY: (
        "{All rights reserved}.",
        "Copyright (c) 2015 The Company, Inc. All rights reserved.",
        "No part of this publication {may be reproduced, stored in a retrieval system}, or transmitted in any form.",
        "This material {may not be reproduced without written permission} of the publisher.",
    ),
}

_TAGS = ("SPDX-License-Identifier: {}", "License: {}", "Licence: {}", "{} licensed")
_METADATA = (
    "Name: tool, licence: {}-3.0-or-later",
    '"license": "{}-1.0-only"',
    "Author: nobody; Licence: {}",
)
_GRANTS = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "This work is licensed under a {} license.",
    "Released under the {}.",
    "This program is free software, distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "The contents of this file are subject to the {}.",
    "This project is covered by the {}.",
    "You may use, share and adapt this under {}, provided that the source is credited.",
    "We publish our data under a {} licence.",
    "Image credit: the photographer, {} 2.0",
    "Picture by someone, {} 3.0, via the photo archive",
    "The complete text of the {} can be found among the licenses of this package.",
    "Distributed under {}",
    *_TAGS[:2],
)
# Synthetic mentions that do not grant the licence: discussion, questions, negations and clauses of other licences.
_MENTIONS = (
    "The {} is popular with developers, a survey has found.",
    "Critics of the {} argue that it was badly drafted.",
    "What is the difference between the {} and other licenses?",
    "She gave a talk about the history of {} at the conference.",
    "The court ruled that the company had violated the {} for years.",
    "Should I choose the {} for my project, or would that be a mistake?",
    "This is not licensed under the {}.",
    "The pictures are not available under {}.",
    "It was never released under the {}, and is no longer distributed.",
    "You must not distribute it under the {}.",
    "Our code isn't covered by the {}.",
    "Unlike the {}, which has more conditions, these terms are short.",
    "Such terms are compatible with the {} in most cases.",
    "If that is what you want, use the {} instead of this one.",
    '"Secondary" refers to version 3 of the {}, as defined above.',
)
# Synthetic examples in which a licence abbreviation has an unrelated meaning.
_NAMESAKES = (
    "{}",
    "The {} season opens with a match in the capital.",
    "Shares of {} rose by 3 percent in 2019.",
    "He joined {} as a manager after 12 years abroad.",
    "The {} team is under pressure, and its work is late.",
    "They raised it to 900 {} the end of the year.",
)
# Hard negatives: fictional licence names and sentences that resemble a notice.
_OTHER_NAMES = (
    "Acme Community License",
    "Harbour Public License",
    "General Site Licence",
    "Harbour-1.0",
)
_HARD_NEGATIVES = (
    "She lost her driving license and had to take the test again.",
    "The restaurant is licensed to sell wine to the general public.",
    "He studied at MIT and later got a license to practise law.",
    "The director took some artistic license with the facts.",
    "You need permission to park here, as all places are reserved.",
    "The redistribution of income is a source of debate in all forms of government.",
    "The song is not in the public domain.",
    "This image was not released into the public domain.",
    "The minister said that the information is in the public domain already.",
    "Nobody knows whether the film is in the public domain.",
    "The leaked report was placed in the public domain by a newspaper.",
    "The treaty left all rights reserved to the states untouched.",
    'The phrase "all rights reserved" no longer has any legal meaning.',
    "Please cc by email any person who needs a copy of the licence.",
    "The law protects the rights of all, and creative work in the commons.",
)
_VERSIONS = (
    "",
    "",
    "",
    ", version 2",
    " 4.0",
    ", Version 2.0",
    " 3.0 International",
    " v3",
    "\nVersion 1.1",
)
_CONTEXT_TEMPLATES = (
    "{}",
    "{}",
    "Copyright (c) 2019 The Authors. {}",
    "{} See the file that came with it for details.",
    "Home\nAbout us\n{}\nContact",
    "This is a report on the work of the year, which was written by all of us and has been read by many. {}",
    "{} It is provided as is and without warranty, to be used at your own risk.",
    "If you have questions, or find that something does not work, they are happy to help. {} Thanks for reading!",
)


def _build_tag_examples() -> dict[str, list[str]]:
    return {
        family: [tag.format(short_id) for short_id in ids for tag in _TAGS]
        for family, ids in SHORT_IDS.items()
    }


def _flatten_examples(*tables: dict) -> list[tuple[str, str]]:
    return [
        (family, text)
        for table in tables
        for family, texts in table.items()
        for text in texts
    ]


def _cores() -> list[tuple[str, str]]:
    return [
        (family, text.split("{")[1].split("}")[0])
        for family, text in _flatten_examples(NOTICES)
        if "{" in text
    ]


def templates() -> list[tuple[str, str]]:
    """Return all (family, text) templates used to confirm a prediction."""
    return _flatten_examples(NAMES, ABBREVIATIONS, _build_tag_examples()) + _cores()


def build_training_examples() -> list[tuple[str, str]]:
    """Generate labelled paragraphs as (family, text) pairs.

    Every licence name appears at least as often without a grant as with one.
    """
    rng = random.Random(0)

    def add_version(name: str) -> str:
        return name + rng.choice(_VERSIONS)

    def add_line_breaks(text: str) -> str:
        break_probability = rng.choice([0, 0, 0.3])
        return re.sub(
            " ", lambda _: "\n" if rng.random() < break_probability else " ", text
        )

    def build_random_mention(name: str) -> str:
        before, after = (
            rng.sample(filler_words, count)
            for count in rng.choice([(0, 4), (4, 0), (2, 2), (3, 5)])
        )
        return " ".join(
            [*before, rng.choice(["the ", ""]) + name, *after]
        ) + rng.choice("..?")

    filler_words = sorted(
        set(
            re.findall(
                r"\b(?!licen|under)[a-z]+", " ".join(_NAMESAKES + _HARD_NEGATIVES)
            )
        )
    )
    names = _flatten_examples(NAMES, ABBREVIATIONS, {UNKNOWN: _OTHER_NAMES})
    notices = [
        (family, text.replace("{", "").replace("}", ""))
        for family, text in _flatten_examples(NOTICES)
    ]
    base_examples = [
        *(
            (family, fmt.format(add_version(name)))
            for family, name in names
            for fmt in rng.sample(_GRANTS, 11)
        ),
        *(
            (family, f"\n{title}\n")
            for family, name in _flatten_examples(NAMES)
            for title in (name, name, add_version(name))
        ),
        *(
            (family, fmt.format(name))
            for family, name in _flatten_examples(ABBREVIATIONS, SHORT_IDS)
            for fmt in _METADATA
        ),
        *((UNKNOWN, build_random_mention(name)) for _, name in 6 * names),
        *(
            5 * notices
            + 3 * _cores()
            + 3 * _flatten_examples(_build_tag_examples(), {UNKNOWN: _HARD_NEGATIVES})
        ),
        *(
            (UNKNOWN, fmt.format(add_version(name)))
            for _, name in names
            for fmt in rng.sample(_MENTIONS, 9)
        ),
        *(
            (UNKNOWN, fmt.format(name))
            for _, name in _flatten_examples(ABBREVIATIONS, SHORT_IDS)
            for fmt in _NAMESAKES
        ),
    ]
    return [
        (family, rng.choice(_CONTEXT_TEMPLATES).format(add_line_breaks(text)))
        for family, text in base_examples
    ]
