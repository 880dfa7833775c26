"""Licence names and notice text used to generate labelled paragraphs and templates."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenceFamily(NamedTuple):
    """A licence's `names` as used in notices, and `passages` from its text or standard header."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _build_gnu_family(abbreviation: str, title: str, *versions: str) -> LicenceFamily:
    prefixes = (
        f"the {title}, version ",
        f"{abbreviation}-",
        f"the GNU {abbreviation} v",
        f"{abbreviation}v",
    )
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{title} as published by the Free Software Foundation"
    )
    names = (
        f"the {title}",
        *(prefix + version for prefix in prefixes for version in versions),
    )
    return LicenceFamily(
        names, (header, f"You should have received a copy of the {title} along with")
    )


def _build_creative_commons_family(code: str, title: str) -> LicenceFamily:
    prefixes = (
        f"CC {code}",
        f"Creative Commons {title}",
        f"creativecommons.org/licenses/{code}",
    )
    versions = ("", " 3.0", " 4.0", " 4.0 International License")
    return LicenceFamily(
        tuple(prefix + version for prefix in prefixes for version in versions)
    )


# The public names of common licences, and short passages of their published texts.
LICENCE_FAMILIES = {
    "MIT": LicenceFamily(
        ("the MIT License", "MIT license", "the Expat License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenceFamily(
        (
            "the Apache License, Version 2.0",
            "Apache-2.0",
            "the Apache License",
            "Apache License 2",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS',
        ),
    ),
    "BSD": LicenceFamily(
        (
            "the BSD License",
            "BSD-3-Clause",
            "BSD-2-Clause",
            "a BSD-style license",
            "3-clause BSD",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenceFamily(
        ("the ISC License", "ISC license", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "MPL": LicenceFamily(
        (
            "the Mozilla Public License, v. 2.0",
            "the Mozilla Public License",
            "MPL-2.0",
            "MPL 1.1",
        ),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "GPL": _build_gnu_family("GPL", "GNU General Public License", "2", "3", "3.0"),
    "LGPL": _build_gnu_family(
        "LGPL", "GNU Lesser General Public License", "2.1", "3", "3.0"
    ),
    "AGPL": _build_gnu_family("AGPL", "GNU Affero General Public License", "3", "3.0"),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _build_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "the Unlicense", "the Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "proprietary": LicenceFamily(
        ("a proprietary license",),
        (
            "All rights reserved.",
            "Tous droits réservés.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}

# Sentences that apply a named licence to a work.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of {}.",
    "The project is published under {}, see COPYING for details.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)
# Boilerplate that surrounds a passage.
_CONTEXT_TEMPLATES = (
    "{}",
    "Copyright (c) 2019 The Authors. {}",
    "© 2008-2021 Example Press Ltd. {}",
    "{} Contact us for more information.",
    "Home | About | Privacy | {}",
    "Notice to the reader: {}",
    "{} Last updated in May.",
    "Photo and text by the editors. {}",
)
# Sentences that mention a licence without applying it.
_MENTION_TEMPLATES = (
    "The talk compared {} with its rivals.",
    "What is the history of {}, and who wrote it?",
    "Critics of {} say that it is hard to read.",
    "Many people have heard about {}.",
)
# Unrelated sentences that share vocabulary with licence notices.
_HARD_NEGATIVES = (
    "She studied at MIT and was released from her contract.",
    "Er kommt mit dem Zug, und alle fahren mit.",
    "The Apache helicopter flew under the bridge.",
    "Restart the Apache server after installing version 2.0.",
    "The pub is licensed under the local council's rules.",
    "You need a license to fish in the lake.",
    "The prisoner was released under the terms of the treaty.",
    "The garden is open to the general public.",
    "All seats are reserved, and all visitors have the same rights.",
    "A gnu is an antelope, and the lesser kudu is another.",
    "Please cc me on the reply by Friday.",
    "The creative team met in the commons.",
    "This work is hard, and it is not done.",
    "Version 3 of the software is available; version 4.0 is not.",
    "The public can register a domain in a minute.",
    "Permission to land was granted by the tower.",
    "The source code is in this file, and a copy is in the other.",
    "Copyright law differs between countries.",
    "Todos los días hablamos de los derechos.",
    "Tous les droits de la défense sont respectés.",
)


def generate_labelled_paragraphs() -> Iterator[tuple[str, str]]:
    """Yield (label, paragraph) pairs, where the label is a licence family or `UNKNOWN`."""
    for family, (names, passages) in LICENCE_FAMILIES.items():
        yield from (
            (family, template.format(name))
            for name in names
            for template in _GRANT_TEMPLATES
        )
        yield from (
            (family, template.format(text))
            for text in passages
            for template in _CONTEXT_TEMPLATES
        )
        yield from (
            (UNKNOWN, template.format(name))
            for name in names
            for template in _MENTION_TEMPLATES
        )
    for text in ("", *_HARD_NEGATIVES):
        yield from ((UNKNOWN, template.format(text)) for template in _CONTEXT_TEMPLATES)


def templates() -> Iterator[tuple[str, str]]:
    """Yield (family, text) pairs for the names and passages that confirm each licence family."""
    for family, (names, passages) in LICENCE_FAMILIES.items():
        yield from ((family, text.removeprefix("the ")) for text in (*names, *passages))
