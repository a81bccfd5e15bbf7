"""Supported licence families and synthetic training data for the licence classifier."""

import random
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenceFamily(NamedTuple):
    """The names used to cite a licence family, and the standard wording of its notices or licence texts."""

    names: tuple[str, ...]
    wordings: tuple[str, ...] = ()


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    formats = (
        "CC {short}",
        "Creative Commons {long}",
        "creativecommons.org/licenses/{short}",
    )
    return LicenceFamily(
        tuple(
            fmt.format(short=short, long=long)
            for short, long in variants
            for fmt in formats
        )
    )


def _build_gnu_family(qualifier: str, acronym: str, *versions: str) -> LicenceFamily:
    full_name = " ".join(f"GNU {qualifier} General Public License".split())
    versioned_names = (
        f"{acronym}{suffix}"
        for version in versions
        for suffix in (f"-{version}", f"v{version[0]} license")
    )
    wording = (
        f"you can redistribute it and/or modify it under the terms of the {full_name}"
    )
    return LicenceFamily(
        (full_name, f"GNU {acronym}", f"{acronym} license", *versioned_names),
        (wording,),
    )


# Names, SPDX identifiers and the characteristic sentences of the published licence texts.
FAMILIES = {
    "agpl": _build_gnu_family("Affero", "AGPL", "3.0"),
    "apache": LicenceFamily(
        (
            "Apache License",
            "Apache-2.0",
            "Apache Software License",
            "apache.org/licenses/LICENSE-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
        ),
    ),
    "bsd": LicenceFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
        ),
    ),
    "cc-by": _build_creative_commons_family(
        *(
            (f"BY {suffix}", f"Attribution {suffix}")
            for suffix in ("2.0", "3.0", "4.0", "License")
        )
    ),
    "cc-by-nc": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "cc-by-nd": _build_creative_commons_family(
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs")
    ),
    "cc-by-sa": _build_creative_commons_family(
        ("BY-SA", "Attribution-ShareAlike"), ("BY-SA", "Attribution-Share Alike")
    ),
    "epl": LicenceFamily(("Eclipse Public License", "EPL-1.0", "EPL-2.0")),
    "gfdl": LicenceFamily(("GNU Free Documentation License", "GFDL-1.3", "GNU FDL")),
    "gpl": _build_gnu_family("", "GPL", "2.0", "3.0"),
    "isc": LicenceFamily(
        ("ISC License", "License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "lgpl": _build_gnu_family("Lesser", "LGPL", "2.1", "3.0"),
    "mit": LicenceFamily(
        (
            "MIT License",
            "License-Identifier: MIT",
            "opensource.org/licenses/MIT",
            "Expat License",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
        ),
    ),
    "mpl": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0", "MPL-1.1"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenceFamily(
        (
            "CC0 1.0",
            "CC0 license",
            "Creative Commons Zero",
            "License-Identifier: Unlicense",
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}

# Templates for citing a licence, and version suffixes that may follow its name.
_CITATION_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
)
_VERSIONS = (
    "",
    "",
    " 4.0",
    " 3.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
    " v2 or later",
)

# Hard negatives, labelled unknown: unsupported licences, and ordinary prose that shares vocabulary with notices.
_OTHER_LICENCES = (
    "Academic Free License",
    "Artistic License",
    "Boost Software License",
    "Business Source License",
    "European Union Public License",
    "Microsoft Public License",
    "Open Database License",
    "Server Side Public License",
    "SIL Open Font License",
    "same terms as the original",
)
_NON_LICENCE_TEXTS = (
    "You need a driving license to rent a car, and it must be valid for the whole trip.",
    "The pub is licensed under the laws of the county to serve drinks to the general public.",
    "She studied at MIT and later worked on the Apache web server and on Mozilla Firefox.",
    "The gnu is a large antelope, and the lesser kudu a smaller one.",
    "All seats are reserved, and the rights of the passengers are set out below.",
    "Version 2.0 of the software was released under great pressure, and version 3 followed.",
    "The House of Commons debated the creative industries and the attribution of blame.",
    "Permission to land is granted free of charge to any person in distress.",
    "A total eclipse draws the public, and the domain of astronomy is dedicated to it.",
    "Please copy this file, modify the source and send it by mail with me in CC.",
    "BSD systems ship with documentation and with a name server from ISC.",
    "Copyright 2019 The Authors.",
    "Alle Bürger haben die gleichen Rechte, Irrtum vorbehalten.",
    "Tous les billets sont réservés, et les droits de douane sont payés.",
    "Todos los asientos están reservados para la charla sobre los derechos humanos.",
)


def templates() -> list[tuple[str, str]]:
    """Return the sorted, distinct (family, text) pairs used to confirm predictions."""
    return sorted(
        {
            (name, text)
            for name, family in FAMILIES.items()
            for text in family.names + family.wordings
        }
    )


def generate_labelled_paragraphs(
    per_family: int = 120, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (family, paragraph) examples that embed a notice in filler text, plus a third as many labelled unknown."""
    rng = random.Random(seed)

    def sample_citation(names: tuple[str, ...]) -> str:
        return rng.choice(_CITATION_TEMPLATES).format(
            rng.choice(names) + rng.choice(_VERSIONS)
        )

    def sample_filler() -> str:
        words = rng.choice(_NON_LICENCE_TEXTS).split()
        start, end = sorted(rng.sample(range(len(words) + 1), 2))
        return " ".join(words[start:end])

    def add_filler(notice: str) -> str:
        return " ".join(
            [
                *(sample_filler() for _ in range(rng.randrange(2))),
                notice,
                sample_filler() * rng.randrange(2),
            ]
        )

    for name, family in FAMILIES.items():
        for _ in range(per_family):
            use_wording = family.wordings and (not family.names or rng.random() < 0.25)
            notice = (
                rng.choice(family.wordings)
                if use_wording
                else sample_citation(family.names)
            )
            # Open licence notices often follow "All rights reserved"; the licence grant determines the label.
            yield name, add_filler(
                f"All rights reserved. {notice}" if rng.random() < 0.1 else notice
            )
        for _ in range(per_family // 6):
            yield UNKNOWN, add_filler(sample_citation(_OTHER_LICENCES))
            yield UNKNOWN, add_filler(sample_filler())
