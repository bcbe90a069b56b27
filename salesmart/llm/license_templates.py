"""Templates for detecting licence declarations in text."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a licence notice. Matching ignores case, punctuation and line breaks."""

    license: str
    category: str
    text: str


# The code, version, terms and category of each Creative Commons licence. Version 4.0 renamed one of the terms.
_CREATIVE_COMMONS = [
    (
        code,
        version,
        terms.format("NoDerivatives" if version == "4.0" else "NoDerivs"),
        category,
    )
    for version in ("4.0", "3.0", "2.5", "2.0")
    for code, terms, category in [
        ("BY", "Attribution", "permissive"),
        ("BY-SA", "Attribution-ShareAlike", "copyleft"),
        ("BY-ND", "Attribution-{}", "no_derivatives"),
        ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-{}", "non_commercial"),
    ]
]

# Each licence's SPDX identifier, category, and aliases used in one-line notices.
_LICENSES = [
    ("CC0-1.0", "public_domain", ["CC0 1.0", "the Creative Commons Zero license"]),
    ("Unlicense", "public_domain", ["the Unlicense"]),
    ("MIT", "permissive", ["the MIT License"]),
    ("ISC", "permissive", ["the ISC License"]),
    (
        "Apache-2.0",
        "permissive",
        ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    ),
    ("BSD-2-Clause", "permissive", ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", ["the BSD 3-Clause License"]),
    ("MPL-2.0", "copyleft", ["the Mozilla Public License 2.0"]),
    ("GPL-2.0", "copyleft", ["the GNU General Public License, version 2", "the GPLv2"]),
    ("GPL-3.0", "copyleft", ["the GNU General Public License, version 3", "the GPLv3"]),
    (
        "LGPL-2.1",
        "copyleft",
        ["the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"],
    ),
    (
        "LGPL-3.0",
        "copyleft",
        ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    ),
    (
        "AGPL-3.0",
        "copyleft",
        ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    ),
    *(
        (
            f"CC-{code}-{version}",
            category,
            [f"CC {code} {version}", f"a Creative Commons {terms} {version}"],
        )
        for code, version, terms, category in _CREATIVE_COMMONS
    ),
    ("LicenseRef-All-Rights-Reserved", "proprietary", []),
]
_DECLARATION_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

# Standard grant text, file header or deed URL for each licence.
_PASSAGES = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    **{
        f"CC-{code}-{version}": f"creativecommons.org/licenses/{code}/{version}"
        for code, version, *_ in _CREATIVE_COMMONS
    },
}

TEMPLATES = tuple(
    LicenseTemplate(identifier, category, text)
    for identifier, category, aliases in _LICENSES
    for text in [
        f"SPDX-License-Identifier: {identifier}",
        *(f"{prefix} {alias}" for prefix in _DECLARATION_PREFIXES for alias in aliases),
        _PASSAGES.get(identifier),
    ]
    if text
)
