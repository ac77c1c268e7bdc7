"""Built-in catalogue of standard licence texts, headers and one-line notices."""

from collections.abc import Iterator
from importlib import resources
from itertools import product

# Maps each SPDX identifier to the aliases used in licence notices.
LICENCE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-clause BSD", "New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "ISC": [],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}
# Phrases that precede the licence name in a notice.
NOTICE_PREFIXES = (
    "SPDX-License-Identifier:",
    "License:",
    "Licensed under",
    "Licensed under the terms of",
    "Released under",
    "Distributed under",
    "Distributed under the terms of",
    "Available under",
    "This work is licensed under",
    "This file is licensed under",
    "This project is licensed under",
    "This software is released under",
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(licence_id, text)`` for every known variant of a notice or licence text."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for licence_id, aliases in LICENCE_NAMES.items():
        titles = [
            f"{article}{name}{suffix}"
            for name in (licence_id, *aliases)
            for article, suffix in product(("", "the ", "a "), ("", " License"))
        ]
        for prefix, title in product(NOTICE_PREFIXES, titles):
            yield licence_id, f"{prefix} {title}"

        file = resources.files(__name__).joinpath(f"{licence_id}.txt")
        if file.is_file():
            body = file.read_text(encoding="utf-8")
            yield from ((licence_id, f"{title}\n\n{body}") for title in ("", *titles))
