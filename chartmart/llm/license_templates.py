"""Public wordings by which texts name or grant a licence, and full licence texts.

The full texts are in the folder ``licenses``, one file for each identifier.  Their
paragraphs are templates of their own, so that a part of a licence is known, too."""

from __future__ import annotations

import re
from collections import defaultdict
from importlib.resources import files

#: Notices that name a licence: identifier and wording.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1."),
    ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]

#: Creative Commons notices differ only in terms and version.
NOTICES += [
    (f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}.")
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
]

_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NOTICES += [
    (f"CC-{terms}-{version}", f"licensed under a Creative Commons {name} {version} {kind} License.")
    for terms, name in _CC_TERMS.items()
    for version, kind in (("3.0", "Unported"), ("4.0", "International"))
]
#: Many notices name no version.
NOTICES += [(f"CC-{terms}", f"licensed under a Creative Commons {name} License.") for terms, name in _CC_TERMS.items()]

#: Headers of source files under the GNU licences.
NOTICES += [
    (
        f"{short}-{version}",
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General "
        f"Public License as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the "
        "License, or (at your option) any later version.",
    )
    for short, name, version, work in (
        ("GPL", "", "2.0", "program"),
        ("GPL", "", "3.0", "program"),
        ("LGPL", "Lesser", "2.1", "library"),
        ("LGPL", "Lesser", "3.0", "library"),
        ("AGPL", "Affero", "3.0", "program"),
    )
]

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_2 = (
    f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

_MIT_0 = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so"
)

#: Paragraphs that grant a licence in full.
GRANTS = [
    ("MIT-0", f"{_MIT_0}."),
    ("MIT", f"{_MIT_0}, subject to the following conditions:"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    (
        "BSD-3-Clause",
        f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
]


def full_texts(least_words: int = 12) -> list[tuple[str, str]]:
    """The paragraphs of all full licence texts.

    A paragraph that several licences have tells none of them, and shorter ones, mostly
    headings, also stand in other texts."""
    owners = defaultdict(set)
    for file in files(__package__).joinpath("licenses").iterdir():
        for paragraph in re.split(r"\n\s*\n", file.read_text("utf-8")):
            words = re.findall(r"[^\W_]+", paragraph.lower())
            if len(words) >= least_words:
                owners[" ".join(words)].add(file.name.removesuffix(".txt"))
    return sorted((*names, words) for words, names in owners.items() if len(names) == 1)


TEMPLATES = NOTICES + GRANTS + full_texts()
#: Tags by which source files name their licence.
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES})]
