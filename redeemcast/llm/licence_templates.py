"""Text templates used to detect well-known licences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A reference text for a licence. `licence` is the SPDX identifier, if one exists."""

    licence: str
    category: str
    text: str


# Category -> licence identifier -> alternative names used in notices.
_LICENCE_NAMES_BY_CATEGORY = {
    "public-domain": {
        "CC0-1.0": ["CC0", "the Creative Commons Zero"],
        "Unlicense": ["the Unlicense"],
    },
    "permissive": {
        "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
        "Artistic-1.0": ["the Artistic License 1.0"],
        "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
        "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
        "BSL-1.0": ["the Boost Software License, Version 1.0"],
        "ISC": ["the ISC License"],
        "MIT": ["the MIT License"],
    },
    "copyleft": {
        "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
        "EPL-2.0": ["the Eclipse Public License 2.0"],
        "GFDL": ["the GNU Free Documentation License"],
        "GFDL-1.2": ["the GNU Free Documentation License, version 1.2"],
        "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
        "GPL": ["the GNU General Public License", "the GPL"],
        "GPL-1.0": ["the GNU General Public License, version 1", "the GPLv1"],
        "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
        "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
        "LGPL": ["the GNU Lesser General Public License", "the LGPL"],
        "LGPL-2.0": ["the GNU Library General Public License, version 2", "the LGPLv2"],
        "LGPL-2.1": [
            "the GNU Lesser General Public License, version 2.1",
            "the LGPLv2.1",
        ],
        "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
        "MPL-1.1": ["the Mozilla Public License, version 1.1"],
        "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    },
}
# Creative Commons licence identifier -> (category, full name).
_CC_LICENCES = {
    "CC-BY": ("permissive", "Attribution"),
    "CC-BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "CC-BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "CC-BY-NC": ("restricted", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
# Keep prefixes short so that a prefix alone never scores close to a full notice.
_NOTICE_PREFIXES = ("Licensed under", "Released under")

# Grant clauses from the licence texts and their standard file headers.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GRANTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "GPL-1.0": _GNU_HEADER.format("General", "1"),
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.0": _GNU_HEADER.format("Library General", "2"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1
        (the "License"); you may not use this file except in compliance with the License. You may
        obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

# Opening passages of the full licence texts.
_GNU_TITLE = (
    "GNU {} License Version {}, {} Copyright (C) {} Free Software Foundation, Inc."
)
_CC_PREAMBLE = """By exercising the Licensed Rights (defined below), You accept and agree to be
    bound by the terms and conditions of this Creative Commons {} 4.0 International Public
    License"""
_PREAMBLES = {
    "AGPL-3.0": _GNU_TITLE.format(
        "Affero General Public", "3", "19 November 2007", "2007"
    ),
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ Terms
        and conditions for use, reproduction, and distribution""",
    "Artistic-1.0": """The intent of this document is to state the conditions under which a Package
        may be copied, such that the Copyright Holder maintains some semblance of artistic control
        over the development of the package""",
    "BSL-1.0": """Boost Software License - Version 1.0 - August 17th, 2003 Permission is hereby
        granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license""",
    "CC0-1.0": """The laws of most jurisdictions throughout the world automatically confer exclusive
        Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each
        and all, an "owner") of an original work of authorship and/or a database""",
    "EPL-2.0": """Eclipse Public License - v 2.0 The accompanying program is provided under the
        terms of this Eclipse Public License ("Agreement").""",
    "GFDL-1.2": _GNU_TITLE.format(
        "Free Documentation", "1.2", "November 2002", "2000, 2001, 2002"
    ),
    "GFDL-1.3": _GNU_TITLE.format(
        "Free Documentation", "1.3", "3 November 2008", "2000, 2001, 2002, 2007, 2008"
    ),
    "GPL-1.0": _GNU_TITLE.format("General Public", "1", "February 1989", "1989"),
    "GPL-2.0": _GNU_TITLE.format("General Public", "2", "June 1991", "1989, 1991"),
    "GPL-3.0": _GNU_TITLE.format("General Public", "3", "29 June 2007", "2007"),
    "LGPL-2.0": _GNU_TITLE.format("Library General Public", "2", "June 1991", "1991"),
    "LGPL-2.1": _GNU_TITLE.format(
        "Lesser General Public", "2.1", "February 1999", "1991, 1999"
    ),
    "LGPL-3.0": _GNU_TITLE.format("Lesser General Public", "3", "29 June 2007", "2007"),
    "MPL-2.0": """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each
        individual or legal entity that creates, contributes to the creation of, or owns Covered
        Software.""",
    **{
        f"{name}-4.0": _CC_PREAMBLE.format(terms)
        for name, (_, terms) in _CC_LICENCES.items()
    },
}


def _iter_licences() -> Iterator[tuple[str, str, list[str]]]:
    for category, licences in _LICENCE_NAMES_BY_CATEGORY.items():
        for licence, names in licences.items():
            yield licence, category, names
    for licence, (category, terms) in _CC_LICENCES.items():
        yield licence, category, [
            f"a Creative Commons {terms}",
            f"the Creative Commons {terms}",
        ]
        yield f"{licence}-4.0", category, [f"a Creative Commons {terms} 4.0"]


def _iter_templates() -> Iterator[LicenceTemplate]:
    yield LicenceTemplate("All-Rights-Reserved", "restricted", "All rights reserved.")
    for licence, category, names in _iter_licences():
        texts = [
            f"{prefix} {name}"
            for prefix in _NOTICE_PREFIXES
            for name in (licence, *names)
        ]
        texts.append(f"SPDX-License-Identifier: {licence}")
        texts += [
            passages[licence]
            for passages in (_GRANTS, _PREAMBLES)
            if licence in passages
        ]
        yield from (LicenceTemplate(licence, category, text) for text in texts)


TEMPLATES = tuple(_iter_templates())
