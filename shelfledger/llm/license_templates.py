"""Text templates for common license notices, by SPDX identifier."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "non-commercial", "reserved")


@dataclass(frozen=True)
class LicenseTemplate:
    """One notice text for a license, and the category of ``terms`` it grants."""

    license: str
    terms: str
    text: str


# SPDX identifier, terms, and the license names used in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", "the MIT License"),
    ("ISC", "permissive", "the ISC License"),
    (
        "Apache-2.0",
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, version 2.0"),
    (
        "GPL-2.0",
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    ("LGPL-2.1", "copyleft", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "copyleft", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "copyleft", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "public-domain", "CC0 1.0"),
    ("CC-BY-4.0", "permissive", "CC BY 4.0", "a Creative Commons Attribution 4.0"),
    (
        "CC-BY-SA-3.0",
        "copyleft",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 3.0",
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ),
    (
        "CC-BY-NC-4.0",
        "non-commercial",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    ("CC-BY-NC-SA-4.0", "non-commercial", "CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "reserved", "CC BY-ND 4.0"),
    ("CC-BY-NC-ND-4.0", "reserved", "CC BY-NC-ND 4.0"),
)

_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

# Grant clauses and standard file headers, as published in the licenses.
_PARAGRAPH_TEMPLATES = (
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software.",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    *[
        LicenseTemplate(
            spdx_id, "copyleft", _GPL_HEADER.format(name=name, version=version)
        )
        for spdx_id, name, version in (
            ("GPL-2.0", "General Public License", "2"),
            ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        )
    ],
)

TEMPLATES = (
    *[
        LicenseTemplate(spdx_id, terms, f"under {name}")
        for spdx_id, terms, *names in _LICENSE_NAMES
        for name in names
    ],
    *_PARAGRAPH_TEMPLATES,
)

# A text block is scanned if any of its words starts with one of these prefixes.
LICENSE_KEYWORDS = (
    "licen",
    "permission",
    "reserved",
    "redistribut",
    "unencumbered",
    "commons",
    "gpl",
    "cc",
)

# Adding or removing one of these words, or any version number, changes or negates the license.
DISTINGUISHING_WORDS = frozenset(
    "not no never non cannot mit isc apache bsd mozilla gnu gpl lesser affero cc nc nd sa "
    "noncommercial noderivatives sharealike".split()
)
NEGATIONS = frozenset("not no never nor".split())
