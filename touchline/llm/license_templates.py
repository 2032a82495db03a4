"""Text templates for detecting common licenses: short statements, standard notices and operative terms."""

from pathlib import Path

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Words that identify a license. If a template contains one, a text must also contain it to match.
LICENSE_NAME_WORDS = frozenset(
    "mozilla eclipse boost general lesser library affero noncommercial sharealike noderivatives noderivs".split()
)

# GNU licenses as SPDX identifier -> (title, version, date), followed by their standard notice.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public", "1", "February 1989"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation", "1.3", "3 November 2008"),
}
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)

# Creative Commons condition codes with their full names, followed by the naming used in each version.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {
    "3.0": ("Unported", "NoDerivs"),
    "4.0": ("International", "NoDerivatives"),
}

# Common names of each license, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "Apache-1.1": ["the Apache Software License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "EPL-1.0": ["the Eclipse Public License v1.0"],
    "EPL-2.0": ["the Eclipse Public License v2.0"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    **{
        spdx: [
            f"the GNU {title} License, version {version}",
            f"the GNU {spdx.split('-')[0]} v{version}",
        ]
        for spdx, (title, version, _) in _GNU_LICENSES.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"a Creative Commons {full_name.replace('NoDerivatives', no_derivs_label)} {version} {edition} License",
        ]
        for code, full_name in _CC_CONDITIONS.items()
        for version, (edition, no_derivs_label) in _CC_VERSIONS.items()
    },
    "Unlicense": ["the Unlicense"],
}
_STATEMENTS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# The operative terms or the standard header of the other licenses.
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_LICENSE_TERMS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": (
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Clauses that follow the operative terms in the full text of the short licenses.
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_CLOSING_CLAUSES = {
    "MIT": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        'portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
        "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
        "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *[
        (spdx, fmt.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for fmt in _STATEMENTS
    ],
    *[
        (spdx, name.split(" ", 1)[1])
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        if "License" in name
    ],
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES],
    *[
        (spdx, _GNU_NOTICE.format(*metadata))
        for spdx, metadata in _GNU_LICENSES.items()
        if "GPL" in spdx
    ],
    *[
        (spdx, "GNU {} License Version {}, {}".format(*metadata))
        for spdx, metadata in _GNU_LICENSES.items()
    ],
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *_LICENSE_TERMS.items(),
    *[
        (spdx, f"{_LICENSE_TERMS[spdx]} {clause}")
        for spdx, clause in _CLOSING_CLAUSES.items()
    ],
)


def read_templates(directory: str) -> list[tuple[str, str]]:
    """Read full license texts from a local directory of files named by license, such as the SPDX license list."""
    files = sorted(
        path
        for path in Path(directory).iterdir()
        if path.is_file() and not path.is_symlink()
    )
    return [
        (path.name.removesuffix(".txt"), path.read_text(encoding="utf-8"))
        for path in files
    ]
