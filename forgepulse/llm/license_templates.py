"""Default licence texts and notices for licence scanning, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

PROPRIETARY = "LicenseRef-All-Rights-Reserved"

# Common prefixes of one-line notices, each followed by a licence name.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Distributed under the terms of",
    "Text is available under",
    "This work is licensed under",
    "This file is licensed under",
    "This project is licensed under",
    "This software is released under",
)

# Common names of licences outside the GNU and Creative Commons families below.
LICENSE_NAMES = {
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache-2.0",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "Unlicense": ("the Unlicense",),
}

# The GNU licences, with their versions.
GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
}

# The Creative Commons licences, their versions, and what their abbreviations stand for.
CREATIVE_COMMONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Standard licence and file header texts, split into paragraphs.
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING'
    " BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND"
    " NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,"
    " DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING"
    " FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE"
    " SOFTWARE.",
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    " except in compliance with the License. You may obtain a copy of the License at",
    "http://www.apache.org/licenses/LICENSE-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the"
    ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
    " either express or implied. See the License for the specific language governing permissions"
    " and limitations under the License.",
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_THIRD_CONDITION = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR'
    " IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY"
    " AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER"
    " OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR"
    " CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
    " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY"
    " THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR"
    " OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE"
    " POSSIBILITY OF SUCH DAMAGE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted, provided that the above copyright notice and this permission"
    " notice appear in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS'
    " SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL"
    " THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY"
    " DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF"
    " CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE"
    " OR PERFORMANCE OF THIS SOFTWARE.",
)
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy"
    " of the MPL was not distributed with this file, You can obtain one at"
    " https://mozilla.org/MPL/2.0/.",
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " {name} as published by the Free Software Foundation, either version {version} of the License,"
    " or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
    " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See"
    " the {name} for more details.",
    "You should have received a copy of the {name} along with this program.",
)
LICENSE_TEXTS = {
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": (_BSD_CONDITIONS, _BSD_DISCLAIMER),
    "BSD-3-Clause": (f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}", _BSD_DISCLAIMER),
    "ISC": _ISC,
    "MIT": _MIT,
    "MPL-2.0": _MPL,
    PROPRIETARY: ("All rights reserved.",),
}


def default_templates() -> list[tuple[str, str]]:
    """Return (licence ID, text) pairs for full texts, first paragraphs, notices and SPDX tags."""
    templates = []
    for license_id, paragraphs in _iter_license_texts():
        templates += [
            (license_id, paragraphs[0]),
            (license_id, "\n\n".join(paragraphs)),
        ]
    for license_id, names in _iter_license_names():
        notices = product(NOTICE_PREFIXES, names)
        templates += [(license_id, f"{prefix} {name}.") for prefix, name in notices]
        templates.append((license_id, f"SPDX-License-Identifier: {license_id}"))
    return sorted(set(templates))


def _iter_gnu_licenses() -> Iterator[tuple[str, str, str]]:
    for family, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            yield f"{family}-{float(version)}", name, version


def _iter_license_texts() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from LICENSE_TEXTS.items()
    for license_id, name, version in _iter_gnu_licenses():
        yield license_id, tuple(
            part.format(name=name, version=version) for part in _GNU_HEADER
        )


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from LICENSE_NAMES.items()
    for license_id, name, version in _iter_gnu_licenses():
        yield license_id, (
            f"the {name}, version {version}",
            f"the {name} v{float(version)}",
        )
    for terms in CREATIVE_COMMONS:
        full_name = "-".join(CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        for version in CREATIVE_COMMONS_VERSIONS:
            names = (
                f"CC {terms} {version}",
                f"a Creative Commons {full_name} {version} License",
            )
            yield f"CC-{terms}-{version}", names
