"""Default templates for license detection: SPDX ids, usage categories and the texts to match."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    license_id: str
    usage: str
    text: str


# Common phrasings of a one-line license notice.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Licensed under the terms of {}",
)

# SPDX id, usage category, and the names used in notices.
_NAMED_LICENSES = [
    ("MIT", "permissive", ["the MIT License"]),
    ("ISC", "permissive", ["the ISC License"]),
    ("Zlib", "permissive", ["the zlib License"]),
    (
        "Apache-2.0",
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    ("BSD-2-Clause", "permissive", ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", ["the BSD 3-Clause License"]),
    ("MPL-2.0", "copyleft", ["the Mozilla Public License, Version 2.0"]),
    ("Unlicense", "public-domain", ["the Unlicense"]),
    ("CC0-1.0", "public-domain", ["CC0 1.0"]),
]
# GNU licenses: short name, long name and versions.
_GNU_LICENSES = [
    ("GPL", "General Public", ["1", "2", "3"]),
    ("LGPL", "Lesser General Public", ["2.1", "3"]),
    ("AGPL", "Affero General Public", ["3"]),
    ("GFDL", "Free Documentation", ["1.2", "1.3"]),
]
# Creative Commons licenses: short name, long name and usage category. Each exists in all of `_CC_VERSIONS`.
_CC_LICENSES = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
]
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# Full texts of the short licenses, and standard file headers of the long ones.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2_TEXT = _BSD_CONDITIONS + _BSD_DISCLAIMER
BSD_3_TEXT = _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} License for more details."""


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for the texts and headers above, plus every notice format for each named license."""
    named_licenses = list(_NAMED_LICENSES)
    templates = [
        LicenseTemplate("MIT", "permissive", MIT_TEXT),
        LicenseTemplate("ISC", "permissive", ISC_TEXT),
        LicenseTemplate("BSD-2-Clause", "permissive", BSD_2_TEXT),
        LicenseTemplate("BSD-3-Clause", "permissive", BSD_3_TEXT),
        LicenseTemplate("Apache-2.0", "permissive", APACHE_HEADER),
        LicenseTemplate("MPL-2.0", "copyleft", MPL_HEADER),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
        ),
        LicenseTemplate(
            "LicenseRef-Public-Domain",
            "public-domain",
            "This work is in the public domain",
        ),
    ]
    for short_name, name, versions in _GNU_LICENSES:
        for version in versions:
            license_id = f"{short_name}-{float(version)}"
            names = [
                f"the GNU {name} License, version {version}",
                f"the {short_name}v{version}",
            ]
            named_licenses.append((license_id, "copyleft", names))
            if short_name != "GFDL":
                templates.append(
                    LicenseTemplate(
                        license_id,
                        "copyleft",
                        GNU_HEADER.format(name=name, version=version),
                    )
                )
    for short_name, name, usage in _CC_LICENSES:
        for version in _CC_VERSIONS:
            names = [
                f"CC {short_name} {version}",
                f"a Creative Commons {name} {version} License",
            ]
            named_licenses.append((f"CC-{short_name}-{version}", usage, names))
    for license_id, usage, names in named_licenses:
        templates.append(
            LicenseTemplate(license_id, usage, f"SPDX-License-Identifier: {license_id}")
        )
        templates += [
            LicenseTemplate(license_id, usage, notice.format(name))
            for name in names
            for notice in _NOTICE_FORMATS
        ]
    return templates
