"""Text templates for detecting common licences, labelled with their SPDX identifiers where available."""

from __future__ import annotations

from itertools import product
from pathlib import Path

# Names used for each licence in one-line notices.
_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-clause BSD License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "GPL": ["the GNU General Public License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL": ["the GNU Lesser General Public License"],
    "AGPL": ["the GNU Affero General Public License"],
    "GFDL": ["the GNU Free Documentation License"],
    "CC0-1.0": ["CC0 1.0"],
}
_GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

# Creative Commons licence terms (abbreviation to full name) and versions.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Title and version used in each GNU licence's standard header.
_GNU_TITLES = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Published licence texts and standard headers, without their copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_GRANT = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License
"""
_GNU_OR_LATER_CLAUSE = """
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""
_GNU_ONLY_CLAUSE = "version {version} as published by the Free Software Foundation."
# The Affero licence has the terms of the GPL of the same version, under its own name and with this section added.
_AFFERO_SECTION = """
13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software.
"""


def _build_full_text_templates() -> list[tuple[str, str]]:
    texts = {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).with_name("licence_texts").iterdir())
    }
    affero_text = (
        texts["GPL-3.0"]
        .split("TERMS AND CONDITIONS")[1]
        .replace("GNU General", "GNU Affero General")
    )
    texts["AGPL-3.0"] = affero_text.replace(
        "13. Use with the GNU Affero General Public License.", _AFFERO_SECTION
    )
    return [
        ("MIT", _MIT),
        ("ISC", _ISC),
        ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
        ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
        *texts.items(),
    ]


def _build_header_templates() -> list[tuple[str, str]]:
    gnu_headers = (
        (
            f"{licence}-{scope}",
            (_GNU_GRANT + clause).format(title=title, version=version),
        )
        for licence, (title, version) in _GNU_TITLES.items()
        for scope, clause in (
            ("or-later", _GNU_OR_LATER_CLAUSE),
            ("only", _GNU_ONLY_CLAUSE),
        )
    )
    return [("Apache-2.0", _APACHE_HEADER), ("MPL-2.0", _MPL_HEADER), *gnu_headers]


def _build_notice_templates() -> list[tuple[str, str]]:
    names, url_templates = dict(_LICENCE_NAMES), []
    for (terms, full_name), version in product(
        _CREATIVE_COMMONS_TERMS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        title = f"Creative Commons {full_name} {version}"
        title = (
            title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
        )
        names[f"CC-{terms}-{version}"] = [
            f"CC {terms} {version}",
            f"a {title}",
            f"the {title}",
        ]
        url_templates.append(
            (f"CC-{terms}-{version}", f"creativecommons.org/licenses/{terms}/{version}")
        )
    return url_templates + [
        (licence, f"{grant} {name}")
        for licence in names
        for name in names[licence]
        for grant in _GRANT_PHRASES
    ]


def _build_templates() -> tuple[tuple[str, str], ...]:
    text_templates = [
        *_build_full_text_templates(),
        *_build_header_templates(),
        *_build_notice_templates(),
    ]
    spdx_tags = (
        (licence, f"SPDX-License-Identifier: {licence}")
        for licence in dict(text_templates)
    )
    return *text_templates, *spdx_tags, ("all-rights-reserved", "All rights reserved.")


TEMPLATES = _build_templates()
