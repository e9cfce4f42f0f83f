"""Built-in license definitions for scanning: short license texts, standard notices and one-line statements."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)


class License(NamedTuple):
    """A license's SPDX identifier, category, common names and, if short, its text or standard notice."""

    identifier: str
    category: str
    names: tuple[str, ...]
    text: str = ""


# The published wording of each license or notice.
_MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""

_APACHE_NOTICE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_NOTICE = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {family} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

_MOZILLA_NOTICE = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)


def _build_gnu_license(abbreviation: str, family: str, version: str) -> License:
    identifier = f"{abbreviation}-{float(version)}"
    names = (
        f"GNU {family} Public License, version {version}",
        f"GNU {abbreviation} v{version}",
        f"{abbreviation}v{version}",
    )
    return License(
        identifier,
        "copyleft",
        names,
        _GNU_NOTICE.format(family=family, version=version),
    )


def _build_cc_license(code: str, terms: str, category: str) -> License:
    return License(
        f"CC-{code}-4.0",
        category,
        (f"Creative Commons {terms} 4.0 International License",),
    )


LICENSES = (
    License("CC0-1.0", "public-domain", ("CC0", "CC0 1.0 Universal")),
    License("Unlicense", "public-domain", (), _UNLICENSE_NOTICE),
    License(
        "0BSD", "permissive", ("BSD Zero Clause License",), _ISC.format(condition="")
    ),
    License(
        "Apache-2.0",
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0"),
        _APACHE_NOTICE,
    ),
    License(
        "BSD-2-Clause",
        "permissive",
        ("BSD 2-Clause License",),
        _BSD.format(third_clause=""),
    ),
    License(
        "BSD-3-Clause",
        "permissive",
        ("BSD 3-Clause License",),
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    ),
    _build_cc_license("BY", "Attribution", "permissive"),
    License(
        "ISC", "permissive", ("ISC License",), _ISC.format(condition=_ISC_CONDITION)
    ),
    License("MIT", "permissive", ("MIT License", "MIT License (MIT)"), _MIT),
    _build_gnu_license("AGPL", "Affero General", "3"),
    _build_cc_license("BY-SA", "Attribution-ShareAlike", "copyleft"),
    _build_gnu_license("GPL", "General", "2"),
    _build_gnu_license("GPL", "General", "3"),
    _build_gnu_license("LGPL", "Lesser General", "3"),
    License("MPL-2.0", "copyleft", ("Mozilla Public License 2.0",), _MOZILLA_NOTICE),
    _build_cc_license("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    _build_cc_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"
    ),
    _build_cc_license(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"
    ),
    License(
        "LicenseRef-all-rights-reserved", "proprietary", (), "All rights reserved."
    ),
)

# The parts of a one-line statement, such as "This work is licensed under the MIT License".
_SUBJECTS = ("", "This work is", "This project is")
_VERBS = ("licensed", "released", "distributed")


def generate_text_variants(license_info: License) -> Iterator[str]:
    """Yield a license's SPDX tag, one-line statements, first paragraph, and full text with and without a title."""
    yield f"SPDX-License-Identifier: {license_info.identifier}"
    for subject, verb, name in product(
        _SUBJECTS, _VERBS, (license_info.identifier, *license_info.names)
    ):
        yield f"{subject} {verb} under {name}"
    if license_info.text:
        yield license_info.text.partition("\n\n")[0]
        for title in ("", *license_info.names):
            yield f"{title}\n{license_info.text}"
