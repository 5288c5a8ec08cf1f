"""Standard notices and texts of common licences, labelled with their SPDX identifiers.

Each licence has one-line notices and, where it is commonly pasted into files, a longer standard text. The full
texts found in licence files are stored in the ``licence_texts`` directory, as published by their stewards.
"""

from pathlib import Path
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A reference text (``wording``) for a ``licence``. A match must contain every term in ``identified_by``.

    ``complete`` marks a full licence text, which has too many common words to be used for header detection.
    """

    licence: str
    wording: str
    identified_by: str = ""
    complete: bool = False


_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this program.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def _notice_templates(
    spdx_id: str, name: str, identified_by: str, *extra_texts: str
) -> list[LicenceTemplate]:
    prefixes = ("Licensed under", "Released under", "This work is licensed under")
    texts = [*(f"{prefix} {name}." for prefix in prefixes), *extra_texts]
    tag_template = LicenceTemplate(
        spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id
    )
    return [
        tag_template,
        *(LicenceTemplate(spdx_id, text, identified_by) for text in texts),
    ]


def _gnu_templates(spdx_id: str, name: str, version: str) -> list[LicenceTemplate]:
    title = f"the GNU {name}, version {version}"
    return _notice_templates(
        spdx_id, title, f"GNU {name} {version}", _GNU.format(name=name, version=version)
    )


def _creative_commons_templates(code: str, terms: str) -> list[LicenceTemplate]:
    spdx_id, name = f"CC-{code}-4.0", f"CC {code} 4.0"
    notice = f"This work is licensed under a Creative Commons {terms} 4.0 International License."
    return [
        *_notice_templates(spdx_id, name, name),
        LicenceTemplate(spdx_id, notice, f"{terms} 4.0"),
    ]


def _full_text_template(spdx_id: str, title: str) -> LicenceTemplate:
    text = (Path(__file__).parent / "licence_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )
    return LicenceTemplate(spdx_id, text, title, complete=True)


TEMPLATES = (
    *_notice_templates("MIT", "the MIT License", "MIT"),
    LicenceTemplate("MIT", _MIT, "merge publish sublicense substantial portions"),
    *_notice_templates(
        "Apache-2.0", "the Apache License, Version 2.0", "Apache 2", _APACHE
    ),
    *_notice_templates("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    LicenceTemplate(
        "BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER, "redistributions binary"
    ),
    *_notice_templates("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    LicenceTemplate(
        "BSD-3-Clause",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        "redistributions binary endorse",
    ),
    *_notice_templates(
        "MPL-2.0", "the Mozilla Public License 2.0", "Mozilla 2", _MOZILLA
    ),
    *_gnu_templates("GPL-2.0", "General Public License", "2"),
    *_gnu_templates("GPL-3.0", "General Public License", "3"),
    *_gnu_templates("LGPL-2.0", "Library General Public License", "2"),
    *_gnu_templates("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_gnu_templates("LGPL-3.0", "Lesser General Public License", "3"),
    *_gnu_templates("AGPL-3.0", "Affero General Public License", "3"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    LicenceTemplate("LicenseRef-Proprietary", "All rights reserved."),
    LicenceTemplate("LicenseRef-Proprietary", "Copyright (c). All rights reserved."),
    _full_text_template("Apache-2.0", "Apache License Version 2.0, January 2004"),
    _full_text_template("CC0-1.0", "CC0 1.0 Universal"),
    _full_text_template(
        "GPL-1.0", "GNU General Public License Version 1, February 1989"
    ),
    _full_text_template("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    _full_text_template(
        "GPL-3.0", "GNU General Public License Version 3, 29 June 2007"
    ),
    _full_text_template(
        "LGPL-2.0", "GNU Library General Public License Version 2, June 1991"
    ),
    _full_text_template(
        "LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"
    ),
    _full_text_template(
        "LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"
    ),
    _full_text_template("MPL-1.1", "Mozilla Public License Version 1.1 Netscape"),
    _full_text_template("MPL-2.0", "Mozilla Public License Version 2.0"),
)
