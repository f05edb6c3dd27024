"""Templates for common licenses, by SPDX identifier: short statements and standard license texts.

Standard texts are listed both in full and as their opening section, which is often quoted alone.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant. A match must contain the ``required`` words at any coverage."""

    license: str
    text: str
    required: str = ""


# SPDX identifier, name used in short statements, and words that distinguish similar licenses.
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "GNU Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "GNU Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    ("CC-BY-4.0", "CC BY 4.0", "CC BY 4"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "CC SA 4"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0", "CC ND 4"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "CC NC 4"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0", "CC NC SA 4"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0", "CC NC ND 4"),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version.
"""
_GNU_VARIANTS = (
    ("GPL-2.0", "", "2", "GNU 2"),
    ("GPL-3.0", "", "3", "GNU 3"),
    ("LGPL-2.1", "Lesser", "2.1", "GNU Lesser 2"),
    ("LGPL-3.0", "Lesser", "3", "GNU Lesser 3"),
    ("AGPL-3.0", "Affero", "3", "Affero 3"),
)

_MIT_TRAILER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_TRAILER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD_TRAILER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_TRAILER = """
See the License for the specific language governing permissions and limitations under the License.
"""
_GNU_TRAILER = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}
General Public License for more details. You should have received a copy of the GNU {kind} General
Public License along with this program. If not,
"""
_GNU_ADDRESSES = (
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA "
    "02110-1301 USA.",
)

TEMPLATES = (
    *(
        Template(license, f"{verb} under {name}", required)
        for license, name, required in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved", "reserved"),
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE, "endorse"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template("MPL-2.0", _MPL, "Mozilla 2"),
    Template("MIT", _MIT + _MIT_TRAILER),
    Template("ISC", _ISC + _ISC_TRAILER),
    Template("BSD-2-Clause", _BSD + _BSD_TRAILER),
    Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE + _BSD_TRAILER, "endorse"),
    Template("Apache-2.0", _APACHE + _APACHE_TRAILER, "Apache 2"),
    *(
        Template(license, text.format(kind=kind, version=version), required)
        for license, kind, version, required in _GNU_VARIANTS
        for text in (
            _GNU,
            *(_GNU + _GNU_TRAILER + address for address in _GNU_ADDRESSES),
        )
    ),
)
