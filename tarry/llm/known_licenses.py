"""Default catalog of license texts and notices for license scans, keyed by SPDX identifier."""

ALL_RIGHTS_RESERVED = "All rights reserved."

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Full texts of short licenses and standard headers of long ones.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_OPENING + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_OPENING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}

# Standard GNU license header. The last paragraph is omitted because its postal address has changed over time.
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{family} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {family} Public License for more
details."""
GNU_VERSIONS = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Output of ``compute_license_digests`` for long licenses: identifier, size, opening and digest. If a license has two
# rows, the second covers only the terms and conditions, which are unaffected by address or appendix changes.
LONG_TEXT_DIGESTS = """
Apache-2.0 8273 apachelicenseversion20january200 f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2
Apache-2.0 7348 termsandconditionsforusereproduc bc74a67b685922c1ccb14a3d2e85cad504bcce34090139624fd8008786e6d652
CC0-1.0 5595 creativecommonslegalcodecc010uni 2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f
GFDL-1.2 16237 gnufreedocumentationlicenseversi a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9
GFDL-1.3 18252 gnufreedocumentationlicenseversi 45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103
GPL-1.0 9675 gnugeneralpubliclicenseversion1f 841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926
GPL-1.0 5927 termsandconditionsforcopyingdist 8bc0df9d39d895e77cad8aadb548e9a3224af087de72cf6e52e9aeb4397cc75f
GPL-2.0 14116 gnugeneralpubliclicenseversion2j 5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367
GPL-2.0 9720 termsandconditionsforcopyingdist 833c31aa66b4542fcbe0cb8a91282907739c8bba92dd9090f96785c46a735cea
GPL-3.0 27678 gnugeneralpubliclicenseversion32 b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e
GPL-3.0 22888 termsandconditionsdefinitionsthi a28e33006570bbefeb5f3b68040bcf3986cfd199de8ef85e091b0e33b0609697
LGPL-2.0 19895 gnulibrarygeneralpubliclicenseve 9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4
LGPL-2.0 14141 termsandconditionsforcopyingdist 176392061dbdb7109864f4e50975be6b44c0ea8ef53ca794d034da85457d12f1
LGPL-2.1 20780 gnulessergeneralpubliclicensever c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce
LGPL-2.1 14520 termsandconditionsforcopyingdist 25c561b719b1a3af9560faa012821702f9bf2974bee4e62b2df8642cfda7aefb
LGPL-3.0 5854 gnulessergeneralpubliclicensever a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98
MPL-1.1 18645 mozillapubliclicenseversion11def 53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3
MPL-2.0 11895 mozillapubliclicenseversion20def 8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d
"""

# License names used in titles and one-line notices, in addition to the SPDX identifiers.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}

# Phrases that precede the license name in a one-line notice.
NOTICE_SUBJECTS = ["", "This work is", "This project is", "This software is"]
NOTICE_VERBS = ["licensed under", "released under", "distributed under"]
NOTICE_ARTICLES = ["", "the", "a"]


def build_known_license_texts() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for all texts (with and without headings), headers and notices."""
    texts = [
        (license_id, f"{title}\n{rights_notice}\n{text}")
        for license_id, text in LICENSE_TEXTS.items()
        for title in ("", *LICENSE_NAMES[license_id])
        for rights_notice in ("", ALL_RIGHTS_RESERVED)
    ]
    headers = [
        (license_id, _GNU_HEADER.format(work=work, family=family, version=version))
        for license_id, (family, version) in GNU_VERSIONS.items()
        for work in ("program", "library")
    ]
    notices = [
        (license_id, f"{subject} {verb} {article} {name}")
        for license_id, names in LICENSE_NAMES.items()
        for name in (license_id, *names)
        for subject in NOTICE_SUBJECTS
        for verb in NOTICE_VERBS
        for article in NOTICE_ARTICLES
    ]
    tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ]
    return [
        *texts,
        *headers,
        *notices,
        *tags,
        ("LicenseRef-All-Rights-Reserved", ALL_RIGHTS_RESERVED),
    ]
