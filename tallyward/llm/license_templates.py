"""Built-in templates for the license scan: short notices, standard headers and grants.

Each template is a pair of an SPDX identifier and a variant of the license text. To cover the full
SPDX list, pass the scan your own table, such as full texts from ``licenses.read_templates``.
"""

_GNU_GRANT = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)
_GNU_DISCLAIMER = (
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
    "the GNU {name} for more details."
)
_GNU_LICENSES = {
    "GPL-1.0": ("program", "General Public License", "1", "February 1989"),
    "GPL-2.0": ("program", "General Public License", "2", "June 1991"),
    "GPL-3.0": ("program", "General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("library", "Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("program", "Affero General Public License", "3", "19 November 2007"),
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the copyright holder."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Many open licenses reserve all rights before granting some, so any other match takes precedence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Assigned to a license file that matches no template.
UNKNOWN = "LicenseRef-Unknown"

TEMPLATES = [
    (RIGHTS_RESERVED, "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY '
        "OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
        "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "Apache-2.0",
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("Artistic-1.0", 'The "Artistic License"'),
    ("Artistic-2.0", "The Artistic License 2.0"),
    ("LicenseRef-BSD", "Use of this source code is governed by a BSD-style license."),
    (
        "LicenseRef-BSD",
        "This software may be modified and distributed under the BSD license.",
    ),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    (
        "BSD-4-Clause",
        f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        '"License"); you may not use this file except in compliance with the License. You may '
        "obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
        "http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    (
        "BSL-1.0",
        "This file is distributed under the Boost Software License, Version 1.0.",
    ),
    (
        "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file "
        "LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions:",
    ),
    (
        "OFL-1.1",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    ),
    (
        "GFDL-1.3",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License, Version 1.3 or any later version published by the "
        "Free Software Foundation.",
    ),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3, 3 November 2008"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *[
        (spdx, template.format(work=work, name=name, version=version, date=date))
        for spdx, (work, name, version, date) in _GNU_LICENSES.items()
        for template in (
            "GNU {name}, Version {version}, {date}",
            "This work is licensed under the GNU {name}, version {version}.",
            _GNU_GRANT,
            f"{_GNU_GRANT} {_GNU_DISCLAIMER}",
        )
    ],
    *[
        (f"CC-{code}-{version}", template)
        for code, name in _CREATIVE_COMMONS.items()
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
        for template in (
            f"Licensed under CC {code} {version}.",
            f"This work is licensed under a Creative Commons {name} {version} {jurisdiction} License.",
        )
    ],
]
TEMPLATES += [
    (spdx, f"SPDX-License-Identifier: {spdx}")
    for spdx in dict(TEMPLATES)
    if spdx != RIGHTS_RESERVED
]
