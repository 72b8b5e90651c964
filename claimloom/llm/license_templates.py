"""Text templates for common licenses: one-line notices, standard headers, titles and short full texts.

Keys are SPDX identifiers without the "only" or "or later" suffix. To match other templates, such as the full texts
from the SPDX license list, pass them to `scan_licenses`.
"""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names for each license, and the notice templates they are substituted into.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
}
_NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_STANDARD_TEXTS = {
    "MIT": (_MIT_GRANT,),
    "ISC": (_ISC_GRANT,),
    "BSD-2-Clause": (_BSD_TEXT.format(""),),
    "BSD-3-Clause": (_BSD_TEXT.format(_BSD_THIRD_CLAUSE),),
    "Apache-2.0": (
        _APACHE_HEADER,
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "MPL-2.0": (_MOZILLA_HEADER,),
} | {
    license_id: (
        _GNU_HEADER.format(variant, version),
        f"GNU {variant} Public License Version {version}, {date}",
    )
    for license_id, variant, version, date in (
        ("GPL-2.0", "General", "2", "June 1991"),
        ("GPL-3.0", "General", "3", "29 June 2007"),
        ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
    )
}

TEMPLATES = {
    license_id: (
        f"SPDX-License-Identifier: {license_id}",
        *(template.format(name) for name in names for template in _NOTICE_TEMPLATES),
        *_STANDARD_TEXTS.get(license_id, ()),
    )
    for license_id, names in _LICENSE_NAMES.items()
} | {ALL_RIGHTS_RESERVED: ("All rights reserved.",)}
