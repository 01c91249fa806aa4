"""Templates for common licenses by SPDX identifier, covering standard notices and their usual short forms."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify
it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
{name} for more details.
"""
_GNU_TITLE = """
{name}
Version {version}, {date}
Copyright (C) Free Software Foundation, Inc.
Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed.
"""
_GNU = {
    "GPL-2.0": {
        "name": "GNU General Public License",
        "version": "2",
        "date": "June 1991",
    },
    "GPL-3.0": {
        "name": "GNU General Public License",
        "version": "3",
        "date": "29 June 2007",
    },
    "LGPL-2.1": {
        "name": "GNU Lesser General Public License",
        "version": "2.1",
        "date": "February 1999",
    },
    "LGPL-3.0": {
        "name": "GNU Lesser General Public License",
        "version": "3",
        "date": "29 June 2007",
    },
    "AGPL-3.0": {
        "name": "GNU Affero General Public License",
        "version": "3",
        "date": "19 November 2007",
    },
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
_APACHE_TITLE = """
Apache License
Version 2.0, January 2004
http://www.apache.org/licenses/
TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.
"""

_LICENSE_TEXTS = [
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", _APACHE_TITLE),
    ("BSD-2-Clause", _BSD.format(third_clause="")),
    ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("ISC", _ISC),
    ("MIT", _MIT),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    *[
        (spdx, template.format(**fields))
        for spdx, fields in _GNU.items()
        for template in (_GNU_NOTICE, _GNU_TITLE)
    ],
]
_LICENSE_NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", "the ISC License"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "the Mozilla Public License Version 2.0"),
    ("Unlicense", "the Unlicense"),
    *[
        (spdx, "the {name}, version {version}".format(**fields))
        for spdx, fields in _GNU.items()
    ],
    *[(f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS],
    *[
        (f"CC-{code}-4.0", f"a Creative Commons {name} 4.0 International License")
        for code, name in _CREATIVE_COMMONS.items()
    ],
]
_GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

TEMPLATES = (
    *_LICENSE_TEXTS,
    *[
        (spdx, f"{grant} {name}.")
        for spdx, name in _LICENSE_NAMES
        for grant in _GRANT_PHRASES
    ],
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_LICENSE_NAMES)],
)
