"""Templates for common public licenses and their notices, in ``token_automaton`` syntax."""

# Phrases that only mention a license by name.
MENTIONS = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_LICENSED_UNDER = """
<<licensed|licenced|released|distributed|published|available>> under [[the terms of]] [[<<the|a>>]]
"""
_SPDX = "SPDX-License-Identifier:"

_MIT = """
[[Copyright <<holder:1-16>>]]
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be
included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
<<NONINFRINGEMENT|NON-INFRINGEMENT>>. IN NO EVENT SHALL <<holder:1-12>> BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, <<and|and/or>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<holder:1-12>> <<DISCLAIMS|DISCLAIM>> ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
<<bullet:0-1>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<bullet:0-1>> Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
{further_clause}
THIS SOFTWARE IS PROVIDED BY <<holder:1-12>> "AS IS" AND ANY <<EXPRESS|EXPRESSED>> OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
_NO_ENDORSEMENT = """
<<bullet:0-1>> Neither the name of <<holder:1-12>> nor the names of <<its|their>> contributors may
be used to endorse or promote products derived from this software without specific prior written
permission.
"""

_APACHE = f"""
{_LICENSED_UNDER} Apache License [[, [[Version]] 2.0]]
[[(the "License"); you may not use this <<thing:1-2>> except in compliance with the License.
[[You may obtain a copy of the License at]] ]]
"""

_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
Public License [[version <<number:1-2>>]] as published by the Free Software Foundation
[[, either version <<number:1-2>> [[of the License]], or (at your option) any later version.]]
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, <<v.|version>> 2.0.
[[If a copy of the MPL was not distributed with this file, You can obtain one at]]
"""

_ZLIB = """
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Maps each Creative Commons abbreviation to the pattern for its full name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution <<ShareAlike|Share Alike>>",
    "by-nd": "Attribution <<NoDerivatives|NoDerivs>>",
    "by-nc": "Attribution <<NonCommercial|Non-Commercial>>",
    "by-nc-sa": "Attribution <<NonCommercial|Non-Commercial>> <<ShareAlike|Share Alike>>",
    "by-nc-nd": "Attribution <<NonCommercial|Non-Commercial>> <<NoDerivatives|NoDerivs>>",
}
# Require a trailing version or the word "license" so that "CC BY" does not match "CC BY-NC".
_END_OF_TERMS = "<<1.0|2.0|2.5|3.0|4.0|license|licence>>"

TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_LICENSED_UNDER} MIT <<License|Licence>>"),
    ("mit", f"{_SPDX} MIT"),
    ("isc", _ISC),
    ("isc", f"{_SPDX} ISC"),
    ("bsd-2-clause", _BSD.format(further_clause="")),
    ("bsd-2-clause", f"{_SPDX} BSD-2-Clause"),
    ("bsd-3-clause", _BSD.format(further_clause=_NO_ENDORSEMENT)),
    ("bsd-3-clause", f"{_SPDX} BSD-3-Clause"),
    ("apache", _APACHE),
    ("apache", f"{_SPDX} Apache-2.0"),
    ("gpl", _GNU.format(kind="")),
    (
        "gpl",
        f"{_LICENSED_UNDER} [[GNU]] General Public License [[, version <<number:1-1>>]]",
    ),
    ("gpl", f"{_SPDX} GPL"),
    ("lgpl", _GNU.format(kind="<<Lesser|Library>>")),
    ("lgpl", f"{_LICENSED_UNDER} [[GNU]] Lesser General Public License"),
    ("lgpl", f"{_SPDX} LGPL"),
    ("agpl", _GNU.format(kind="Affero")),
    ("agpl", f"{_LICENSED_UNDER} [[GNU]] Affero General Public License"),
    ("agpl", f"{_SPDX} AGPL"),
    ("mpl", _MOZILLA),
    ("mpl", f"{_SPDX} MPL-2.0"),
    ("zlib", _ZLIB),
    ("unlicense", _UNLICENSE),
    ("cc0", f"{_LICENSED_UNDER} [[Creative Commons]] CC0 [[1.0]]"),
    *(
        (f"cc-{abbreviation}", f"{_LICENSED_UNDER} {terms} {_END_OF_TERMS}")
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for terms in (f"CC {abbreviation}", f"Creative Commons {full_name}")
    ),
    ("all-rights-reserved", "[[Copyright <<holder:1-16>>]] All rights reserved."),
)
