"""Wording of common licences: full texts, notices and one-line statements."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_APACHE_TEXT = """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use, reproduction,
and distribution as defined by Sections 1 through 9 of this document."""

_GNU_TEXT = """GNU {name} Version {version} Copyright (C) {holder} Everyone is permitted to copy and distribute verbatim
copies of this license document, but changing it is not allowed."""

_GNU = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_MPL_OTHERS = """1.12. "Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General
Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those
licenses."""

_LGPL_3 = """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of
the GNU General Public License, supplemented by the additional permissions listed below."""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit
third-parties to whom the Software is furnished to do so, all subject to the following: The copyright notices in
the Software and this entire statement, including the above license grant, this restriction and the following
disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative works of the
Software, unless such copies or derivative works are solely in the form of machine-executable object code
generated by a source language processor."""

_BOOST_NOTICE = """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or
copy at http://www.boost.org/LICENSE_1_0.txt)"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject
to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that
you wrote the original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such,
and must not be misrepresented as being the original software. 3. This notice may not be removed or altered from
any source distribution."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
any purpose, commercial or non-commercial, and by any means."""

_EPL = """Eclipse Public License - v {version} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC
LICENSE ("AGREEMENT"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF
THIS AGREEMENT."""

_EPL_1_NOTICE = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""

_EPL_2_NOTICE = """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""

_CC0 = """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related
Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of
authorship and/or a database (each, a "Work")."""

_CC0_NOTICE = """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
rights to this software to the public domain worldwide. This software is distributed without any warranty."""

#: Licence and wording; a licence may have several wordings.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} {_BSD_NAMES}"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE_TEXT),
    *(
        (licence, _GNU_TEXT.format(name=name, version=version, holder=holder))
        for licence, name, version, holder in (
            ("GPL-2.0", "GENERAL PUBLIC LICENSE", "2, June 1991", "1989, 1991 Free Software Foundation, Inc."),
            ("GPL-3.0", "GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007 Free Software Foundation, Inc. <https://fsf.org/>"),
            ("AGPL-3.0", "AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007", "2007 Free Software Foundation, Inc. <https://fsf.org/>"),
            ("LGPL-2.1", "LESSER GENERAL PUBLIC LICENSE", "2.1, February 1999", "1991, 1999 Free Software Foundation, Inc."),
            ("LGPL-3.0", "LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007 Free Software Foundation, Inc. <https://fsf.org/>"),
        )
    ),
    ("GPL-2.0", _GNU.format(work="program", name="General Public License", version=2)),
    ("GPL-3.0", _GNU.format(work="program", name="General Public License", version=3)),
    ("AGPL-3.0", _GNU.format(work="program", name="Affero General Public License", version=3)),
    ("LGPL-2.0", _GNU.format(work="library", name="Library General Public License", version=2)),
    ("LGPL-2.1", _GNU.format(work="library", name="Lesser General Public License", version=2.1)),
    ("LGPL-3.0", _GNU.format(work="library", name="Lesser General Public License", version=3)),
    ("LGPL-3.0", _LGPL_3),
    ("MPL-2.0", _MPL),
    ("MPL-2.0", _MPL_OTHERS),
    ("BSL-1.0", _BOOST),
    ("BSL-1.0", _BOOST_NOTICE),
    ("Zlib", _ZLIB),
    ("Unlicense", _UNLICENSE),
    ("EPL-1.0", _EPL.format(version="1.0")),
    ("EPL-1.0", _EPL_1_NOTICE),
    ("EPL-2.0", _EPL.format(version="2.0")),
    ("EPL-2.0", _EPL_2_NOTICE),
    ("CC0-1.0", _CC0),
    ("CC0-1.0", _CC0_NOTICE),
    *(
        (licence, f"{verb} under {name}.")
        for verb in ("Licensed", "Released", "Distributed", "This work is licensed")
        for licence, name in (
            ("MIT", "the MIT License"),
            ("BSD", "the BSD License"),
            ("Apache-2.0", "the Apache License, Version 2.0"),
            ("GPL-2.0", "the GNU General Public License, version 2"),
            ("GPL-3.0", "the GNU General Public License, version 3"),
            ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
            ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
            ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
            ("MPL-2.0", "the Mozilla Public License, version 2.0"),
            ("EPL-1.0", "the Eclipse Public License, version 1.0"),
            ("EPL-2.0", "the Eclipse Public License, version 2.0"),
            ("BSL-1.0", "the Boost Software License, version 1.0"),
            ("Zlib", "the zlib License"),
            ("CC0-1.0", "CC0 1.0"),
            ("CC-BY-4.0", "CC BY 4.0"),
            ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
            ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
        )
    ),
    *(
        (licence, f"This work is licensed under a Creative Commons {name} 4.0 International License.")
        for licence, name in (
            ("CC-BY-4.0", "Attribution"),
            ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
            ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
            ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
            ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
            ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
        )
    ),
    *(
        (licence, f"SPDX-License-Identifier: {licence}")
        for licence in (
            "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0",
            "MPL-2.0", "BSL-1.0", "Zlib", "Unlicense", "EPL-1.0", "EPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
        )
    ),
)
