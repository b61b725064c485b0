"""Default templates for licence scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence ``text`` to match. To disambiguate generic wording, a match must contain every bigram of ``name``."""

    license: str
    terms: str
    text: str
    name: str = ""


RIGHTS_RESERVED = "reserved"
# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    RIGHTS_RESERVED,
)

# Common prefixes of short licence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "under the terms of",
)

# Creative Commons licence code -> (category, *titles). Each is published in every version in _CC_VERSIONS.
_CC_LICENSES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no-derivatives", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC": ("non-commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non-commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (
        "non-commercial",
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# SPDX identifier -> (title, version, release date).
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

# SPDX identifier -> (category, *names used in notices).
_LICENSE_NAMES = {
    "CC0-1.0": ("public-domain", "CC0 1.0", "the Creative Commons CC0 1.0"),
    "Unlicense": ("public-domain", "the Unlicense"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "ISC": ("permissive", "the ISC License"),
    "MIT": ("permissive", "the MIT License"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "LicenseRef-All-Rights-Reserved": (RIGHTS_RESERVED,),
    **{
        spdx_id: (
            "copyleft",
            f"the {title}, version {version}",
            f"the GNU {spdx_id.partition('-')[0]} v{version}",
        )
        for spdx_id, (title, version, _) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-{version}": (
            category,
            f"CC {code} {version}",
            *(
                f"{article} Creative Commons {title} {version}"
                for article in ("a", "the")
                for title in titles
            ),
        )
        for code, (category, *titles) in _CC_LICENSES.items()
        for version in _CC_VERSIONS
    },
}

# Title blocks from the start of the long licences' full texts.
_LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    **{
        spdx_id: f"{title} Version {version}, {date}"
        for spdx_id, (title, version, date) in _GNU_LICENSES.items()
    },
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
    indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
    substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
    any way out of the use of this software, even if advised of the possibility of such damage."""

# Opening clauses that are often quoted without the rest of the licence.
_GRANT_CLAUSES = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
}

# Full texts of the short licences and standard file headers of the long ones.
LICENSE_TEXTS = {
    "Unlicense": f"""{_GRANT_CLAUSES["Unlicense"]} Anyone is free to copy, modify, publish, use, compile, sell, or distribute
        this software, either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this
        software dedicate any and all copyright interest in the software to the public domain. We make this dedication
        for the benefit of the public at large and to the detriment of our heirs and successors. We intend this
        dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software
        under copyright law. The software is provided "as is", without warranty of any kind, express or implied,
        including but not limited to the warranties of merchantability, fitness for a particular purpose and
        noninfringement. In no event shall the authors be liable for any claim, damages or other liability, whether in
        an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or
        other dealings in the software. For more information, please refer to <https://unlicense.org/>""",
    "Apache-2.0": f"""{_GRANT_CLAUSES["Apache-2.0"]} http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "as is" basis, without
        warranties or conditions of any kind, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "ISC": f"""{_GRANT_CLAUSES["ISC"]} The software is provided "as is" and the author disclaims all warranties with regard to
        this software including all implied warranties of merchantability and fitness. In no event shall the author be
        liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss
        of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of
        or in connection with the use or performance of this software.""",
    "MIT": f"""{_GRANT_CLAUSES["MIT"]} The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. The software is provided "as is", without warranty of any kind, express or
        implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
        noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other
        liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the
        software or the use or other dealings in the software.""",
    **{
        spdx_id: f"""This program is free software: you can redistribute it and/or modify it under the terms of the
        {title} as published by the Free Software Foundation, either version {version} of the License, or (at your
        option) any later version."""
        for spdx_id, (title, version, _) in _GNU_LICENSES.items()
    },
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and
        neighboring rights to this software to the public domain worldwide.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Required phrases that distinguish a file header from similar headers used by other licences.
_HEADER_NAMES = {"Apache-2.0": "Apache License"} | {
    spdx_id: f"version {entry[1]}" for spdx_id, entry in _GNU_LICENSES.items()
}


def build_default_templates() -> list[LicenseTemplate]:
    """Build templates for each common licence: SPDX tag, short notices, title block, and full text or file header."""
    templates = []
    for spdx_id, (category, *names) in _LICENSE_NAMES.items():
        license_texts = [
            texts_by_id[spdx_id]
            for texts_by_id in (_GRANT_CLAUSES, LICENSE_TEXTS)
            if spdx_id in texts_by_id
        ]
        variants = [(f"SPDX-License-Identifier: {spdx_id}", f"Identifier: {spdx_id}")]
        variants += [
            (f"{prefix} {name}", _strip_article(name))
            for prefix in _NOTICE_PREFIXES
            for name in names
        ]
        variants += [(text, _HEADER_NAMES.get(spdx_id, "")) for text in license_texts]
        variants += [
            (title, title)
            for title_id, title in _LICENSE_TITLES.items()
            if title_id == spdx_id
        ]
        templates += [
            LicenseTemplate(spdx_id, category, *variant) for variant in variants
        ]
    return templates


def _strip_article(name: str) -> str:
    """Strip the leading article unless that would leave a single word, which has no bigrams."""
    article, _, rest = name.partition(" ")
    return rest if article in ("a", "the") and " " in rest else name
