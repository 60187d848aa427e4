"""Templates for common licenses by SPDX identifier: standard texts, titles, headers, notices and tags."""

from reelspark.llm.kernels.winnowing import Template

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License.
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""
UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
"""
GNU_NOTICE = "This work is licensed under the GNU {kind} General Public License, version {version}."
GNU_TITLE = "GNU {kind} General Public License, Version {version}, {date}"
GFDL_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
License, Version {version}
"""
SPDX_TAG = "SPDX-License-Identifier: {name}"

# Maps each GNU license to (qualifier before "General", version, publication date).
GNU_LICENSES = {
    "GPL-1.0": ("", "1", "February 1989"),
    "GPL-2.0": ("", "2", "June 1991"),
    "GPL-3.0": ("", "3", "29 June 2007"),
    "LGPL-2.0": ("Library", "2", "June 1991"),
    "LGPL-2.1": ("Lesser", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero", "3", "19 November 2007"),
}
GFDL_VERSIONS = ("1.2", "1.3")
# Maps each Creative Commons license abbreviation to its full name.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Notices must contain "under" and titles must contain their date, so that merely mentioning a license does not match.
_BASE_TEMPLATES = (
    Template("MIT", MIT_TEXT),
    Template("MIT", "Released under the MIT License.", "MIT License"),
    Template("MIT", "Licensed under the MIT License.", "MIT License"),
    Template("ISC", ISC_GRANT, "provided"),
    Template("BSD-2-Clause", BSD_CLAUSES),
    Template("BSD-3-Clause", BSD_CLAUSES + BSD_THIRD_CLAUSE, "endorse"),
    Template("Apache-2.0", APACHE_HEADER, "Apache 2"),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    Template(
        "Apache-2.0", "Apache License, Version 2.0, January 2004", "Apache 2 2004"
    ),
    Template(
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Mozilla 1",
    ),
    Template("MPL-2.0", MPL_HEADER, "Mozilla 2"),
    Template("Unlicense", UNLICENSE_GRANT),
    *(
        Template(
            name,
            text.format(kind=kind, version=version, date=date),
            f"GNU {kind} {version} {required_words}",
        )
        for name, (kind, version, date) in GNU_LICENSES.items()
        for text, required_words in (
            (GNU_HEADER, "under"),
            (GNU_NOTICE, "under"),
            (GNU_TITLE, date),
        )
    ),
    *(
        Template(
            f"GFDL-{version}",
            GFDL_HEADER.format(version=version),
            f"GNU Documentation {version}",
        )
        for version in GFDL_VERSIONS
    ),
    *(
        Template(f"CC-{short_name}-4.0", text, f"{terms} 4")
        for short_name, full_name in CREATIVE_COMMONS_TERMS.items()
        for terms, text in (
            (short_name, f"Licensed under CC {short_name} 4.0."),
            (
                full_name,
                f"This work is licensed under a Creative Commons {full_name} 4.0 International License.",
            ),
        )
    ),
    Template("CC0-1.0", "This work is marked with CC0 1.0 Universal.", "CC0"),
    Template("CC0-1.0", "Creative Commons Legal Code: CC0 1.0 Universal", "CC0"),
)
_SPDX_TAGS = {
    template.license: SPDX_TAG.format(name=template.license)
    for template in _BASE_TEMPLATES
}

TEMPLATES = (
    *_BASE_TEMPLATES,
    *(Template(name, tag, required=tag) for name, tag in _SPDX_TAGS.items()),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "All rights reserved"
    ),
)
