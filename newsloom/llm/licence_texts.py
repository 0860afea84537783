"""Texts of public licences and the usual notices that name one.

The longer texts are the files in ``known_licences``, named by SPDX identifier.
The identifiers of GNU licences stand for "only" and "or later" alike.
"""

import re
from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""

ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: What notices call each licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0",
                "Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License"],
}
GNU = (("GPL", "General Public License", ("1.0", "2.0", "3.0")),
       ("LGPL", "Library General Public License", ("2.0",)),
       ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
       ("AGPL", "Affero General Public License", ("3.0",)),
       ("GFDL", "Free Documentation License", ("1.2", "1.3")))
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
STATEMENTS = ("Licensed under", "Released under", "Distributed under", "This work is licensed under",
              "This project is licensed under", "This software is licensed under",
              "This program is licensed under", "This file is licensed under")
GNU_HEADER = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) "
              "any later version.")
ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307")


def long_texts() -> list[tuple[str, str]]:
    """The texts in files: with and without the advice after the terms, with the publisher's
    present and former address, and as wrapped lines or one line per paragraph."""
    found = []
    for file in sorted(files(__package__).joinpath("known_licences").iterdir(), key=lambda f: f.name):
        whole = file.read_text("utf-8")
        terms = re.match(r"(?s).*END OF TERMS AND CONDITIONS", whole)
        texts = {whole, terms[0] if terms else whole}
        texts |= {t.replace(*ADDRESSES) for t in texts}
        texts |= {re.sub(r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " ", t) for t in texts}
        found += [(file.name.removesuffix(".txt"), t) for t in sorted(texts)]
    return found


def notices() -> list[tuple[str, str]]:
    """Lines that state a licence by one of its names."""
    names = {k: list(v) for k, v in NAMES.items()}
    found = [("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
             ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this")]
    for short, long, versions in GNU:
        for version in versions:
            known = f"{short}-{version}"
            names[known] = []
            for v in {version, version.removesuffix(".0")}:
                names[known] += [f"{name}{between}{v}" for between in (" version ", " v", " ")
                                 for name in (f"GNU {long}", f"GNU {short}", short)] + [f"{short}v{v}"]
                found += [(known, GNU_HEADER.format(what, long, v)) for what in ("program", "library", "software")]
            found += [(known, f"SPDX-License-Identifier: {known}{end}") for end in ("-only", "-or-later")]
    for short, long in CREATIVE_COMMONS.items():
        names[f"CC-{short}-4.0"] = [f"CC {short} 4.0", f"Creative Commons {long} 4.0 International License",
                                    f"Creative Commons {long} 4.0 License"]
    for known, called in names.items():
        found += [(known, f"{statement} {the}{name}.") for statement in STATEMENTS for the in ("", "the ", "a ")
                  for name in called]
        found.append((known, f"SPDX-License-Identifier: {known}"))
    return found


#: SPDX identifiers with a text that stands for the licence.
KNOWN = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_WARRANTY}"),
    ("0BSD", f"{ISC_GRANT}.\n{ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{BSD_START}\n{BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{BSD_START}\n{BSD_NAMES}\n{BSD_WARRANTY}"),
    *long_texts(),
    *notices(),
]
