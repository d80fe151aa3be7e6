"""Known licence sentences and the order in which each licence states them.

Sentences are compared by their words alone, so case, punctuation, comment
marks and line breaks don't matter.
"""

#: How the GNU licences' notices go on after the name of the program.
FREE_SOFTWARE = "is free software: you can redistribute it and/or modify it under the terms of the"
#: Name in identifiers, title and version of the GNU licences.
GNU_LICENSES = [
    ("gpl2", "GNU General Public License", "2"),
    ("gpl3", "GNU General Public License", "3"),
    ("lgpl2", "GNU Library General Public License", "2"),
    ("lgpl21", "GNU Lesser General Public License", "2.1"),
    ("lgpl3", "GNU Lesser General Public License", "3"),
    ("agpl3", "GNU Affero General Public License", "3"),
]

#: SPDX identifiers of the GNU licences, without "only" or "or later".
GNU_IDENTIFIERS = {"gpl2": "GPL-2.0", "gpl3": "GPL-3.0", "lgpl2": "LGPL-2.0", "lgpl21": "LGPL-2.1", "lgpl3": "LGPL-3.0", "agpl3": "AGPL-3.0"}

#: How licences are named in statements such as "This project is licensed under the MIT License", by SPDX identifier.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v. 2.0"],
    "BSL-1.0": ["the Boost Software License 1.0", "the Boost Software License, Version 1.0"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the Creative Commons Zero v1.0 Universal license"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPLv3"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the LGPLv3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the AGPLv3"],
    **{
        f"GPL-{v}.0-or-later": [f"the GNU General Public License, version {v}{later}" for later in (" or later", " or any later version", ", or (at your option) any later version")]
        for v in (2, 3)
    },
}
#: What such a statement begins with.
SUBJECTS = ["", *[f"{this} {thing} is " for this in ("This", "The") for thing in ("project", "software", "work", "code", "source code", "library", "program", "package", "file", "repository")]]
VERBS = ["licensed under", "released under", "distributed under", "available under", "made available under", "licensed under the terms of", "distributed under the terms of"]
#: Tags that name a licence by its identifier.
TAGS = ["SPDX-License-Identifier", "License", "Licence"]

#: Identifier and wording of known licence sentences.
SENTENCES = [
    ("apache2-grant", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'),
    (
        "apache2-grant",
        'licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    ),
    ("apache2-copy", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"),
    ("apache2-copy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    (
        "apache2-warranty",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ),
    ("apache2-terms", "See the License for the specific language governing permissions and limitations under the License"),
    (
        "mit-grant",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    (
        "mit-warranty",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    ),
    (
        "isc-grant",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "isc-grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    *[
        (f"{name}-later", f"{FREE_SOFTWARE} {title} as published by the Free Software Foundation, either version {version}, or (at your option) any later version")
        for name, title, number in GNU_LICENSES
        for version in (number, f"{number} of the License")
    ],
    *[
        (f"{name}-only", f"{FREE_SOFTWARE} {wording}")
        for name, title, number in GNU_LICENSES
        for wording in (
            f"{title} version {number} as published by the Free Software Foundation",
            f"{title}, version {number}, as published by the Free Software Foundation",
            f"{title} as published by the Free Software Foundation, version {number} of the License",
        )
    ],
    (
        "gpl-warranty",
        "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
        "or FITNESS FOR A PARTICULAR PURPOSE",
    ),
    (
        "bsd-grant",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    (
        "bsd-binary",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution",
    ),
    ("bsd-advertising", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    # The holder's name comes before these two.
    ("bsd-endorsement", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    (
        "bsd-warranty",
        "ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE "
        "ARE DISCLAIMED",
    ),
    ("mpl2-grant", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl2-grant", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("epl2-grant", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"),
    ("unlicense-grant", "This is free and unencumbered software released into the public domain"),
    (
        "zlib-grant",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions",
    ),
    (
        "boost-grant",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        "covered by this license",
    ),
    ("cc0-grant", "has waived all copyright and related or neighboring rights to this work"),
    *[(f"name {license}", f"{subject}{verb} {name}") for license, names in NAMES.items() for name in names for subject in SUBJECTS for verb in VERBS],
    *[(f"name {license}", f"{tag}: {license}") for license in [*NAMES, *[f"{spdx}-{kind}" for spdx in GNU_IDENTIFIERS.values() for kind in ("only", "or-later")]] for tag in TAGS],
    *[(f"name {spdx}-only", f"{tag}: {spdx}") for spdx in GNU_IDENTIFIERS.values() for tag in TAGS],
]

#: Licence (SPDX identifier) and the sentences that state it, in order.
RULES = [
    ("Apache-2.0", ["apache2-grant", "apache2-copy", "apache2-warranty", "apache2-terms"]),
    ("Apache-2.0", ["apache2-grant"]),
    ("MIT", ["mit-grant", "mit-warranty"]),
    ("ISC", ["isc-grant"]),
    *[
        (f"{spdx}-{kind}", [f"{name}-{'later' if kind == 'or-later' else 'only'}", *warranty])
        for name, spdx in GNU_IDENTIFIERS.items()
        for kind in ("or-later", "only")
        for warranty in (["gpl-warranty"], [])
    ],
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement", "bsd-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("MPL-2.0", ["mpl2-grant"]),
    ("EPL-2.0", ["epl2-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("CC0-1.0", ["cc0-grant"]),
    *[(name.removeprefix("name "), [name]) for name in dict.fromkeys(name for name, _ in SENTENCES) if name.startswith("name ")],
]
