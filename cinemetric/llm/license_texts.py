"""Sentences of public licence texts and usual notices, and the rules that name licences by them.

Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

#: Names under which notices mention a licence.
_NAMES = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0 License",
                   "Apache 2.0", "Apache-2.0 License", "Apache Software License 2.0", "Apache 2 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License",
                     "BSD 2-Clause \"Simplified\" License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
                     "BSD 3-Clause \"New\" or \"Revised\" License", "BSD-3-Clause"),
    "ISC": ("ISC License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0",
                "Mozilla Public License v2.0", "MPL 2.0", "MPLv2"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0",
                "Eclipse Public License v. 2.0", "EPL 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense", "Unlicense License"),
    "WTFPL": ("WTFPL", "Do What The Fuck You Want To Public License"),
    "CC0-1.0": ("CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"),
}
#: GNU licences: identifier, name, short name and versions.
_GNU = (
    ("GPL", "GNU General Public License", "GPL", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    ("LGPL", "GNU Library General Public License", "LGPL", ("2",)),
    ("AGPL", "GNU Affero General Public License", "AGPL", ("3",)),
)
#: Creative Commons licences: identifier and what its elements are called.
_CREATIVE = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: How notices lead to the name of a licence.
_LEADS = ("under", "under the", "under a", "under the terms of", "under the terms of the", "under either", "under either the",
          "under either of", "under either of the", "under the terms of either the")
#: Wordings of licences whose short name may mean something else.
_SHORT = {name: tuple(f"{verb} under {name}" for verb in ("licensed", "released", "distributed", "available"))
          for name in ("MIT", "ISC")}
#: First lines of licence texts.
_HEADINGS = {
    "MIT": ("The MIT License (MIT)",),
    "Apache-2.0": ("Apache License Version 2.0, January 2004",),
    "GPL-2.0-only": ("GNU General Public License Version 2, June 1991",),
    "GPL-3.0-only": ("GNU General Public License Version 3, 29 June 2007",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
}


def _gnu_names() -> dict[str, tuple[str, ...]]:
    names: dict[str, tuple[str, ...]] = {}
    later = ("or later", "or any later version", "or (at your option) any later version")
    by = "as published by the Free Software Foundation"
    unversioned: set[str] = set()
    for family, name, short, versions in _GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            numbers = dict.fromkeys((version, full))
            forms = [f"{long}{link}{number}" for number in numbers for long in (name, short, f"GNU {short}", f"{name} ({short})")
                     for link in (" ", " v", " version ", "v")]
            forms += [f"{name} {text}" for number in numbers for text in (
                f"version {number} {by}", f"{by}, version {number}", f"{by}, version {number} of the License")]
            names[f"{family}-{full}-only"] = (*forms, *(f"{form} only" for form in forms))
            names[f"{family}-{full}-or-later"] = (*(f"{form}+" for form in forms if form[-1].isdigit()), *(
                f"{form} {end}" for end in later
                for form in (*forms, *(f"{name} {by}, either version {number} of the License" for number in numbers))))
        # Without a version, any that was ever published may be chosen.
        first = versions[0] if "." in versions[0] else f"{versions[0]}.0"
        short_names = () if short in unversioned else (f"GNU {short}", short)
        names[f"{family}-{first}-or-later"] += (name, f"{name} ({short})", *short_names)
        unversioned.add(short)
    return names


def _creative_names() -> dict[str, tuple[str, ...]]:
    return {f"CC-{part}-{version}": (f"CC {part} {version}", f"Creative Commons {part} {version}", *(
        f"Creative Commons {name} {version}{end}" for end in ("", " International", " Unported", " Generic")
    ), *(f"Creative Commons {name}{end} {version}" for end in (" License", " International License")))
        for part, name in _CREATIVE.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")}


_ALL_NAMES = _NAMES | _gnu_names() | _creative_names()
_NOTICES = {
    f"{license} notice": "\n".join([
        *(f"{lead}: {x}" for lead in ("SPDX-License-Identifier", "License")
          for x in (license, license.replace("-or-later", "+").removesuffix("-only"))),
        *_HEADINGS.get(license, ()),
        *_SHORT.get(license, ()), *(f"{lead} {name}" for lead in _LEADS for name in names)])
    for license, names in _ALL_NAMES.items()
}
#: Known sentences by identifier; each line is one wording.
SENTENCES = _NOTICES | {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "mit-name": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version.",
    "gpl-name": "This work is licensed under the GNU General Public License, version 3.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.\n"
                 "nor the names of its contributors may be used to endorse or promote products derived from this software "
                 "without specific prior written permission.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                  "option) any later version.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.\n"
                 "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted.",
    "mpl-2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-1-use": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                   "accompanying documentation covered by this license",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                  "alter it and redistribute it freely, subject to the following restrictions:",
    "wtfpl-text": "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it "
                  "is allowed as long as the name is changed.",
}
#: Licences by the sentences that must follow each other, unknown ones between them aside.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-grant", "apache-use")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-licensed",)),
    ("Apache-2.0", ("apache-name",)),
    ("GPL-3.0-only", ("gpl-name",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("GPL-2.0-or-later", ("gpl-2-free",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("MPL-2.0", ("mpl-2-form",)),
    ("MPL-1.1", ("mpl-1-use",)),
    ("Unlicense", ("unlicense-free",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("WTFPL", ("wtfpl-text",)),
    ("Apache-2.0", ("apache-grant",)),
    *((license, (f"{license} notice",)) for license in _ALL_NAMES),
)
