"""Wording of common licence notices, by licence.

Full permission texts where they are short, else the notice that the licence
asks to be put into files, and the usual one-line statements.
"""

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

ZLIB_TEXT = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions"""

BOOST_TEXT = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
Software is furnished to do so"""

FDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {} or any later version published by the Free Software Foundation"""

#: Passages that open the full texts.
APACHE_OPENING = """Definitions. "License" shall mean the terms and conditions for use, reproduction, and distribution as defined by
Sections 1 through 9 of this document. "Licensor" shall mean the copyright owner or entity authorized by the copyright
owner that is granting the License."""

GPL2_OPENING = """By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free
software--to make sure the software is free for all its users. This General Public License applies to most of the Free
Software Foundation's software and to any other program whose authors commit to using it."""

GPL3_OPENING = """The GNU General Public License is a free, copyleft license for software and other kinds of works. The
licenses for most software and other practical works are designed to take away your freedom to share and change the
works. By contrast, the GNU General Public License is intended to guarantee your freedom to share and change all versions
of a program"""

AGPL3_OPENING = """The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
specifically designed to ensure cooperation with the community in the case of network server software."""

LGPL21_OPENING = """This license, the Lesser General Public License, applies to some specially designated software
packages--typically libraries--of the Free Software Foundation and other authors who decide to use it."""

LGPL3_OPENING = """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3
of the GNU General Public License, supplemented by the additional permissions listed below."""

MPL_OPENING = """1.4. "Covered Software" means Source Code Form to which the initial Contributor has attached the notice in
Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form, in each case
including portions thereof."""

CC0_OPENING = """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related
Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of
authorship and/or a database (each, a "Work")."""

#: Licence, kind of work, name and version of the GNU licences for programs.
GNU = [
    ("GPL-1.0", "program", "General Public License", "1"),
    ("GPL-2.0", "program", "General Public License", "2"),
    ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.0", "library", "Library General Public License", "2"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "program", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
]

#: Other licences by name, as they follow "licensed under the".
NAMES = [
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Zlib", "zlib License"),
    ("BSD", "BSD License"), ("BSD", "BSD 2-Clause License"), ("BSD", "BSD 3-Clause License"), ("BSD", "2-Clause BSD License"),
    ("BSD", "3-Clause BSD License"), ("BSD", "New BSD License"), ("BSD", "Simplified BSD License"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"), ("BSL-1.0", "Boost Software License 1.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0"), ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("Artistic-2.0", "Artistic License 2.0"),
]

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def gnu_notice(work: str, name: str, version: str) -> str:
    """The notice that the GNU licences ask to be put into files."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version.")


def statements(name: str) -> list[str]:
    """One-line statements of a licence by name; each has the five words that a scan needs."""
    return [f"{verb} under {name}." for verb in ("Licensed", "Released", "Distributed", "Available")] + [
        f"under the terms of {name}."]


def _gnu() -> list[tuple[str, str]]:
    found = []
    for licence, work, name, version in GNU:
        only = f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation"
        found += [(licence, gnu_notice(work, name, version)), (licence, only),
                  (licence, f"licensed under the GNU {name}, version {version}."), (licence, f"GNU {name}, version {version}"),
                  (licence, f"GNU {name} v{version}"), (licence, f"version {version} of the GNU {name}")]
        short = licence.split("-")[0]
        found += [(licence, s) for form in (f"the GNU {short} v{version}", f"the {short}v{version} license") for s in statements(form)]
    return found


def _creative_commons() -> list[tuple[str, str]]:
    found = [("CC0-1.0", CC0_OPENING), ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
             ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0")]
    for code, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            licence = f"CC-{code}-{version}"
            found += [(licence, f"Licensed under CC {code} {version}."), (licence, f"under the CC {code} {version} license"),
                      (licence, f"under a Creative Commons {name} {version}"), (licence, f"Creative Commons {name} {version} License"),
                      (licence, f"creativecommons.org/licenses/{code.lower()}/{version}")]
            if version == "4.0":
                found.append((licence, f"Licensed under a Creative Commons {name} 4.0 International License."))
    return found


TEMPLATES: list[tuple[str, str]] = [
    ("MIT", MIT_TEXT),
    ("ISC", ISC_TEXT),
    ("BSD", BSD_TEXT),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", APACHE_OPENING),
    ("MPL-2.0", MPL_NOTICE),
    ("MPL-2.0", MPL_OPENING),
    ("Unlicense", UNLICENSE_TEXT),
    ("Unlicense", "under the terms of the Unlicense."),
    ("Zlib", ZLIB_TEXT),
    ("BSL-1.0", BOOST_TEXT),
    *((f"GFDL-{version}", FDL_NOTICE.format(version)) for version in ("1.1", "1.2", "1.3")),
    ("GPL-2.0", GPL2_OPENING),
    ("GPL-3.0", GPL3_OPENING),
    ("AGPL-3.0", AGPL3_OPENING),
    ("LGPL-2.1", LGPL21_OPENING),
    ("LGPL-3.0", LGPL3_OPENING),
    *((licence, statement) for licence, name in NAMES for statement in statements(f"the {name}")),
    *_gnu(),
    *_creative_commons(),
]
