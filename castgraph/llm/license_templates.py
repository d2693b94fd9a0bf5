"""Default templates for license detection, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a license. A license may have multiple templates."""

    license: str
    text: str


# The name of each license as it appears in a short notice.
_LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "the Eclipse Public License 2.0",
    "GFDL-1.3": "the GNU Free Documentation License, Version 1.3",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}

# Creative Commons license terms and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")

# Grant clauses of common licenses, and the headers recommended by their authors.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {kind} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _build_cc_templates(kind: str, version: str) -> list[Template]:
    full_name = "-".join(_CC_TERMS[term] for term in kind.split("-"))
    texts = (f"CC {kind} {version}", f"Commons {full_name} {version}")
    return [Template(f"CC-{kind}-{version}", text) for text in texts]


DEFAULT_TEMPLATES = (
    *(Template(spdx_id, f"under {name}") for spdx_id, name in _LICENSE_NAMES.items()),
    *(
        template
        for kind in _CC_KINDS
        for version in ("3.0", "4.0")
        for template in _build_cc_templates(kind, version)
    ),
    Template("AGPL-3.0", _GPL.format(kind="Affero General", version="3")),
    Template("Apache-2.0", _APACHE),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("GPL-2.0", _GPL.format(kind="General", version="2")),
    Template("GPL-3.0", _GPL.format(kind="General", version="3")),
    Template("ISC", _ISC),
    Template("LGPL-2.1", _GPL.format(kind="Lesser General", version="2.1")),
    Template("LGPL-3.0", _GPL.format(kind="Lesser General", version="3")),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template("MIT", _MIT),
    Template("MPL-2.0", _MPL),
    Template("Unlicense", _UNLICENSE),
)
