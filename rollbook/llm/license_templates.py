"""Notice and text templates for common licenses, labeled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """The reference text of a license notice.

    Attributes:
        essential: Words that a match must contain, regardless of its coverage. They distinguish a
            license from related licenses and from its other versions.
    """

    license: str
    text: str
    essential: str = ""


_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_GNU_NOTICES = (
    "This work is licensed under the GNU {kind} Public License, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {kind} Public License as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version.",
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

TEMPLATES = (
    Template("all-rights-reserved", "All rights reserved."),
    Template("MIT", "Released under the MIT License.", "MIT License"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache 2",
    ),
    Template("BSD-2-Clause", _BSD_CLAUSES),
    Template(
        "BSD-3-Clause",
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        "endorse promote",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    Template("CC0-1.0", "This work is marked with CC0 1.0 Universal.", "CC0"),
    *(
        Template(
            name, notice.format(kind=kind, version=version), f"GNU {kind} {version}"
        )
        for name, (kind, version) in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.", f"CC {code} 4")
        for code in _CREATIVE_COMMONS_TERMS
    ),
    *(
        Template(
            f"CC-{code}-4.0",
            f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
            f"Commons {terms} 4",
        )
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
)
