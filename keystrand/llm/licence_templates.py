"""Text templates for detecting common licences: standard notices and opening grant clauses."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """One text variant of a licence. A ``reservation`` of rights applies only if the file matches no licence grant."""

    licence: str
    text: str
    reservation: bool = False


# Maps SPDX identifiers to the licence names used in one-line notices.
_LICENCE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
}
_NOTICES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
)

# The recommended GNU header, and the opening paragraphs of other licence texts and headers.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either {} of the License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
# Titles of the licence texts that contain none of the templates above.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "CC0 1.0 Universal",
}


def build_common_templates() -> list[LicenceTemplate]:
    """Build the default templates: notices, SPDX tags, headers, grants, titles and the all-rights-reserved notice."""
    templates = [
        LicenceTemplate(licence, text)
        for licence, text in (*_GRANTS.items(), *_TITLES.items())
    ]
    for licence, names in _LICENCE_NAMES.items():
        templates.append(
            LicenceTemplate(licence, f"SPDX-License-Identifier: {licence}")
        )
        templates.extend(
            LicenceTemplate(licence, notice.format(name))
            for name in names
            for notice in _NOTICES
        )
        if names[0].startswith("GNU"):
            templates.append(
                LicenceTemplate(licence, _GNU_HEADER.format(*names[0].split(", ")))
            )
    return [
        *templates,
        LicenceTemplate(
            "All-Rights-Reserved", "All rights reserved.", reservation=True
        ),
    ]
