"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license, with its SPDX-style id and category (``terms``)."""

    license: str
    terms: str
    text: str


# License id -> (category, names used in one-line notices).
LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "BSD": (
        "permissive",
        ["the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"],
    ),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2", "the GPLv2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3", "the GPLv3"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC0-1.0": ("public-domain", ["CC0 1.0"]),
    "Unlicense": ("public-domain", ["the Unlicense"]),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        [
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
    ),
    "Proprietary": ("restricted", []),
}

NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# Standard license headers and grant clauses.
PARAGRAPHS = {
    "Proprietary": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation; either
        version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
}

TEMPLATES = (
    *(
        LicenseTemplate(name, LICENSES[name][0], text)
        for name, text in PARAGRAPHS.items()
    ),
    *(
        LicenseTemplate(name, terms, f"{prefix} {title}.")
        for name, (terms, titles) in LICENSES.items()
        for title in titles
        for prefix in NOTICE_PREFIXES
    ),
)
