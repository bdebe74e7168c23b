"""Name and standard notice templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies the license `label`. An `exact` template must match word for word."""

    label: str
    text: str
    exact: bool = False


# The three most common names in software license declarations.
BASE_NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("gpl", "General Public License", exact=True),
)

# Additional license names, and labels for selected SPDX identifiers.
_LABELS_BY_NAME = {
    "Affero General Public License": "agpl",
    "Lesser General Public License": "lgpl",
    "Free Documentation License": "gfdl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "Boost Software License": "bsl",
    "BSD License": "bsd",
    "ISC License": "isc",
    "CC0 1.0": "cc0",
    "All rights reserved": "all-rights-reserved",
}
_SPDX = (
    "mit",
    "apache",
    "gpl",
    "lgpl",
    "agpl",
    "mpl",
    "epl",
    "bsd",
    "isc",
    "unlicense",
)

# Creative Commons license labels, full names and versions.
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# The opening sentences of each license's standard notice.
_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *BASE_NAME_TEMPLATES,
    *(
        LicenseTemplate(label, name, exact=True)
        for name, label in _LABELS_BY_NAME.items()
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}", exact=True)
        for label in _SPDX
    ),
    *(
        LicenseTemplate(label, f"{name} {version}", exact=True)
        for label, terms in _CREATIVE_COMMONS.items()
        for name in (label, f"Creative Commons {terms}")
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    *(LicenseTemplate(label, notice) for label, notice in _NOTICES.items()),
)
