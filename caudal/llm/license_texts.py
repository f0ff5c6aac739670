"""Text templates for detecting common licenses: short notices, file headers and grants."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text with its unique template name and SPDX license identifier."""

    template: str
    license: str
    text: str


_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software "
    "Foundation, either version {version} of the License, or (at your option) any later version."
)

# GNU licenses as (SPDX identifier, title, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
# Creative Commons licenses as (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# License texts as (SPDX identifier, template kind, text).
_LICENSE_TEXTS = (
    ("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved."),
    ("MIT", "notice", "under the MIT License"),
    (
        "MIT",
        "grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("Apache-2.0", "notice", "Apache License, Version 2.0"),
    ("Apache-2.0", "short notice", "under the Apache 2.0 license"),
    ("BSD-2-Clause", "grant", _BSD_TWO_CLAUSES),
    ("BSD-3-Clause", "grant", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    (
        "ISC",
        "grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "header",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "notice", "CC0 1.0 Universal"),
    *(
        (spdx_id, "notice", f"{title}, version {version}")
        for spdx_id, title, version in _GNU_LICENSES
    ),
    *(
        (spdx_id, "header", _GNU_HEADER.format(title=title, version=version))
        for spdx_id, title, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{abbrev}-4.0", "notice", f"CC {abbrev} 4.0")
        for abbrev, _ in _CREATIVE_COMMONS
    ),
    *(
        (f"CC-{abbrev}-4.0", "title", f"Creative Commons {full_name} 4.0")
        for abbrev, full_name in _CREATIVE_COMMONS
    ),
)

TEMPLATES = tuple(
    LicenseTemplate(f"{spdx_id} {kind}", spdx_id, text)
    for spdx_id, kind, text in _LICENSE_TEXTS
)
TEMPLATE_SCHEMA = "template string, license string, text string"
