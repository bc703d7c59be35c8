"""Default templates for the license scanner.

Licenses in the same family differ by only a word or a digit, so every variant is listed. An
unlisted variant would be missed or misclassified as the most similar listed one.
"""

from collections.abc import Iterator

# Standard notices and opening clauses of public licenses, by SPDX identifier.
CLAUSES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
    ),
)

# GNU licenses as (identifier, title, versions).
GNU_LICENSES = (
    ("AGPL", "Affero General Public License", ("3",)),
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
)

# Creative Commons licenses: term combinations, term titles, and each version's edition name and
# title for the ND term.
CC_COMBINATIONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike"}
CC_VERSIONS = (
    ("3.0", "Unported", "NoDerivs"),
    ("4.0", "International", "NoDerivatives"),
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for family, title, versions in GNU_LICENSES:
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            publisher = (
                f"the Free Software Foundation, either version {version} of the License"
            )
            yield spdx_id, f"licensed under the GNU {title}, version {version}"
            yield spdx_id, f"under the terms of the GNU {title} as published by {publisher}"


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for version, edition, no_derivatives in CC_VERSIONS:
        titles = CC_TERMS | {"ND": no_derivatives}
        for terms in CC_COMBINATIONS:
            spdx_id = f"CC-{terms}-{version}"
            title = "-".join(map(titles.get, terms.split("-")))
            yield spdx_id, f"Licensed under CC {terms} {version}"
            yield spdx_id, f"Creative Commons {title} {version} {edition} License"


def _with_spdx_tags(*notices: tuple[str, str]) -> tuple[tuple[str, str], ...]:
    """Return the notices plus a tag for each SPDX-listed license, sorted by identifier."""
    spdx_ids = {
        spdx_id for spdx_id, _ in notices if not spdx_id.startswith("LicenseRef-")
    }
    tags = [(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids]
    return tuple(sorted([*notices, *tags]))


LICENSE_NOTICES = _with_spdx_tags(
    *CLAUSES, *_gnu_notices(), *_creative_commons_notices()
)
