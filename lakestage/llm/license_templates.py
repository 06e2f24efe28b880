"""Text templates for detecting common licenses."""

import re
from dataclasses import dataclass
from itertools import accumulate, pairwise

# Matches digits, lowercase letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """A passage that identifies a license, with required key phrases in square brackets.

    A matching text may substitute the other words and insert or omit a few. A template should
    therefore be a single sentence without long variable parts. A label can have multiple templates.
    """

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.lower())

    @property
    def key_phrases(self) -> list[list[int]]:
        """The word positions of each key phrase."""
        parts = re.split(r"[\[\]]", self.text.lower())
        offsets = accumulate(
            (len(re.findall(WORD_PATTERN, part)) for part in parts), initial=0
        )
        positions = [list(range(start, end)) for start, end in pairwise(offsets)]
        return [phrase for phrase in positions[1::2] if phrase]


# Unversioned names of three license families.
FAMILY_NAMES = (
    LicenseTemplate("mit", "[MIT License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("gpl", "[General Public License]"),
)

# Sentences from license texts and from the notices that reference them.
NOTICES = (
    LicenseTemplate(
        "agpl", "under the terms of the GNU [Affero General Public License]"
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate("apache-2.0", "[Apache License] Version [2.0], January 2004"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate("cc-by", "[CC BY 4.0]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc0", "[CC0 1.0]"),
    LicenseTemplate("gpl-2.0", "[GNU General Public License], [version 2]"),
    LicenseTemplate(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License",
    ),
    LicenseTemplate("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenseTemplate("gpl-3.0", "[GNU General Public License], [version 3]"),
    LicenseTemplate(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    LicenseTemplate("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU [Lesser General Public License]"
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and [associated documentation] files",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
