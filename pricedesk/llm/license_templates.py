"""Notice templates for license detection."""

import re
from typing import NamedTuple

# Applied to lowercased text: a run of anything but ASCII controls, spaces and punctuation.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseTemplate(NamedTuple):
    """A license notice and its label. Brackets mark the key phrases required for a match."""

    label: str
    notice: str

    def words(self) -> list[str]:
        """Return all words in the notice."""
        return _tokenize(self.notice)

    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """Return the word offset and words of each key phrase."""
        phrases = [
            (len(_tokenize(self.notice[: match.start()])), _tokenize(match[0]))
            for match in re.finditer(r"\[[^]]*]", self.notice)
        ]
        if not phrases or not all(words for _, words in phrases):
            raise ValueError(
                f"the template '{self.label}' needs key phrases, in [brackets]"
            )
        return phrases


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.lower())


# License family names, which match regardless of the surrounding text.
FAMILY_TEMPLATES = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)

# Standard short notices and opening text of common licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the [Boost Software License], Version [1.0]"
    ),
    LicenseTemplate("cc-by", "licensed under a [Creative Commons Attribution] License"),
    LicenseTemplate("cc-by-nc", "Licensed under [CC BY-NC]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial] License"),
    LicenseTemplate("cc-by-nd", "Licensed under [CC BY-ND]"),
    LicenseTemplate("cc-by-nd", "[Creative Commons Attribution-NoDerivatives] License"),
    LicenseTemplate("cc-by-sa", "Licensed under [CC BY-SA]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike] License"),
    LicenseTemplate("cc0-1.0", "[CC0 1.0] Universal"),
    LicenseTemplate("epl", "under the terms of the [Eclipse Public License]"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the [GNU General Public License], [version 2]"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the [GNU General Public License], [version 3]"
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate("mit", "Released under the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any [person obtaining a copy] of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
