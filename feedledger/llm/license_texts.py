"""Reference phrases and templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A sentence from a license or its notice.

    ``keyword`` is the word that distinguishes the sentence from generic license text. Templates
    that share a keyword are treated as variants of the same notice.
    """

    label: str
    keyword: str
    text: str


# Phrases that explicitly name a license, lowercased and without punctuation.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices for common public licenses, plus distinctive sentences from some license texts.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "mit", "Released under the MIT License."),
    LicenseTemplate(
        "mit",
        "charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    LicenseTemplate(
        "apache-2", "apache", "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate(
        "mpl-2",
        "mozilla",
        "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "gpl-2", "gnu", "Licensed under the GNU General Public License, version 2."
    ),
    LicenseTemplate(
        "gpl-3", "gnu", "Licensed under the GNU General Public License, version 3."
    ),
    LicenseTemplate(
        "lgpl-2.1",
        "gnu",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
    ),
    LicenseTemplate(
        "lgpl-3",
        "gnu",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ),
    LicenseTemplate(
        "agpl-3",
        "gnu",
        "Licensed under the GNU Affero General Public License, version 3.",
    ),
    LicenseTemplate(
        "bsd",
        "redistribution",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    LicenseTemplate(
        "isc",
        "fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    LicenseTemplate(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication."),
    LicenseTemplate("cc-by", "cc", "Licensed under CC BY 4.0."),
    LicenseTemplate("cc-by-nc", "cc", "Licensed under CC BY-NC 4.0."),
    LicenseTemplate("cc-by-sa", "cc", "Licensed under CC BY-SA 4.0."),
    LicenseTemplate(
        "cc-by", "commons", "Creative Commons Attribution 4.0 International License."
    ),
    LicenseTemplate(
        "cc-by-nc",
        "commons",
        "Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    LicenseTemplate(
        "cc-by-sa",
        "commons",
        "Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved."),
)
