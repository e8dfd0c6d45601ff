"""Reference texts of common license notices, labelled with lowercase SPDX-style identifiers."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """The reference text of a license notice. A fuzzy match must also contain all `key_phrases` word for word."""

    label: str
    wording: str
    key_phrases: tuple[str, ...]


def _exact_phrase_notice(label: str, phrase: str) -> LicenseNotice:
    return LicenseNotice(label, phrase, (phrase,))


# Maps each base phrase to its label. Every occurrence is reported, regardless of context.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_GNU_GRANT_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = (
    ("gpl-2.0", "General Public License", "2"),
    ("gpl-3.0", "General Public License", "3"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3.0", "Lesser General Public License", "3"),
    ("agpl-3.0", "Affero General Public License", "3"),
)
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

_TEXT_NOTICES = (
    *(_exact_phrase_notice(label, phrase) for phrase, label in BASE_PHRASES.items()),
    _exact_phrase_notice("mit", "MIT License"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("permission is hereby granted", "without restriction"),
    ),
    _exact_phrase_notice("apache-2.0", "Apache License 2.0"),
    _exact_phrase_notice("apache-2.0", "Apache License, Version 2.0"),
    LicenseNotice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        ("apache", "in compliance with"),
    ),
    LicenseNotice(
        "bsd-2-clause", _BSD_CLAUSES, ("are permitted", "must retain", "must reproduce")
    ),
    LicenseNotice(
        "bsd-3-clause",
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
        ("are permitted", "must retain", "endorse or promote"),
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "is hereby granted"),
    ),
    _exact_phrase_notice("mpl-2.0", "Mozilla Public License, Version 2.0"),
    LicenseNotice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        ("mozilla public", "2.0"),
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered", "public domain"),
    ),
    _exact_phrase_notice("cc0-1.0", "CC0 1.0"),
    *(
        _exact_phrase_notice(label, f"GNU {name}, version {version}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        LicenseNotice(
            label,
            _GNU_GRANT_TEMPLATE.format(name=name, version=version),
            (f"GNU {name}", f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        _exact_phrase_notice(f"cc-{code}", f"CC {code}")
        for code in _CREATIVE_COMMONS_TERMS
    ),
    *(
        _exact_phrase_notice(f"cc-{code}", f"Creative Commons {name}")
        for code, name in _CREATIVE_COMMONS_TERMS.items()
    ),
)

# Each license can also be declared with an SPDX tag. A trailing version or suffix, as in CC-BY-4.0, still matches.
_SPDX_LABELS = dict.fromkeys(
    notice.label for notice in _TEXT_NOTICES if notice.label != "reserved"
)

NOTICES = (
    *_TEXT_NOTICES,
    *(
        _exact_phrase_notice(label, f"SPDX-License-Identifier: {label}")
        for label in _SPDX_LABELS
    ),
)
