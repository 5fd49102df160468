"""Text templates for common licence grants and notices, labelled with SPDX identifiers."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice template. All ``required`` words must match, as they distinguish similar notices."""

    licence: str
    text: str
    required: str = ""


_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_GNU_LICENCES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_FORMS = (
    "under the GNU {name} Public License, version {version}",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "Public License as published by the Free Software Foundation, either version {version} of the "
    "License",
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

STANDARD_NOTICES = (
    Notice("MIT", "under the MIT License", "MIT License"),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Notice("BSD-2-Clause", _BSD_TERMS),
    Notice(
        "BSD-3-Clause",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
        "endorse promote",
    ),
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"),
    Notice(
        "MPL-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla 2",
    ),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    Notice("CC0-1.0", "CC0 1.0 Universal", "CC0 1"),
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        Notice(
            licence,
            template.format(name=name, version=version),
            f"GNU {name} {version}",
        )
        for licence, name, version in _GNU_LICENCES
        for template in _GNU_FORMS
    ),
    *(
        Notice(f"CC-{code}-4.0", text, text)
        for code, name in _CREATIVE_COMMONS.items()
        for text in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
)
