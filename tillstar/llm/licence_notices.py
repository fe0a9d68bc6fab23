"""Default licence families and training text for the licence scanner."""

UNKNOWN = "unknown"

# The names by which each family is cited, including its SPDX identifiers.
LICENCE_NAMES = {
    "MIT": ("MIT License", "SPDX-License-Identifier: MIT", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
        "Apache License",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "BSD-style license",
    ),
    "ISC": ("ISC License", "SPDX-License-Identifier: ISC"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
    ),
    "MPL": ("Mozilla Public License", "Mozilla Public License, Version 2.0", "MPL-2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0",
        "CC0 1.0 Universal Public Domain Dedication",
        "The Unlicense",
    ),
}

# Sentence templates that grant a licence by name.
GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Copyright (c) the authors. All rights reserved. Use of this source code is governed by the {}.",
)

# The standard notices and opening paragraphs of the licences.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, "
        "or (at your option) any later version.",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
    ),
}

# Sentences that use licence vocabulary but do not grant a licence.
HARD_NEGATIVES = (
    "You need a license to fish here.",
    "The clinic is licensed under state law.",
    "The new version was released under a different name.",
    "The study was published by a team at MIT.",
    "The site runs on an Apache server.",
    "The park is open to the general public, free of charge.",
    "All seats are reserved.",
    "They campaign for the rights of all who work there.",
    "Version 2.0 of the software is available for download.",
    "A gnu can run for hours.",
    "The engine has 250 cc.",
    "The score was 4-0, after 3-1 and 2-0.",
    "See the license file for the terms and conditions.",
    "Copyright law gives authors control over their creative work.",
)

# Words too common to help identify a licence.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "any",
    "are",
    "as",
    "at",
    "be",
    "been",
    "by",
    "can",
    "for",
    "has",
    "in",
    "into",
    "is",
    "it",
    "no",
    "not",
    "of",
    "on",
    "or",
    "that",
    "the",
    "this",
    "to",
    "with",
    "you",
    "your",
)


def templates() -> dict[str, tuple[str, ...]]:
    """Return the templates for each family. A paragraph must match one for its prediction to be confirmed."""
    return {
        family: LICENCE_NAMES.get(family, ()) + NOTICES.get(family, ())
        for family in {**LICENCE_NAMES, **NOTICES}
    }


def build_notice_examples() -> list[tuple[str, str]]:
    """Return (family, paragraph) training examples."""
    grants = [
        (family, grant.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ]
    notices = [
        (family, notice) for family, texts in NOTICES.items() for notice in texts
    ]
    # Oversample so that each notice and hard negative has the same weight as all the grants for one licence name.
    return grants + (
        notices + [(UNKNOWN, sentence) for sentence in HARD_NEGATIVES]
    ) * len(GRANT_TEMPLATES)
