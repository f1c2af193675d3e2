"""Licence names and notice templates used to train the licence classifier."""

from __future__ import annotations

UNKNOWN = "unknown"

# Common names for the licences in each family.
_LICENCE_ALIASES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "BSD": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "Apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ),
    "GPL": ("GNU General Public License", "GPL", "GPLv2", "GPLv3"),
    "AGPL": ("GNU Affero General Public License", "AGPL", "AGPLv3"),
    "CC-BY": ("CC BY 4.0", "CC BY", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
    # Dummy names, so that the surrounding template text alone is not classified as a licence.
    UNKNOWN: (
        "Example License",
        "Example Public License, Version 2.0",
        "same terms",
        "law",
    ),
}

# Notice sentences with a placeholder for the licence name.
_NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Released under {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}, version 3 or later.",
    "The text is available under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Excerpts from licence texts and standard headers, as (family, required key phrase, text).
_LICENCE_EXCERPTS = (
    (
        "MIT",
        "free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    (
        "BSD",
        "source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    (
        "Apache",
        "Apache License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    (
        "MPL",
        "Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        (
            family,
            _LICENCE_ALIASES[family][0],
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {_LICENCE_ALIASES[family][0]} as published by the Free Software Foundation.",
        )
        for family in ("LGPL", "GPL", "AGPL")
    ),
    (
        "public-domain",
        "public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "public-domain",
        "public domain",
        "This work has been dedicated to the public domain.",
    ),
    ("proprietary", "all rights reserved", "All rights reserved."),
    (
        "proprietary",
        "all rights reserved",
        "Copyright (c) the authors. All rights reserved.",
    ),
    (
        "proprietary",
        "written permission",
        "No part of this work may be reproduced without the prior written permission of the owner.",
    ),
    (
        "proprietary",
        "proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
)

# Ordinary sentences that share vocabulary with licence notices.
_HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "Er kam mit dem Zug und ging mit ihr.",
    "The Apache server was updated to version 2.0 last week.",
    "You need a license to drive on a public road.",
    "The bar is licensed to sell wine.",
    "The film was released under another title.",
    "All seats are reserved, and human rights are for all.",
    "The general public may use the library free of charge.",
    "A gnu is a large antelope.",
    "Mozilla makes a web browser, and BSD is an operating system.",
    "Please cc me by Friday.",
    "The creative team met in the commons.",
    "The domain is open to the public.",
    "This work is not finished, and the text is available in print.",
    "Permission was granted to copy the file.",
    "Read the terms and conditions before you use the software.",
)


def build_notice_templates() -> list[dict[str, str]]:
    """Return every ``template`` with its ``family`` and ``mark``, the key phrase a match requires.

    Templates in the ``UNKNOWN`` family are negative examples.
    """
    alias_notices = [
        (family, alias, template.format(alias))
        for family, aliases in _LICENCE_ALIASES.items()
        for alias in aliases
        for template in _NOTICE_TEMPLATES
    ]
    rows = [
        *alias_notices,
        *_LICENCE_EXCERPTS,
        *((UNKNOWN, "", text) for text in _HARD_NEGATIVES),
    ]
    return [dict(zip(("family", "mark", "template"), row, strict=True)) for row in rows]
