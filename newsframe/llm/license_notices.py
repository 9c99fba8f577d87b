"""Templates for common license notices, labelled by SPDX identifier."""

# Names used for each license in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}

# Phrases that precede the license name in a one-line notice.
NOTICE_PREFIXES = (
    "licensed under",
    "licensed under a",
    "licensed under the",
    "released under",
    "released under the",
    "distributed under the",
    "under the terms of the",
)

# Standard boilerplate that each license's publisher asks authors to include.
NOTICE_PARAGRAPHS = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ),
    (
        "GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# All templates, as (license, text) pairs.
LICENSE_TEMPLATES = (
    *(
        (spdx, f"{prefix} {name}")
        for spdx in LICENSE_NAMES
        for name in LICENSE_NAMES[spdx]
        for prefix in NOTICE_PREFIXES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES),
    *NOTICE_PARAGRAPHS,
)
