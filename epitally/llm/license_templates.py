"""Text templates for detecting common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template text, its licence label, and the fraction of its words a span must match in order."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


# Short phrases that name a licence. These require an exact word-for-word match.
PHRASES = (
    LicenseTemplate("mit-phrase", "mit", "under the MIT License"),
    LicenseTemplate("apache-2-phrase", "apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc-phrase", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-sa-phrase", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd-phrase", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-phrase", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc0-phrase", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2-phrase", "gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3-phrase", "gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl-phrase", "lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl-phrase", "agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl-2-phrase", "mpl-2", "Mozilla Public License Version 2.0"),
    LicenseTemplate("reserved-phrase", "all-rights-reserved", "All rights reserved"),
    LicenseTemplate("mit-tag", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-2-tag", "apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd-tag", "bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("gpl-2-tag", "gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3-tag", "gpl-3", "SPDX-License-Identifier: GPL-3.0"),
)

# Opening clauses of the standard licence notices. These are often lightly edited, so they use
# fuzzy matching.
NOTICES = (
    LicenseTemplate(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        0.7,
    ),
    LicenseTemplate(
        "apache-2-notice",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        0.85,
    ),
    LicenseTemplate(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer",
        0.7,
    ),
    LicenseTemplate(
        "gnu-notice",
        "gpl-family",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.7,
    ),
    LicenseTemplate(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        0.7,
    ),
    LicenseTemplate(
        "mpl-2-notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        0.7,
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
        0.7,
    ),
)

TEMPLATES = PHRASES + NOTICES
