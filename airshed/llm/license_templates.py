"""Default templates for license detection: short notices, titles and grant clauses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, lit

PROPRIETARY = "LicenseRef-Proprietary"
# Identifier for templates that refer to a license file instead of naming a license.
SEE_LICENSE_FILE = "LicenseRef-See-License-File"

# SPDX identifiers mapped to the names used in license notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 License"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
_NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
)

_LICENSE_FILE_REFERENCES = (
    "Use of this source code is governed by a license that can be found in the LICENSE file.",
    """This source code is licensed under the license found in the LICENSE file in the root
    directory of this source tree.""",
    "See the LICENSE file in the project root for full license information.",
    "See the file LICENSE or COPYING for details.",
)

# The title at the start of each license's full text.
LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "PSF-2.0": "Python Software Foundation License Version 2",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International Public License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International Public License",
    "CC-BY-NC-SA-4.0": """Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International
        Public License""",
    "CC-BY-NC-ND-4.0": """Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International
        Public License""",
}

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_GNU_NOTICE_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

# The grant clause from each license's full text or standard header.
LICENSE_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_TEXT,
    "BSD-3-Clause": f"{_BSD_TEXT} {_NO_ENDORSEMENT_CLAUSE}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_NOTICE_TEMPLATE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE_TEMPLATE.format("General", "3"),
    "LGPL-2.1": _GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE_TEMPLATE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE_TEMPLATE.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license`` and ``text`` rows, possibly several per license."""
    templates = [*LICENSE_GRANTS.items(), *LICENSE_TITLES.items()]
    templates += [(SEE_LICENSE_FILE, text) for text in _LICENSE_FILE_REFERENCES]
    for license_id, names in _LICENSE_NAMES.items():
        templates += [
            (license_id, notice.format(name))
            for name in names
            for notice in _NOTICE_TEMPLATES
        ]
    license_ids, texts = (lit(list(column)) for column in zip(*templates, strict=True))
    return spark.tvf.inline(arrays_zip(license_ids, texts)).toDF("license", "text")
