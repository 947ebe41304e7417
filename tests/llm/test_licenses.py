import math
import random
import re
import textwrap
from collections import Counter
from pathlib import PurePath

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airshed.llm.license_templates import (
    LICENSE_GRANTS,
    PROPRIETARY,
    LICENSE_TITLES,
    default_templates,
)
from airshed.llm.licenses import scan_licenses
from airshed.session import create_small_df
from tests.llm.support import CONFLICTING_COLUMNS, LONG_TEXT, generate_text

SCHEMA = "doc_id bigint, path string, text string"
COPYRIGHT = "Copyright (c) 2020 Someone Made Up. All rights reserved.\n\n"
BSD_FILE = COPYRIGHT + LICENSE_GRANTS["BSD-3-Clause"].replace(". ", ".\n\n").replace(
    ": ", ":\n\n"
)
GPL_HEADER = textwrap.indent(
    f"{COPYRIGHT}{LICENSE_GRANTS['GPL-2.0']}\n", "# ", lambda line: True
)

# Synthetic file tree: (path, text, expected license, doc_id of the file that declares it).
FILE_TREE_CASES = [
    (
        "app/LICENSE",
        f"MIT License\n\n{COPYRIGHT}{LICENSE_GRANTS['MIT']}\n\n{generate_text(1, 80)}",
        "MIT",
        0,
    ),
    ("app/src/deep/main.py", "print(1)", "MIT", 0),
    ("app/vendor/COPYING.txt", BSD_FILE, "BSD-3-Clause", 2),
    ("/app//vendor/./lib/a.c", None, "BSD-3-Clause", 2),
    ("app/vendor/b.py", f"{GPL_HEADER}\nimport os", "GPL-2.0", 4),
    ("app/vendor/c.py", "", "BSD-3-Clause", 2),
    ("app/src/LICENSE.md", "Ask us about a license for the pictures.", "MIT", 0),
    (
        "application/d.py",
        "My driving licence was released under the bridge.",
        None,
        None,
    ),
    (
        "notes.txt",
        f"{LONG_TEXT}\nLicenced under the Apache Licence, version 2.",
        "Apache-2.0",
        8,
    ),
    (None, "// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1", 9),
    (None, "All rights reserved.", PROPRIETARY, 10),
    (None, None, None, None),
    ("both/LICENSE-B", "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", 12),
    ("both/LICENSE-A", "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", 13),
    ("both/e", "", "CC-BY-NC-4.0", 12),
    (None, "Mit oder ohne? Mit. Apache!", None, None),
]


@pytest.fixture
def no_python(spark, monkeypatch):
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(0)), name, None)
    for name in ("udf", "arrow_udf", "pandas_udf"):
        monkeypatch.setattr(F, name, None)


def test_files_declare_license_or_inherit_from_nearest_ancestor(spark, no_python):
    rows = [
        (doc_id, path, text) for doc_id, (path, text, *_) in enumerate(FILE_TREE_CASES)
    ]
    files_df = create_small_df(spark, [*rows, rows[4], (None, "app/f", "")], SCHEMA)
    scanned_df = scan_licenses(
        files_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(1)))
    )
    null_id_row, *actual = scanned_df.orderBy("doc_id").collect()
    assert actual.pop(4) == actual[4]
    assert [(row.license, row.stated_in) for row in actual] == [
        case[2:] for case in FILE_TREE_CASES
    ]
    assert [row.origin for row in (actual[0], null_id_row, actual[7])] == [
        "own",
        "inherited",
        None,
    ]


LICENSE_REFERENCE_NOTICE = """All rights reserved. Use of this source code is governed by a BSD-style
license that can be found in the LICENSE file."""
# Maps a synthetic header to the expected license of its file in an MIT-licensed directory.
HEADER_CASES = {
    "# SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0-only",
    "SPDX-License-Identifier: SSPL-1.0": "unknown",
    "/* SPDX-License-Identifier: Zlib */": "unknown",
    "<!-- SPDX-License-Identifier: MIT OR Apache-2.0 -->": "MIT OR Apache-2.0",
    "SPDX-License-Identifier: (GPL-2.0+ WITH Note) AND (Foo)": "(GPL-2.0+ WITH Note) AND (unknown)",
    "SPDX-License-Identifier: BSD-4-Clause": "unknown",
    "All rights reserved.\n\nLicensed under the Server Side Covenant.": "unknown",
    "This work is not licensed under the MIT License.": "unknown",
    "Not licensed under the MIT License. Released under the GNU GPL v3.": "GPL-3.0",
}


def test_header_inherits_only_when_it_references_license_file(spark, no_python):
    files = [
        ("app/LICENSE", LICENSE_GRANTS["MIT"]),
        ("app/a", LICENSE_REFERENCE_NOTICE),
        ("elsewhere/a", LICENSE_REFERENCE_NOTICE),
    ]
    files += [("app/b", f"{header}\n\nimport os") for header in HEADER_CASES]
    files_df = create_small_df(
        spark, [(doc_id, *file) for doc_id, file in enumerate(files)], SCHEMA
    )
    _, *actual = (
        scan_licenses(files_df).orderBy("doc_id").select("license", "origin").collect()
    )
    assert actual == [
        ("MIT", "inherited"),
        *((n, "own") for n in ("unknown", *HEADER_CASES.values())),
    ]


def test_scan_matches_brute_force_cosine_similarity_and_ancestor_lookup(spark):
    def count_terms(text):
        normalized = re.sub(r"(?<=\d)\.0\b", "", text.lower())
        return Counter(re.findall(r"[a-z]+|\d+(?:\.\d+)?", normalized))

    templates = default_templates(spark).collect()
    license_terms = {
        (name, term) for name, text in templates for term in count_terms(text)
    }
    doc_freq = Counter(term for _, term in license_terms)
    num_licenses = len({name for name, _ in templates})

    def compute_tfidf(text):
        idf = {
            term: 1 + math.log((1 + num_licenses) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    template_vectors = [(name, compute_tfidf(text)) for name, text in templates]

    def find_matches(text):
        paragraphs = text.split("\n\n")
        passages = [
            " ".join(paragraphs[i:j])
            for j in range(len(paragraphs) + 1)
            for i in range(j)
        ]
        for vector in map(compute_tfidf, passages + re.split(r"\n|(?<=[.!?])\s", text)):
            cosine, name = max(
                (sum(w * ref[t] for t, w in vector.items()), n)
                for n, ref in template_vectors
            )
            if cosine >= 0.75:
                yield name, pytest.approx(cosine, abs=1e-5)

    # Synthetic data: license grants with progressively more words replaced, inside filler text.
    rng, rows = random.Random(0), []
    for doc_id in range(60):
        grant = LICENSE_GRANTS[
            rng.choice(["MIT", "ISC", "Apache-2.0", "MPL-2.0", "Unlicense"])
        ]
        noisy_words = (
            f"z{word}" if rng.random() < doc_id / 150 else word
            for word in grant.split()
        )
        directory = "/".join(rng.choices("ab", k=rng.randint(1, 4)))
        text = f"{generate_text(doc_id, 30)}\n\n{' '.join(noisy_words)}\n\n{generate_text(-doc_id, 9)}"
        rows.append(
            (doc_id, f"{directory}/{'LICENSE' if doc_id % 5 == 0 else doc_id}", text)
        )
    rows = list({row[1]: row for row in rows}.values())
    declared = {}
    for doc_id, path, text in rows:
        if matches := [*find_matches(text)] or [("unknown", None)] * (
            "Licensed under" in text
        ):
            declared[path] = doc_id, matches

    actual = scan_licenses(create_small_df(spark, rows, SCHEMA)).collect()
    for row in actual:
        lookup_paths = [
            row.path,
            *(f"{directory}/LICENSE" for directory in PurePath(row.path).parents),
        ]
        source_id, matches = next(
            (declared[p] for p in lookup_paths if p in declared), (None, [(None, None)])
        )
        assert row.stated_in == source_id
        assert (row.license, row.cosine) in matches
    assert {row.origin for row in actual} == {"own", "inherited", None}


def test_primary_license_takes_precedence_over_bundled_licenses(spark):
    bundled = f"\n\n{generate_text(2, 200)}\n\nBundled parts:\n\n{LICENSE_GRANTS['MIT']}\n\n{BSD_FILE}"
    headers = LICENSE_TITLES | {
        "BSD-3-Clause": f"BSD 3-Clause License\n\n{BSD_FILE}",
        "ISC": COPYRIGHT + LICENSE_GRANTS["ISC"],
    }
    rows = [
        (1, f"{name}/LICENSE", header + bundled) for name, header in headers.items()
    ]
    actual = (
        scan_licenses(create_small_df(spark, rows, SCHEMA))
        .select("path", "license")
        .collect()
    )
    assert dict(actual) == {f"{name}/LICENSE": name for name in headers}


def test_supports_custom_templates_and_root_license_file(spark):
    custom_template = "House", "Keep it in the family."
    templates_df = create_small_df(
        spark, [custom_template], "license string, text string"
    )
    files_df = create_small_df(
        spark, [(1, "LICENSE", "keep it in the family"), (2, "a/b", "")], SCHEMA
    )
    actual = scan_licenses(files_df, templates_df).select("license", "cosine").collect()
    assert actual == [("House", 1)] * 2
    assert scan_licenses(files_df.limit(0), templates_df.limit(0)).collect() == []


def test_custom_template_headers_match_in_full_regardless_of_vocabulary(
    spark, no_python
):
    # Synthetic licenses: one with no English words and one that spans twelve paragraphs.
    license_texts = {
        "Haus": "Weitergabe nur innerhalb der Familie.\n\nJeder Verkauf ist untersagt.",
        "Long": "\n\n".join(f"Permission {generate_text(n, 12)}" for n in range(12)),
    }
    templates_df = create_small_df(
        spark, license_texts.items(), "license string, text string"
    )
    # "os" occurs in the "Long" template, so "import os" would legitimately extend that match.
    code = {"Haus": "import os", "Long": "import json"}
    rows = [
        (1, f"{name}.py", f"{code[name]}\n\n{text}\n\nprint()")
        for name, text in license_texts.items()
    ]
    result_df = scan_licenses(
        create_small_df(spark, rows, SCHEMA), templates_df
    ).orderBy("path")
    assert result_df.select("license", "cosine").collect() == [("Haus", 1), ("Long", 1)]
