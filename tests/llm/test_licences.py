import math
import random
import re
import textwrap
from collections import Counter
from pathlib import PurePosixPath

import pytest

from mostrador.llm.licence_templates import TEMPLATES
from mostrador.llm.licences import scan_licences
from tests.helpers import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
NOTICE_TEMPLATES = [template[:2] for template in TEMPLATES if not template.complete]
FULL_TEXT_TEMPLATES = dict(template[:2] for template in TEMPLATES if template.complete)


def files(spark, rows):
    return spark.createDataFrame(
        [(None, *row) for row in rows], "doc_id long, path string, text string"
    )


def test_files_inherit_nearest_licence_file(spark):
    tree = {
        "a/LICENSE": (MIT, "MIT", "licence_file", "a/LICENSE"),
        "a/x.py": ("print(1)", "MIT", "inherited", "a/LICENSE"),
        "/a//deep/./er/y.py": (None, "MIT", "inherited", "a/LICENSE"),
        "a/own.py": (
            f"{generate_text(1, 30_000)}\n# {APACHE}\n",
            "Apache-2.0",
            "header",
            "a/own.py",
        ),
        "a/b/COPYING.txt": (APACHE, "Apache-2.0", "licence_file", "a/b/COPYING.txt"),
        "a/b/LICENSE-MIT": (MIT, "MIT", "licence_file", "a/b/LICENSE-MIT"),
        "a/b/c/z.py": ("", "Apache-2.0", "inherited", "a/b/COPYING.txt"),
        "a/vendor/licence.md": (
            "Ask us first.",
            "NOASSERTION",
            "inherited",
            "a/vendor/licence.md",
        ),
        "a/vendor/v.py": ("", "NOASSERTION", "inherited", "a/vendor/licence.md"),
        "ab/license.py": (MIT, "MIT", "header", "ab/license.py"),
        "ab/w.py": ("The free version of this software is useful.", None, None, None),
        None: (MIT, "MIT", "header", None),
    }
    result_df = scan_licences(
        files(spark, [(path, text) for path, (text, *_) in tree.items()])
    )
    actual = {
        row.path: (row.licence, row.origin, row.licence_path)
        for row in result_df.collect()
    }
    assert actual == {path: tuple(expected) for path, (_, *expected) in tree.items()}
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_executed_plan(result_df))


def test_detects_every_notice_template_in_rewrapped_comment(spark):
    def make_source_file(notice):
        return f"{generate_text(1, 50)}\n{textwrap.indent(textwrap.fill(notice, 110), ' * ')}\n{generate_text(2, 50)}"

    rows = [(licence, make_source_file(notice)) for licence, notice in NOTICE_TEMPLATES]
    assert [
        row
        for row in scan_licences(files(spark, rows)).collect()
        if row.licence != row.path
    ] == []


def test_detects_notices_within_long_lines(spark):
    bsd_notice = max(
        (notice for licence, notice in NOTICE_TEMPLATES if licence == "BSD-3-Clause"),
        key=len,
    )
    notices = [
        *NOTICE_TEMPLATES,
        ("MIT", f"var a=1;/*{MIT}*/var b=a;"),
        ("MIT", "end. Distributed under the MIT License."),
        ("BSD-3-Clause", f"end. All rights reserved. {bsd_notice}"),
        (None, "This work is licensed under the Frobnicator License"),
        (None, "gave up all rights to the land"),
    ]
    texts = [
        f"{generate_text(1, 600)} {' '.join(notice.split())} {generate_text(2, 600)}"
        for _, notice in notices
    ]
    results = scan_licences(
        files(spark, [(str(i), text) for i, text in enumerate(texts)])
    ).collect()
    assert {int(row.path): row.licence for row in results} == dict(
        enumerate(licence for licence, _ in notices)
    )


def test_similarity_matches_tf_idf_cosine(spark):
    texts = ["red red green other", "green", "green blue", None]
    template = "red green blue absent"
    doc_freqs = Counter(term for text in texts for term in set((text or "").split()))

    def compute_normalised_tf_idf(text):
        counts = Counter(text.split())
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(5 / (doc_freqs[term] + 1)))
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = sum(
        weight * compute_normalised_tf_idf(template).get(term, 0)
        for term, weight in compute_normalised_tf_idf(texts[0]).items()
    )
    result_df = scan_licences(
        files(spark, zip("abcd", texts)), [("Colours", template)], threshold=0.1
    )
    assert result_df.where("path = 'a'").first().similarity == pytest.approx(expected)


def test_full_text_licence_files_are_detected_and_inherited(spark):
    texts = {
        f"{licence}/as-published": text for licence, text in FULL_TEXT_TEMPLATES.items()
    }
    for licence in ("Apache-2.0", "GPL-2.0", "GPL-3.0"):
        terms = FULL_TEXT_TEMPLATES[licence].partition("END OF TERMS")[0]
        texts[f"{licence}/shortened"] = (
            f"Copyright 2020 Some Author\n{textwrap.fill(terms, 200)}"
        )
    # A synthetic licence whose text is a near-duplicate of GPL-3.0.
    near_duplicate = re.sub(
        "GNU General",
        "Server Side",
        FULL_TEXT_TEMPLATES["GPL-3.0"],
        flags=re.IGNORECASE,
    )
    texts["NOASSERTION/borrowed"] = near_duplicate.replace(
        "29 June 2007", "October 2018"
    )
    rows = [
        row
        for directory, text in texts.items()
        for row in ((f"{directory}/LICENSE", text), (f"{directory}/a/b.py", ""))
    ]
    result_df = scan_licences(
        files(spark, [*rows, *((None, generate_text(seed, 50)) for seed in range(50))])
    ).dropna(subset="path")
    assert {row.path: row.licence for row in result_df.collect()} == {
        path: path.split("/")[0] for path, _ in rows
    }


def test_unknown_licence_is_not_misclassified_as_known(spark):
    spdx_tags = [
        "SSPL-1.0",
        "EUPL-1.2",
        "EPL-2.0",
        "LGPL-2.1",
        "MIT-0",
        "(MIT OR GPL-2.0)",
        "Apache-2.0 WITH Exception",
    ]
    expected = {f"<!-- SPDX-License-Identifier: {tag}-->": tag for tag in spdx_tags}
    expected["// SPDX-License-Identifier: GPL-3.0-or-later"] = "GPL-3.0"
    names = [
        "the Eclipse Public License 2.0",
        "the Server Side Public License",
        "the Apache License, Version 1.1",
    ]
    expected |= {f"This work is licensed under {name}.": None for name in names}
    result_df = scan_licences(
        files(spark, [(text, f"{text}\n{generate_text(1, 40)}") for text in expected])
    )
    assert {row.path: row.licence for row in result_df.collect()} == expected


def test_random_tree_matches_reference_similarity_and_ancestor_lookup(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(12)]
    templates = [(f"L{i}", " ".join(rng.choices(words, k=9))) for i in range(6)] + [
        ("All", " ".join(words))
    ]
    names = rng.choices(["LICENSE", "x", "y", "z"], k=200)
    paths = {
        "/".join([*rng.choices("abc", k=rng.randrange(5)), name]) for name in names
    }
    tree = {
        path: " ".join(rng.sample(words, 2) + rng.choices(words, k=rng.randrange(6)))
        for path in sorted(paths)
    }
    doc_freqs = Counter(term for text in tree.values() for term in set(text.split()))

    def compute_normalised_tf_idf(text):
        idf = {
            term: 1 + math.log((len(tree) + 1) / (doc_freqs[term] + 1))
            for term in text.split()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in Counter(text.split()).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(path):
        cosines = {
            name: sum(
                compute_normalised_tf_idf(tree[path])[term]
                * compute_normalised_tf_idf(text)[term]
                for term in words
            )
            for name, text in templates
        }
        return min(
            (
                (-round(cosine, 9), name, path)
                for name, cosine in cosines.items()
                if cosine >= 0.7
            ),
            default=None,
        )

    for row in scan_licences(
        files(spark, tree.items()), templates, threshold=0.7
    ).collect():
        licence_paths = [
            path
            for directory in PurePosixPath(row.path).parents
            if (path := str(directory / "LICENSE")) in tree
        ]
        expected = (
            find_best_match(row.path)
            or (
                licence_paths
                and (
                    find_best_match(licence_paths[0])
                    or (0, "NOASSERTION", licence_paths[0])
                )
            )
            or (0, None, None)
        )
        assert (-(row.similarity or 0), row.licence, row.licence_path) == pytest.approx(
            expected
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        ("LICENSE", MIT),
        ("LICENSE", MIT),
        *(("same.txt", text) for text in EDGE_CASE_TEXTS),
    ]
    result_df = scan_licences(
        with_conflicting_columns(files(spark, rows), "licence", "directory", "key")
    )
    assert [row.licence for row in result_df.collect()] == ["MIT"] * len(rows)
    assert scan_licences(files(spark, [])).collect() == []
