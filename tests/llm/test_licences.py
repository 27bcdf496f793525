"""Test licence detection and inheritance. All files and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from dealvault.llm.licence_templates import TEMPLATES
from dealvault.llm.licences import (
    MIN_SHARED_WORDS,
    UNRECOGNISED,
    TemplateIndex,
    scan_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_zipf_text,
    table,
    with_conflicting_columns,
)
from tests.support.results import to_multiset

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def declared(*texts):
    return TemplateIndex(TEMPLATES).match(pa.array(texts), 0.8)["declared"].to_pylist()


def test_detects_every_template_as_rewrapped_comment_in_large_file():
    code = generate_zipf_text(Random(0), 3000)
    for name, templates in TEMPLATES.items():
        comments = (
            textwrap.indent(textwrap.fill(template.upper(), 60), "// ")
            for template in templates
        )
        assert declared(
            *(f"{code}\n\n{comment}\n//\n{code}" for comment in comments)
        ) == [name] * len(templates)


@pytest.mark.parametrize(
    ("line", "licence"),
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        (
            "# This file is licensed under the GNU General Public License version 2",
            "GPL-2.0",
        ),
        ("This project is licensed under the MIT license", "MIT"),
        (
            "Copyright Example Ltd.\nAll rights reserved.\nLicensed under CC BY-NC 4.0",
            "CC-BY-NC-4.0",
        ),
        ("The public has a right to see the license plate of the general.", None),
        ("She studied at MIT, and all of the rights to the song are hers.", None),
        ("Mit.", None),
        ("Apache", None),
    ],
)
def test_detects_reworded_notices_without_false_positives(line, licence):
    assert declared(f"first line\n{line}\nlast line") == [licence]


def test_edge_case_texts_match_no_licence():
    assert set(declared(*EDGE_CASE_TEXTS[1:])) == set(declared("")) == {None}


def test_similarity_matches_tf_idf_cosine():
    templates = {
        "one": ["red green green blue", "red pink"],
        "two": ["red black white"],
    }
    doc_freq = Counter(
        word for texts in templates.values() for word in set(" ".join(texts).split())
    )
    idf = {word: 1 + math.log(3 / (1 + count)) for word, count in doc_freq.items()}
    idf_values = [
        idf[word]
        for texts in templates.values()
        for text in texts
        for word in text.split()
    ]

    def to_unit_vector(text):
        counts = Counter(re.findall(r"\w+", text.lower()))
        weights = {
            word: (1 + math.log(count))
            * idf.get(word, sum(idf_values) / len(idf_values))
            for word, count in counts.items()
        }
        return Counter(
            {
                word: weight / math.hypot(*weights.values())
                for word, weight in weights.items()
            }
        )

    def max_cosine_similarity(vector):
        template_vectors = (
            to_unit_vector(text) for texts in templates.values() for text in texts
        )
        candidates = (
            template
            for template in template_vectors
            if len(template & vector) >= min(len(template), MIN_SHARED_WORDS)
        )
        return max(
            (
                sum(template[word] * vector[word] for word in vector)
                for template in candidates
            ),
            default=None,
        )

    rng = Random(0)
    texts = [
        ", ".join([*rng.choices(list(idf), k=size), "Other"]) for size in range(1, 30)
    ]
    expected = [max_cosine_similarity(to_unit_vector(text)) for text in texts]
    assert TemplateIndex(templates).match(pa.array(texts), 0.01)[
        "similarity"
    ].to_pylist() == pytest.approx(expected)


def test_inherits_nearest_licence_file_in_same_repo(spark):
    cases = [
        ("a", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        ("a", "COPYING", "See elsewhere.", UNRECOGNISED, "license_file", "COPYING"),
        ("a", "main.c", None, "MIT", "inherited", "LICENSE"),
        ("a", "main.c", None, "MIT", "inherited", "LICENSE"),
        ("a", "src/license.py", "pass", "MIT", "inherited", "LICENSE"),
        ("a", "src/own.c", APACHE, "Apache-2.0", "header", "src/own.c"),
        ("a", "lib/Licence.md", APACHE, "Apache-2.0", "license_file", "lib/Licence.md"),
        ("a", "./lib//x/y/deep.c", "", "Apache-2.0", "inherited", "lib/Licence.md"),
        ("a", "library/near.c", "", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/z/COPYING",
            "Ask first.",
            UNRECOGNISED,
            "license_file",
            "lib/z/COPYING",
        ),
        ("a", "lib/z/hidden.c", "", UNRECOGNISED, "inherited", "lib/z/COPYING"),
        ("a", "", "", "MIT", "inherited", "LICENSE"),
        ("b", "lib/other.c", "", None, "none", None),
        ("a", None, "", None, "none", None),
        (None, "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        (None, "stray.c", "", None, "none", None),
    ]
    repos, paths, texts, *_ = zip(*cases)
    files_df = table(
        spark, doc_id=[None] * len(cases), repo=repos, path=paths, text=texts
    )
    result_df = scan_files(
        with_conflicting_columns(files_df, "license", "directory", "own")
    ).drop("doc_id", "similarity")
    assert to_multiset(result_df) == Counter(
        (repo, path, *expected) for repo, path, _, *expected in cases
    )
