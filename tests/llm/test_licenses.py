"""License scanning tests. All source trees, names and copyright lines are fictional."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from tallyward.llm import licenses
from tallyward.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from tallyward.llm.licenses import load_builtin_templates, read_templates, scan_licenses
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows_equal, table, write_files

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def as_comment(text: str) -> str:
    lines = [
        "Copyright (c) 2019 Ada Example. All rights reserved.",
        "",
        *textwrap.wrap(text, 76),
    ]
    return "".join(f" * {line}\n" for line in lines)


def test_detects_every_template_in_header_comment(spark):
    files = [
        (
            doc_id,
            "r",
            f"f{doc_id}.c",
            f"/*\n{as_comment(text)} */\nint main() {{ return 0; }}\n",
        )
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    actual = scan_licenses(table(spark, FILES_SCHEMA, *files)).select(
        "doc_id", "license"
    )
    assert_rows_equal(
        actual, [(doc_id, name) for doc_id, (name, _) in enumerate(TEMPLATES)]
    )


def test_distinguishes_versions_in_non_template_notices(spark):
    notices = {
        "Licensed under the GNU General Public License, version 1": "GPL-1.0",
        "Licensed under the GNU General Public License, version 3": "GPL-3.0",
        "// SPDX-License-Identifier: GPL-2.0+": "GPL-2.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported": "CC-BY-SA-3.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    }
    files = [(doc_id, "r", "f", text) for doc_id, text in enumerate(notices)]
    actual = scan_licenses(table(spark, FILES_SCHEMA, *files)).select(
        "doc_id", "license"
    )
    assert_rows_equal(actual, enumerate(notices.values()))


def test_multi_license_file_uses_first_as_primary_and_lists_all(spark):
    bsd_text = max(
        (text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len
    )
    text = f"{bsd_text.replace('copyright holder', 'Example Team')}\n\nBundled code:\n\n{APACHE}"
    actual = scan_licenses(
        table(spark, FILES_SCHEMA, (1, "r", "LICENSE", text))
    ).first()
    assert (actual.license, actual.licenses) == (
        "BSD-3-Clause",
        ["Apache-2.0", "BSD-3-Clause"],
    )


def test_cosine_similarity_matches_tfidf_reference(spark):
    template_texts = {"A": "license to copy and copy again", "B": "license to read"}
    text = "a license to copy copy"

    def count_terms(words: list[str]) -> Counter:
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(content: str) -> dict:
        doc_freq = Counter(
            term
            for template in template_texts.values()
            for term in count_terms(template.split())
        )
        weights = {
            term: (1 + math.log(term_freq)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, term_freq in count_terms(content.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(template_texts["A"]).get(t, 0)
        for t, weight in compute_tfidf(text).items()
    )
    templates = table(spark, "license string, text string", *template_texts.items())
    actual = scan_licenses(
        table(spark, FILES_SCHEMA, (1, "r", "f", text)), templates, min_cosine=0.1
    )
    assert_rows_equal(
        actual.select("license", "cosine"), [("A", cosine)], tolerance=1e-8
    )


def test_detects_custom_templates_regardless_of_vocabulary(spark):
    blessing = (
        "May you do good and not evil. May you find forgiveness and forgive others."
    )
    german = "Dieses Werk darf jeder frei verändern und weitergeben."
    template_texts = {"blessing": blessing, "frei": german, "MIT": MIT}
    files = [
        (1, "r", "LICENSE", MIT),
        (2, "r", "db/LICENSE", blessing),
        (3, "r", "db/a.c", "int a;"),
        (4, "r", "b.c", f"/* {blessing} */\nint b;"),
        (5, "r", "c.txt", f"Ein Gedicht\n\n{german.upper()}"),
    ]
    templates = table(spark, "license string, text string", *template_texts.items())
    actual = scan_licenses(table(spark, FILES_SCHEMA, *files), templates).select(
        "doc_id", "license"
    )
    assert_rows_equal(
        actual, enumerate(["MIT", "blessing", "blessing", "blessing", "frei"], start=1)
    )


def test_single_line_notice_matches_same_in_source_and_license_files(spark):
    # Drop random words from the templates to generate notices near the similarity threshold.
    rng = random.Random(0)
    lines = [
        " ".join(word for word in text.split() if rng.random() > drop_rate)
        for _, text in TEMPLATES
        for drop_rate in (0.1, 0.2, 0.3)
    ]
    files = [
        (n, None, ("LICENSE", "f")[n % 2], lines[n // 2]) for n in range(2 * len(lines))
    ]
    actual = scan_licenses(table(spark, FILES_SCHEMA, *files)).orderBy("doc_id")
    names = [row.license or UNKNOWN for row in actual.collect()]
    assert names[::2] == names[1::2] and UNKNOWN in names and "MIT" in names


def reference_term_counts(text: str) -> Counter:
    words = re.findall(r"[a-z]+|\d+(?:\.\d+)*", text.lower())
    return Counter([*words, *zip(words, words[1:])])


def reference_license_scan(files: dict[str, str]) -> list[tuple]:
    """Compare every passage with every template, then resolve inheritance from ancestor directories."""
    doc_freq = Counter(
        term for _, text in TEMPLATES for term in reference_term_counts(text)
    )

    def compute_tfidf(text: str) -> dict:
        weights = {
            term: (1 + math.log(term_freq))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, term_freq in reference_term_counts(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    templates = [(name, compute_tfidf(text)) for name, text in TEMPLATES]
    declared_by_path = {}
    for path, text in files.items():
        whole_file_passages = [text] * path.endswith("LICENSE")
        blocks = re.findall(r"(?m)(?:^#.*\n?)+", text) + re.split(
            r"\n[^a-zA-Z\d\n]*\n", text
        )
        best_matches = [
            min(
                (
                    -round(
                        sum(
                            w * template_vector.get(t, 0)
                            for t, w in passage_vector.items()
                        ),
                        9,
                    ),
                    name,
                )
                for name, template_vector in templates
            )
            for passage_vector in map(
                compute_tfidf, [*whole_file_passages, *blocks, *text.split("\n")]
            )
        ]
        candidates = [
            (
                name == RIGHTS_RESERVED,
                position if neg_cosine <= -0.85 else math.inf,
                neg_cosine,
                name,
            )
            for position, (neg_cosine, name) in enumerate(best_matches)
            if neg_cosine <= -0.7
        ]
        if candidates or whole_file_passages:
            name = min(candidates)[-1] if candidates else UNKNOWN
            is_verbatim = whole_file_passages and best_matches[0][0] <= -0.98
            strong_matches = [
                match_name
                for neg_cosine, match_name in best_matches
                if neg_cosine <= -0.85 and not is_verbatim
            ]
            declared_by_path[path] = name, path, sorted({name, *strong_matches})
    rows = []
    for path in files:
        path_parts = path.split("/")
        ancestor_license_paths = [
            "/".join([*path_parts[:depth], "LICENSE"])
            for depth in reversed(range(len(path_parts)))
        ]
        declarations = [
            declared_by_path[source]
            for source in (path, *ancestor_license_paths)
            if source in declared_by_path
        ]
        rows.append((path, *(declarations[0] if declarations else (None, None, []))))
    return rows


@pytest.mark.parametrize("fetched_terms", [licenses.MAX_FETCHED_TERMS, 0])
def test_full_scan_matches_reference(spark, monkeypatch, fetched_terms):
    monkeypatch.setattr(licenses, "MAX_FETCHED_TERMS", fetched_terms)
    rng, files = random.Random(2), {}
    for i in range(150):
        parts = ["int main() { return 0; }"] * (i % 2)
        for _, template_text in rng.sample(TEMPLATES, rng.choice([0, 0, 1, 2])):
            drop_rate, comment_prefix = rng.choice([0, 0.1, 0.3]), rng.choice(
                ["", "# "]
            )
            noisy_text = " ".join(
                word for word in template_text.split() if rng.random() > drop_rate
            )
            parts.append(
                "\n".join(
                    comment_prefix + line for line in textwrap.wrap(noisy_text, 70)
                )
            )
        folders = rng.choices("abc", k=rng.randint(1, 3))
        name = rng.choice(["LICENSE", f"{i}.c", f"{i}.h", f"{i}.md"])
        files["/".join([*folders, name])] = rng.choice(["\n", "\n\n"]).join(parts)
    rows = [(doc_id, "r", *file) for doc_id, file in enumerate(files.items())]
    actual = scan_licenses(table(spark, FILES_SCHEMA, *rows))
    assert_rows_equal(
        actual.select("path", "license", "stated_in", "licenses"),
        reference_license_scan(files),
    )


def test_verbatim_match_overrides_licenses_mentioned_in_text(spark, tmp_path):
    clauses = "\n".join(f"Clause {n} binds party {n} for {n} years." for n in range(40))
    license_text = f"{clauses}\nEarlier editions said:\n{MIT}\n"
    custom_templates = read_templates(spark, write_files(tmp_path, House=license_text))
    files = table(spark, FILES_SCHEMA, (1, "r", "LICENSE", license_text))
    actual = scan_licenses(files, load_builtin_templates(spark).union(custom_templates))
    assert_rows_equal(actual.select("license", "licenses"), [("House", ["House"])])


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    tree = {
        ("r", "LICENSE"): (MIT, "MIT", "own", "LICENSE"),
        ("r", "a.py"): ("pass", "MIT", "inherited", "LICENSE"),
        ("r", "src/own.py"): (f"pass\n{APACHE}", "Apache-2.0", "own", "src/own.py"),
        ("r", "src/license.py"): (f"# {APACHE}", "Apache-2.0", "own", "src/license.py"),
        ("r", "src/deep/er/b.py"): (
            "check_license(user)",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        ("r", "lib/Copying.txt"): (APACHE, "Apache-2.0", "own", "lib/Copying.txt"),
        ("r", "./lib//x/c.py"): ("", "Apache-2.0", "inherited", "lib/Copying.txt"),
        ("r", "lib/y/LICENSE"): (
            "Proprietary and confidential.",
            UNKNOWN,
            "own",
            "lib/y/LICENSE",
        ),
        ("r", "lib/y/z/a.c"): ("int a;", UNKNOWN, "inherited", "lib/y/LICENSE"),
        ("r", "lib/COPYRIGHT"): (
            "See the other file.",
            UNKNOWN,
            "own",
            "lib/COPYRIGHT",
        ),
        ("r", "library/d.py"): (None, "MIT", "inherited", "LICENSE"),
        ("other", "lib/e.py"): ("She lost her driving licence.", None, "none", None),
    }
    tree |= {
        ("r", f"big/{n % 200}/{n}"): ("", "MIT", "inherited", "LICENSE")
        for n in range(400)
    }
    tree |= {
        ("r", f"flat/{n}"): ("", "MIT", "inherited", "LICENSE") for n in range(400)
    }
    files = [
        (n, *file_key, entry[0]) for n, (file_key, entry) in enumerate(tree.items())
    ]
    actual = scan_licenses(table(spark, FILES_SCHEMA, *files)).drop(
        "doc_id", "cosine", "licenses"
    )
    assert_rows_equal(
        actual, [(*file_key, *entry[1:]) for file_key, entry in tree.items()]
    )


def test_edge_case_rows(spark):
    files = [
        (1, "r", "LICENSE-MIT", MIT),
        (1, "r", "LICENSE-MIT", MIT),
        (2, "r", "LICENSE-APACHE", APACHE),
        (3, "r", "tied", None),
        (4, None, "LICENSE", MIT),
        (5, None, "orphan", ""),
        (6, "r", None, ""),
        (7, "r", "long", "# word word\n" * 100_000 + MIT),
        (8, "r", "", ""),
        (None, "r", "nameless", MIT),
    ]
    actual = scan_licenses(with_clashing_columns(table(spark, FILES_SCHEMA, *files)))
    expected = [
        "MIT",
        "Apache-2.0",
        "Apache-2.0",
        "MIT",
        None,
        None,
        "MIT",
        "Apache-2.0",
    ]
    assert_rows_equal(actual.select("doc_id", "license"), enumerate(expected, start=1))


def test_rights_reserved_applies_only_without_license_grant(spark, executed_plans):
    files = [(1, "r", "a", as_comment("")), (2, "r", "b", as_comment(MIT))]
    actual = scan_licenses(table(spark, FILES_SCHEMA, *files)).select(
        "doc_id", "license"
    )
    assert_rows_equal(actual, [(1, RIGHTS_RESERVED), (2, "MIT")])
    assert executed_plans and not re.search(
        "Python|InArrow|InPandas", "".join(executed_plans)
    )


def test_empty_input(spark):
    assert scan_licenses(table(spark, FILES_SCHEMA)).count() == 0
