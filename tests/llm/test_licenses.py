"""Tests for license detection."""

import random
import re
import textwrap
from itertools import pairwise

import pyarrow.parquet as pq

from dialtally.llm import queries
from dialtally.llm.license_templates import (
    APACHE_HEADER,
    MIT,
    LicenseTemplate,
    standard_templates,
)
from dialtally.llm.licenses import find_license_matches, scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(0)

    def random_text():
        return " ".join(rng.choices("abcde", k=rng.randint(1, 30)))

    templates = [LicenseTemplate(f"L{n:02}", random_text()) for n in range(25)]
    rows = [(n, random_text()) for n in range(300)]
    expected = []
    for doc_id, text in rows:
        matches = []
        for name, template_text in templates:
            doc_bigrams = set(pairwise(text.split()))
            template_bigrams = set(pairwise(template_text.split()))
            overlap = len(doc_bigrams & template_bigrams)
            if overlap and 10 * overlap >= 3 * (
                len(doc_bigrams) + len(template_bigrams)
            ):
                matches.append(
                    (
                        -2 * overlap / (len(doc_bigrams) + len(template_bigrams)),
                        -overlap,
                        name,
                    )
                )
        if matches:
            dice, overlap, name = min(matches)
            expected.append((doc_id, "text", 1, name, -dice, -overlap))
    assert len(expected) > 100
    assert_same_rows(
        find_license_matches(documents(spark, rows), templates, 0.6), expected
    )


def test_distinguishes_all_standard_templates(spark):
    templates = standard_templates()
    docs_df = documents(
        spark, [(n, template.text) for n, template in enumerate(templates)]
    )
    actual = scan_licenses(docs_df).select("doc_id", "license", "dice")
    assert_same_rows(
        actual, [(n, template.license, 1.0) for n, template in enumerate(templates)]
    )


def test_detects_licenses_regardless_of_formatting(spark):
    # The copyright holders are fictional.
    commented = textwrap.indent(APACHE_HEADER, "# ", lambda line: True).replace(
        "\n", "\r\n"
    )
    rows = [
        (1, f"Copyright (c) 2020 Jo Example\n\n{textwrap.fill(MIT.upper(), 40)}"),
        (2, f"{commented}\n\n{generate_text(2, 500)}"),
        (
            3,
            f"{generate_text(3, LONG_TEXT_WORDS)}\n** released under the MIT licence **",
        ),
        (4, "© 1999 Example Press. All rights reserved.\nLicensed under CC BY-SA 4.0"),
        (5, "She studied at MIT and has a driving license.\nAll rights matter."),
    ]
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert_same_rows(
        scan_licenses(documents(spark, rows)),
        [
            (1, "MIT", 1.0, "paragraph", 2, ["MIT"]),
            (2, "Apache-2.0", 1.0, "paragraph", 1, ["Apache-2.0"]),
            (3, "MIT", 1.0, "line", 2, ["MIT"]),
            (4, "CC-BY-SA-4.0", 1.0, "line", 2, ["CC-BY-SA-4.0", all_rights_reserved]),
            (5, None, None, None, None, []),
        ],
    )


def test_handles_edge_case_rows(spark):
    notices = [
        (None, "Released under the MIT License"),
        (6, "Licensed under CC0 1.0"),
    ] * 2
    actual = scan_licenses(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + notices))
    )
    expected = {row[0]: [] for row in EDGE_CASE_ROWS} | {None: ["MIT"], 6: ["CC0-1.0"]}
    assert_same_rows(actual.select("doc_id", "licenses"), list(expected.items()))


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert scan_licenses(documents(spark, [(1, MIT)]), []).first().licenses == []


def test_scans_sample_corpus_without_python_udfs(spark, sample_dir):
    actual = queries.license_scan(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow", actual._jdf.queryExecution().executedPlan().toString()
    )
    notice_pattern = re.compile(
        r"^(.{0,20}(licensed|released) under .{,50}|all rights reserved\.)$",
        re.I | re.M,
    )
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected_ids = {row["doc_id"] for row in rows if notice_pattern.search(row["text"])}
    assert (
        expected_ids
        and {row.doc_id for row in actual.collect() if row.license} == expected_ids
    )
