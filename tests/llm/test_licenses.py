"""Test license notice detection at any offset and near-match handling, using synthetic texts."""

import pytest

from shelfledger.llm import queries
from shelfledger.llm.corpus import read_table
from shelfledger.llm.license_templates import TEMPLATES, LicenseTemplate
from shelfledger.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import get_test_data_dir, get_physical_plan, collect_sorted_rows

MIT_GRANT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def run_license_scan(spark, texts, **scan_options):
    rows = scan_licenses(documents(spark, enumerate(texts)), **scan_options).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_identifies_each_template_regardless_of_surrounding_text(spark):
    cases = [
        (
            template,
            f"{generate_text(seed, num_words)}\n# {template.text.upper()} | {generate_text(-seed, num_words)}",
        )
        for i, template in enumerate(TEMPLATES)
        for seed, num_words in enumerate((0, 3, 50, 300), 4 * i)
    ]
    for row, (template, text) in zip(
        run_license_scan(spark, [text for _, text in cases]), cases
    ):
        assert (row.licenses, row.terms) == ([template.license], template.terms), text
        (notice,) = row.notices
        assert notice.wording == "exact" and notice.saved_bytes > 0
        assert text[notice.start : notice.end] == template.text.upper().rstrip(".")


def test_classifies_wording_differences_as_variant_or_altered(spark):
    texts = [
        MIT_GRANT.replace("any person", "any one"),
        MIT_GRANT.replace("is hereby", "is not hereby"),
        "Licensed under the GNU General Public License, version 4.",
        "This is not released under the MIT License.",
    ]
    actual = [
        (row.licenses, notice.wording, notice.missing, notice.added)
        for row in run_license_scan(spark, texts)
        for notice in row.notices
    ]
    assert actual == [
        (["MIT"], "variant", ["person"], ["one"]),
        ([], "altered", [], ["not"]),
        ([], "altered", ["2"], []),
        ([], "altered", [], []),
    ]


def test_finds_all_notices_in_long_text_and_applies_strictest_terms(spark):
    text = f"Under the MIT licence or under CC BY-NC 4.0. {generate_text(1, 100_000)} All rights\nreserved"
    (row,) = run_license_scan(spark, [text])
    assert row.licenses == ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    assert (row.terms, row.notices[-1].end) == ("reserved", len(text))


def test_edge_case_rows_and_incidental_keywords_yield_no_notices(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "She reserved a table, with permission, to study under the license."),
    ]
    actual = collect_sorted_rows(scan_licenses(documents(spark, rows)))
    assert actual == sort_rows((doc_id, [], None, []) for doc_id, _ in rows)
    assert run_license_scan(spark, []) == []


def test_custom_templates_require_a_cue_word(spark):
    templates = [
        LicenseTemplate("House", "reserved", "For internal use by our staff only")
    ]
    with pytest.raises(ValueError, match="cue word"):
        run_license_scan(spark, [], templates=templates)
    (row,) = run_license_scan(
        spark,
        ["(for internal use by our staff only)"],
        templates=templates,
        cues=["staff"],
    )
    assert row.licenses == ["House"]


def test_query_matches_substring_search(spark):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    data_dir = get_test_data_dir("sf0.1")
    expected = [
        (doc_id, [name for name, phrase in phrases.items() if phrase in text])
        for doc_id, text in collect_sorted_rows(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    notices_df = queries.license_notices(spark, data_dir)
    assert collect_sorted_rows(notices_df, "doc_id", "licenses") == expected
    assert get_physical_plan(notices_df).count("find_notices(") == 1
