"""Test license matching against a brute-force scan."""

import re
from random import Random

import pytest

from lakestage.llm import plans
from lakestage.llm.license_templates import TEMPLATES, LicenseTemplate
from lakestage.llm.licenses import find_licenses
from tests.llm.corpus import TextGenerator, assert_native, documents
from tests.support import to_multiset, get_physical_plan

LICENSE_NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def brute_force_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for label, name in LICENSE_NAMES.items()
        if words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


@pytest.mark.usefixtures("as_on_large_data")
def test_license_families_match_brute_force_on_random_and_edge_case_rows(
    spark, tmp_path, written_plans
):
    rng = Random(0)
    vocabulary = (
        "MIT mit License license licensé apache General public the MİT 2".split()
    )
    texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice(" \n_-. \xa0") for _ in range(n % 40)
        )
        for n in range(300)
    ]
    texts += [
        None,
        TextGenerator().text(40_000) + " MIT/license",
        "mit license " * 5000,
    ]
    rows = [*enumerate(texts), (None, "Apache License"), *[(7, "mit license")] * 2]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = plans.scan_licenses(spark, str(tmp_path))
    actual = result_df.collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (doc_id, *brute_force_license_scan(text)) for doc_id, text in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in actual
    )
    assert_native([*written_plans, get_physical_plan(result_df)])


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    bsd = next(template.text for template in TEMPLATES if template.label == "bsd")
    cases = [(template.text, template.label, True) for template in TEMPLATES] + [
        (bsd.replace("conditions", "terms"), "bsd", True),
        (bsd.replace("permitted", "forbidden"), "bsd", False),
        (" ".join(reversed(bsd.split())), "bsd", False),
        ("GNU General Public License, version 2", "gpl-3.0", False),
        ("GNU General Public License, version 2, section 3", "gpl-3.0", False),
        ("GNU General Public License (the GPL), version 3", "gpl-3.0", True),
        ("Licensed under the Apache License 2.0", "apache-2.0", True),
        (bsd.replace("modification", "any kind of modification"), "bsd", True),
        (bsd.replace("modification", "any other kind of modification"), "bsd", False),
        (bsd.replace("are permitted", "are not permitted"), "bsd", False),
    ]
    docs = documents(
        spark,
        [(n, f"Some words first. {text}") for n, (text, _, _) in enumerate(cases)],
    )
    for row in find_licenses(docs).collect():
        _, label, should_match = cases[row.doc_id]
        assert (
            (label, 3) in {(match.label, match.start) for match in row.matches}
        ) == should_match


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        find_licenses(documents(spark, []), [LicenseTemplate("vague", "free to use")])


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(documents(spark, [])).collect() == []
