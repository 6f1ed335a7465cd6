"""Tests for replacing PII with surrogates. All names, numbers, addresses and credentials are synthetic."""

from __future__ import annotations

import hashlib
import hmac
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tablegate.core.session import create_summary_df
from tablegate.llm import jobs
from tablegate.llm.entities import GIVEN_NAMES
from tablegate.llm.surrogates import hmac_sha256, replace_personal_data
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
)

SURROGATE_PATTERNS = {
    "Mail ann.lee7@shop.test.": r"Mail [a-z]{3}\.[a-z]{3}\d@[a-z]{4}\.test\.",
    "иван@почта.test": r"[а-яё]{4}@[а-яё]{5}\.test",
    "call +1 (202) 555-0143 10.0.200.7": r"call \+1 \(\d{3}\) \d{3}-\d{4} \d\d\.\d\.[12]\d\d\.\d",
    "or +49 30 1234 5678!": r"or \+49 \d\d \d{4} \d{4}!",
    "card 4000-1234-5678-9010": r"card 4\d{3}(-\d{4}){3}",
    "ssn 000-12-3456": r"ssn \d{3}-\d\d-\d{4}",
    'API_TOKEN = "00ff00ff00ff00ff"': r'API_TOKEN = "(\d\d[a-f]{2}){4}"',
    "password=Not-Real7 AKIA"
    + "X0" * 8: r"password=[A-Z][a-z]{2}-[A-Z][a-z]{3}\d AKIA([A-Z]\d){8}",
}
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 2.0 of 2024-01-31 costs 1,299.00; pi is 3.1415926535897932 and 1.2.3.4.5 is no address.",
    "The secret: patience. Released under the Apache License, as Paul said @ noon in New York.",
]
TEXTS_WITH_NAMES = [
    "Maria Schmidt met Mr. Peter Novak. SCHMIDT thanked Peter, and Mrs. Schmidt left.",
    "Maria Schmidt",
    "Ольга Иванова и Сергей Иванов",
    "Ελένη Παππά",
    "4000123456789010 202.555.0143 ANN.LEE7@SHOP.TEST",
    f"{LONG_TEXT} ann.lee7@shop.test",
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str | None, str | None]:
    texts = [*SURROGATE_PATTERNS, *PII_FREE_TEXTS, *TEXTS_WITH_NAMES]
    return dict(
        zip(
            texts,
            collect_column_by_doc_id(
                replace_personal_data(create_documents_df(spark, texts), "key"), "text"
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("text", SURROGATE_PATTERNS)
def test_surrogate_preserves_entity_format(replaced, text):
    assert (
        re.fullmatch(SURROGATE_PATTERNS[text], replaced[text])
        and replaced[text] != text
    )


def test_texts_without_pii_are_unchanged(replaced):
    assert [replaced[text] for text in PII_FREE_TEXTS] == PII_FREE_TEXTS


def test_surrogate_card_number_passes_luhn_check(replaced):
    digits = [int(digit) for digit in replaced[TEXTS_WITH_NAMES[4]].split()[0][::-1]]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_surrogate_names_preserve_gender_script_and_coreference(replaced):
    latin_pattern = (
        r"(\w+) (\w+) met Mr\. (\w+) (\w+)\. (\w+) thanked \3, and Mrs\. \2 left\."
    )
    latin_match = re.fullmatch(latin_pattern, replaced[TEXTS_WITH_NAMES[0]])
    assert (
        latin_match[1] in GIVEN_NAMES["Latin", "female"]
        and latin_match[3] in GIVEN_NAMES["Latin", "male"]
    )
    assert latin_match[5] == latin_match[2].upper() != latin_match[4].upper()
    assert not {"Maria", "Schmidt", "Peter", "Novak"} & set(latin_match.groups())
    assert replaced[TEXTS_WITH_NAMES[1]] == f"{latin_match[1]} {latin_match[2]}"

    cyrillic_match = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+)ова и (\w+) \2ов", replaced[TEXTS_WITH_NAMES[2]]
    )
    assert (
        cyrillic_match[1] in GIVEN_NAMES["Cyrillic", "female"]
        and cyrillic_match[3] in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert cyrillic_match[2] != "Иван"
    assert (
        re.fullmatch(r"(\w+) [Α-Ω][α-ω]+", replaced[TEXTS_WITH_NAMES[3]])[1]
        in GIVEN_NAMES["Greek", "female"]
    )


def test_surrogates_are_consistent_across_documents_and_formats(replaced):
    card, phone, email = replaced[TEXTS_WITH_NAMES[4]].split()
    assert card == re.sub(r"\D", "", replaced["card 4000-1234-5678-9010"])
    assert (
        phone.split(".")
        == re.findall(r"\d+", replaced["call +1 (202) 555-0143 10.0.200.7"])[1:4]
    )
    assert replaced["Mail ann.lee7@shop.test."] == f"Mail {email.lower()}."
    assert replaced[TEXTS_WITH_NAMES[5]] == f"{LONG_TEXT} {email.lower()}"


def test_surrogates_stay_unique_when_format_has_too_few_values(spark):
    emails = [f"{a}@{b}.test" for a, b in product(range(10), range(7))]
    texts = [" ".join(emails[:40]), " ".join(emails[40:])]
    surrogates = " ".join(
        collect_column_by_doc_id(
            replace_personal_data(create_documents_df(spark, texts), "key"), "text"
        )
    ).split()
    assert len(set(surrogates) - set(emails)) == len(emails)
    assert all(re.fullmatch(r"[a-z]*\d@\d\.test", email) for email in surrogates)


def test_handles_different_key_duplicate_ids_and_column_collisions(large, replaced):
    rows = [
        (1, "ssn 000-12-3456"),
        (1, "ssn 000-12-3456"),
        (1, "clean"),
        (None, "ssn 000-12-3456"),
    ]
    docs_df = create_summary_df(large, rows, "doc_id long, text string")
    colliding_columns = dict.fromkeys(["kind", "row", "n_entities"], F.lit("own"))
    result_df = replace_personal_data(docs_df.withColumns(colliding_columns), "other")
    (masked,) = {row.text for row in result_df.collect()} - {"clean"}
    assert masked not in ("ssn 000-12-3456", replaced["ssn 000-12-3456"])
    assert sorted(row[2:] for row in result_df.collect()) == [
        ("own", "own", 0),
        *[("own", "own", 1)] * 3,
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_hmac_sha256_matches_standard_library(spark):
    expected = hmac.new(
        hashlib.sha256(b"key").digest(), "é".encode(), "sha256"
    ).hexdigest()
    assert spark.range(1).select(hmac_sha256("key", F.lit("é"))).first()[0] == expected


def test_job_replaces_pii_and_leaves_other_texts_unchanged(spark, any_corpus):
    pii_pattern = re.compile(
        r"[\w.]{1,30}@\w+|\) 555-\d{4}|\d{16}|\d+(?:\.\d+){3}|[0-9a-fA-F]{40}"
    )
    original_texts = collect_column_by_doc_id(
        jobs.read_table(spark, any_corpus, "documents"), "text"
    )
    for original, masked in zip(
        original_texts,
        collect_column_by_doc_id(jobs.texts_with_surrogates(spark, any_corpus), "text"),
        strict=True,
    ):
        original_pii = set(pii_pattern.findall(original or ""))
        assert (
            original_pii.isdisjoint(pii_pattern.findall(masked))
            and len(masked) == len(original)
            if original_pii
            else masked == original
        )
