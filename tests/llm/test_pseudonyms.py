"""Tests that pseudonymization is format-preserving, deterministic and reversible. All personal data is synthetic."""

import ipaddress
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from nearcell.llm import queries
from nearcell.llm.pseudonyms import feistel_permute, pseudonymize
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_udfs, table

PII_SAMPLES = {
    "email": [
        "jo.doe+42@mail.example.com",
        "JO.DOE+42@mail.example.com",
        "émile@example.org",
    ],
    "ip_address": ["192.0.2.1", "0.0.0.0", "255.255.255.255"],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "02/29/1984",
        "1984/02/29",
        "1900-01-01",
        "2099-12-31",
    ],
    "ssn": ["078-05-1120", "665-01-0001", "667-99-9999", "899-99-9999"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "378282246310005",
        "1234567890123456",
    ],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82WEST12345698765432",
        "NO0212345678901",
    ],
}
NON_PII_SAMPLES = [
    "2023-02-30",
    "1850-01-01",
    "1.2.3.4.5",
    "256.1.1.1",
    "666-12-3456",
    "378282246310006",
    "v4.0 12,500 @a",
]


def luhn_checksum(number):
    digits = re.findall(r"\d", number)[::-1]
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = [
        (kind, value, f"See {value}.")
        for kind, values in PII_SAMPLES.items()
        for value in values
    ]
    results = pseudonymize(
        table(spark, rows, "kind string, old string, text string"),
        "key",
        report="kinds",
    ).collect()
    assert all(row.kinds == [row.kind] for row in results)
    return {row.old: row.text[4:-1] for row in results}


def test_values_change_and_stay_valid(pseudonyms):
    assert all(original != pseudonym for original, pseudonym in pseudonyms.items())
    for original in (
        PII_SAMPLES["date"]
        + PII_SAMPLES["ssn"]
        + PII_SAMPLES["phone"]
        + PII_SAMPLES["card"]
    ):
        assert re.sub(r"\d", "0", original) == re.sub(r"\d", "0", pseudonyms[original])
    assert [
        luhn_checksum(pseudonyms[original]) == 0 for original in PII_SAMPLES["card"]
    ] == [True, True, True, False]
    assert all(
        ipaddress.IPv4Address(pseudonyms[original])
        for original in PII_SAMPLES["ip_address"]
    )
    assert re.fullmatch(
        r"[a-z]{2}\.[a-z]{3}\+\d\d@mail\.example\.com",
        pseudonyms[PII_SAMPLES["email"][0]],
    )


def test_preserves_iban_format_and_checksum(pseudonyms):
    def mod97_checksum(iban):
        return (
            int(
                "".join(
                    str(int(char, 36))
                    for char in (iban[4:] + iban[:4]).replace(" ", "")
                )
            )
            % 97
        )

    for original in PII_SAMPLES["iban"]:
        assert re.sub(r"\d", "0", original) == re.sub(r"\d", "0", pseudonyms[original])
        assert mod97_checksum(original) == mod97_checksum(pseudonyms[original])
    assert [mod97_checksum(original) == 1 for original in PII_SAMPLES["iban"]] == [
        True,
        True,
        True,
        False,
    ]


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    for value, variant, *_ in (
        PII_SAMPLES[kind] for kind in ("email", "phone", "card")
    ):
        assert re.sub(r"\W", "", pseudonyms[value]).endswith(
            re.sub(r"\W", "", pseudonyms[variant].lower())
        )
    spaced, compact, *_ = PII_SAMPLES["iban"]
    assert pseudonyms[spaced].replace(" ", "") == pseudonyms[compact]
    assert pseudonyms["1984/02/29"] == f"{day:%Y/%m/%d}"


def test_restores_texts_only_with_correct_key(spark):
    line = " and ".join(value for values in PII_SAMPLES.values() for value in values)
    rows = [(1, line), (1, line), (None, f"😀{line} 2020-01-02T03:04\n" * 100)]
    pseudonymized_df = table(spark, pseudonymize(table(spark, rows), "key").collect())
    assert (
        pseudonymized_df.distinct().count() == 2
        and pseudonymized_df.filter(F.col("text").contains("2020-01-02")).isEmpty()
    )
    assert_rows(pseudonymize(pseudonymized_df, "key", restore=True), rows)
    assert line not in {
        row.text
        for row in pseudonymize(pseudonymized_df, "other", restore=True).collect()
    }


def test_preserves_non_pii_texts_and_other_columns(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, *NON_PII_SAMPLES]))
    conflicting_df = table(spark, rows).withColumns(
        {"kinds": F.lit("mine"), "row": F.lit(0)}
    )
    pseudonymized_df = pseudonymize(conflicting_df, "key")
    assert_rows(pseudonymized_df, [(*row, "mine", 0) for row in rows])
    assert_no_python_udfs(pseudonymized_df)
    assert_rows(pseudonymize(table(spark, []), "key"), [])


def test_feistel_network_is_a_permutation(spark):
    domain = [list(symbols) for symbols in product(range(7), range(10), range(3))]
    permuted_df = table(spark, zip(domain), "s array<int>").select(
        "s", feistel_permute(F.col("s"), F.lit([7, 10, 3]), F.lit("k"))
    )
    pairs = permuted_df.collect()
    assert (
        sorted(new for _, new in pairs) == domain
        and sum(old == new for old, new in pairs) < 6
    )


def test_replaces_pii_in_sample_documents(spark, sample_dir, sample_texts):
    pii_pattern = (
        r"\S+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    rows_by_id = {
        row.doc_id: row
        for row in queries.pseudonymized_texts(spark, sample_dir).collect()
    }
    for doc_id, text in sample_texts:
        pii_values, row = re.findall(pii_pattern, text), rows_by_id[doc_id]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == text
    assert sum(row.n_replaced for row in rows_by_id.values()) > 50
