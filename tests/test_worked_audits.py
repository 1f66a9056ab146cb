"""Tests for audits and reports on small synthetic inputs with hand-computed expected results."""

from collections import Counter
from datetime import date, datetime

import pytest

from partyloom.audits import lookup, profile, reconciliation, references
from partyloom.plans.contacts import contact_windows
from partyloom.reports import contacts, coverage
from tests.support import assert_same_rows, collect_multiset, write_tables


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        assert_same_rows(
            collect_multiset(query(spark, write_tables(tmp_path, **tables))),
            Counter(expected),
        )

    return assert_query_result


def make_contract_stubs(*references: str | None) -> list[tuple]:
    return [("7", "1", None, None, None, reference) for reference in references]


def make_dated_contracts(*rows: tuple) -> list[tuple]:
    return [
        ("7", contract_id, start, end, None, reference)
        for contract_id, reference, start, end in rows
    ]


def test_column_profile(spark, tmp_path):
    codes = [
        (None, "NULL"),
        (None, "NULL"),
        (None, "null"),
        (None, "\ta|b"),
        (None, "é👍é👍 "),
        (None, None),
    ]
    actual = collect_multiset(
        profile.column_profile(spark, write_tables(tmp_path, domain_codes=codes))
    )
    assert len(actual) == 47
    assert ("domain_codes", "nameabc", 6, 1, 2, 2, 1, 4, 5) in actual
    assert ("domain_codes", "iabc", 6, 6, 0, 0, 0, 0, None) in actual
    assert ("organizations", "startdateabc", 0, 0, 0, 0, 0, 0, None) in actual


def test_repeated_keys(check):
    check(
        profile.repeated_keys,
        [
            ("organizations", "1", "1", 3, 2),
            ("domain_codes", "9", "", 2, 1),
            ("group_lookup", "G", "A", 2, 2),
        ]
        + [("master_orgs", "U", "", 2, 2)],
        organizations=[
            ("1", "1"),
            ("1", "1"),
            ("1", "1", None, None, None, None, "2020"),
            ("1", "01"),
            ("2", "1"),
        ],
        contract_stubs=[("7", None), ("7", None)],
        domain_codes=[("9", None), ("9", None), ("9 ", None)],
        group_lookup=[("G", "A"), (" G", "A "), ("G", "A\t")],
        master_orgs=[
            ("U", "ACTIVE"),
            ("U ", "ACTIVE"),
            ("V", "ACTIVE"),
            ("V", "active"),
        ],
    )


def test_orphan_references(check):
    check(
        references.orphan_references,
        [
            ("role_org", "2", "1", 2, True),
            ("role_org", "1", None, 1, False),
            ("role_contract", "7", "01", 1, False),
        ]
        + [("contact_org", None, "1", 1, True)],
        organizations=[("1", "1"), ("1", "1"), ("1", None)],
        contract_stubs=[("7", "1")],
        party_roles=[("2", "1", None, "7", "1")] * 2
        + [("1", None, None, "7", "1"), ("1", "1", None, "7", "01")],
        contacts=[(None, "1"), ("1", "1")],
    )


def test_code_usage(check):
    check(
        references.code_usage,
        [
            ("party_type", "1", 2, 3, "B"),
            ("party_type", None, 1, 0, None),
            ("party_role", "1 ", 1, 0, None),
        ]
        + [("status", "2", 1, 1, None)],
        organizations=[("1", "1", None, None, None, "1")] * 2 + [("1", "2")],
        party_roles=[("1", "1", "1 ")],
        contract_stubs=[("7", "1", None, None, "2")],
        domain_codes=[
            ("1", "a"),
            ("1", "B"),
            ("1", None),
            ("2", None),
            (None, "Nothing"),
            ("3", "Unused"),
        ],
    )


def test_policyholder_check(check):
    roles = [
        ("1", "P", "one"),
        ("1", "P", "one"),
        ("1", "P", "two"),
        ("2", "Q", "two"),
        ("2", "B", "two"),
    ]
    roles += [("9", "P", "ghost"), ("1", "B", "ghost")]
    check(
        references.policyholder_check,
        [("7", "two", 2, 2), ("7", "ghost", 0, 1), ("7", "bare", 0, 0)],
        organizations=[("1", "1"), ("1", "1"), ("1", "2")],
        contract_stubs=[
            ("7", contract_id)
            for contract_id in ("one", "two", "two", "ghost", "bare", None)
        ],
        party_roles=[
            ("1", org_id, role, "7", contract_id) for org_id, role, contract_id in roles
        ],
        domain_codes=[
            ("P", "Policyholder"),
            ("Q", "Payer"),
            ("Q", "Policyholder"),
            ("B", "Broker"),
        ],
    )


def test_party_key_audit(check):
    expected = [
        ("1", " 7", "not_numeric", None, 0),
        ("1", "0.9", "not_positive", None, 0),
    ]
    expected += [
        ("1", "-" + "9" * 50, "not_positive", None, 0),
        ("1", "2147483648", "too_large", None, 0),
    ]
    expected += [
        ("1", "007", "odd_spelling", "1~007", 2),
        ("1", "+7.", "odd_spelling", "1~+7.", 0),
    ]
    organizations = [row[:2] for row in expected] * 2 + [
        ("1", "7"),
        ("1", "2147483647"),
        (None, "x"),
    ]
    check(
        references.party_key_audit,
        expected,
        organizations=organizations,
        party_roles=[("1", "007"), ("1", "7")] * 2,
    )


def test_reference_repairs(check):
    check(
        lookup.reference_repairs,
        [
            ("g 1:\t8", "G1", "008", 2, 2),
            ("g 1:\t8", "G1", "08", 2, 2),
            ("G2", "G2", "000", 1, 1),
        ],
        contract_stubs=make_contract_stubs(
            "g 1:\t8", "g 1:\t8", "G1:08", "G01:8", "G2", None
        ),
        group_lookup=[
            (" G1", "008"),
            ("G1", "008"),
            ("G1", "08"),
            ("G2", "000"),
            ("G2", None),
        ],
    )


def test_unused_lookup_entries(check):
    check(
        lookup.unused_lookup_entries,
        [
            ("G", "B", 2, True),
            ("G", None, 1, True),
            ("K", "A", 1, False),
            (None, "A", 1, False),
        ],
        contract_stubs=make_contract_stubs("G:A:1", "G: B", "H", " K:A", None),
        group_lookup=[
            ("G", "A:1"),
            ("G", "B"),
            ("G ", " B"),
            ("G", None),
            ("H", " "),
            ("K", "A"),
            (None, "A"),
        ],
    )


def test_lookup_conflicts(check):
    entries = [
        ("G", "A", "b", "Unit", "Micro"),
        (" G", "A", "B", "Other", None),
        ("G", "A", "NULL", None, "Micro"),
    ]
    entries += [("G", None, "x"), ("G", None, "y")]
    check(
        lookup.lookup_conflicts,
        [("G", "A", "group_nmabc", 3, "B", "b")],
        group_lookup=entries * 2,
    )


def test_master_link_audit(check):
    check(
        lookup.master_link_audit,
        [
            ("A", 2, 4, 3, "ambiguous", 4),
            ("B", 1, 1, 1, "ok", 0),
            ("C", 1, 1, 0, "inactive", 0),
        ]
        + [(None, 1, 0, 0, "unknown", 0)],
        group_lookup=[("G", "1", None, unit) for unit in ("A", " A", "B", "C", None)],
        master_orgs=[("A ", "ACTIVE")] * 3
        + [("A", None), ("B", "ACTIVE"), ("C", "ACTIVE "), (None, "ACTIVE")],
    )


def test_contact_rule_changes(check):
    rows = [
        ("1", "Ann", "2020-01-01", None),
        ("2", "Bob", "NULL", "2020-01-01"),
        ("4", "Eve", "NULL", "NULL"),
    ]
    rows += [
        ("3", "Cy", "NULL", "NULL"),
        ("3", "Di", "2024-01-15 12:00:00", "NULL"),
        ("5", "Flo", "2025-01-01", None),
    ]
    check(
        reconciliation.contact_rule_changes,
        [
            ("1", "1", None, "Ann", "gained"),
            ("1", "2", "Bob", None, "lost"),
            ("1", "3", "Cy", "Di", "replaced"),
        ],
        contacts=[("1", *row) for row in rows]
        + [("0", "6", "Gus", "2020-01-01", None)],
    )


def test_contact_windows(check):
    default_start = datetime(1800, 1, 1)
    noon = datetime(2024, 1, 15, 12)
    default_end = datetime(2100, 1, 1)
    cases = [
        ("2024-02-30", "NULL", None, default_end, "bad_date"),
        (
            "2030-01-02",
            "2030-01-01",
            datetime(2030, 1, 2),
            datetime(2030, 1, 1),
            "inverted",
        ),
        (
            "2024-01-15 12:00:00.001",
            None,
            noon.replace(microsecond=1000),
            default_end,
            "future",
        ),
        ("NULL", "2024-01-15", default_start, datetime(2024, 1, 15), "expired"),
        *[("2024-01-15 12:00:00", "2024-01-15 12:00:00.000", noon, noon, "effective")]
        * 2,
    ]
    check(
        contact_windows,
        [("1", "1", "Ann", *case[2:]) for case in cases]
        + [("0", "1", None, None, default_end, "unowned")],
        contacts=[("1", "1", "Ann", *case[:2]) for case in cases]
        + [(None, "1", None, "null", None)],
    )


def test_contact_coverage_gaps(check):
    windows = [
        ("NULL", "2020-03-01"),
        ("2019-01-01", "2019-02-01"),
        ("2020-03-01", "2020-04-01"),
    ]
    windows += [
        ("2020-06-01", None),
        ("2020-05-02", "2020-05-01"),
        ("TBD", "2020-05-15"),
    ]
    check(
        contacts.contact_coverage_gaps,
        [("1", "1", datetime(2020, 4, 1), datetime(2020, 6, 1))],
        contacts=[
            (org_class, "1", None, *window) for window in windows for org_class in "110"
        ],
    )


def test_account_coverage_spans(check):
    check(
        coverage.account_coverage_spans,
        [
            ("G", "A", date(2020, 1, 1), date(2020, 3, 31), 2),
            ("G", "A", date(2020, 4, 2), None, 2),
        ],
        contract_stubs=make_dated_contracts(
            ("1", "G:A", "2020-01-01", "2020-02-29"),
            ("1", "G:A", "2020-01-05", "2020-01-06"),
            ("2", "G:A", "2020-03-01 10:00:00", "2020-03-31"),
            ("3", "G:A", "2020-04-02", "NULL"),
            ("4", "G:A", "2022-01-01", "2022-02-01"),
            ("5", "G:A", "2020-04-01", "TBD"),
        ),
    )


def test_contracts_in_force_monthly(check):
    check(
        coverage.contracts_in_force_monthly,
        [
            (date(2010, 1, 1), None, 1, 1),
            (date(2023, 12, 1), "Large", 2, 1),
            (date(2024, 1, 1), "Large", 1, 1),
        ],
        contract_stubs=make_dated_contracts(
            ("1", "X:A", "2001-01-01", "2010-01-31"),
            ("2", "G:A", "2023-11-02", None),
            ("2", "G:A", "2023-11-02", "2024-06-01"),
            ("3", "G:A", "2023-12-01", "2023-12-01"),
            ("4", "G:A", "2020-05-02", "2020-05-31"),
        ),
        group_lookup=[
            ("G", "A", None, None, "Micro"),
            (" G ", "A", None, None, "Large"),
            ("G", "A"),
        ],
    )
