"""Test summary queries on a skewed export whose master has 10**14 rows, too many to materialize."""

from datetime import datetime

import pytest

from partyloom.audits import lookup, reconciliation
from partyloom.identity.families import employer_families
from partyloom.reports import contacts, portfolio
from tests.support import collect_multiset, write_tables

ROWS = 10_000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory) -> str:
    """Write an export with ``ROWS`` duplicates of one organization, role and contract, and 100 of a lookup row."""
    return write_tables(
        tmp_path_factory.mktemp("copies"),
        organizations=[("1", "1", "Acme", "1-2")] * ROWS,
        party_roles=[("1", "1", "P", "7", "1")] * ROWS,
        contract_stubs=[("7", "1", "2020-01-01", None, "F", "G:A")] * ROWS,
        domain_codes=[("P", "Policyholder"), ("F", "In Force")],
        contacts=[("1", "1", f"{i:05d}", "NULL", "NULL") for i in range(ROWS)],
        group_lookup=[("G", "A", "Group")] * 100,
    )


def test_counts_are_computed_without_materializing_joins(spark, copies_dir):
    party_count, record_count = ROWS**3, 100 * ROWS**3
    totals = dict(reconciliation.control_totals(spark, copies_dir).collect())
    assert (
        totals["party_keys"],
        totals["party_master"],
        totals["distinct_output"],
    ) == (party_count, record_count, 1)
    assert collect_multiset(reconciliation.fanout_by_group(spark, copies_dir)) == {
        ("G", party_count, 100, record_count, 0, record_count, 0): 1
    }
    assert (
        reconciliation.record_field_shifts(spark, copies_dir).first().records
        == record_count
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (reconciliation.dropped_organizations, []),
        (lookup.tax_id_mismatches, []),
        (portfolio.party_relationships, []),
        (
            portfolio.party_profiles,
            [("1~1", "Acme", "09999", ("Policyholder",), 1, 1, 0)],
        ),
        (
            portfolio.book_of_business,
            [(level, None, None, 1, 1, 1) for level in ("all", "office", "segment")],
        ),
        (
            contacts.contact_at_contract_start,
            [("1", "1", "7", "1", datetime(2020, 1, 1), "09999")],
        ),
        (employer_families, [("1", "1", "1", "1", 1, 1)]),
    ],
)
def test_duplicates_do_not_cause_join_explosion(spark, copies_dir, query, expected):
    assert sorted(collect_multiset(query(spark, copies_dir)).elements()) == expected
