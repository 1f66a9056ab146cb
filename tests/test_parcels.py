"""Tests that string columns are packed for the master joins and unpacked byte for byte."""

from itertools import product

import pytest

from partyloom.operators.parcels import unpack_columns, pack_columns
from partyloom.plans.master import CLASSIC_RULES, Rules, build_master
from partyloom.sources.tables import EXPORT_TIME, read_stored_export
from tests.support import collect_multiset, shuffled_columns


def test_pack_and_unpack_round_trip_arbitrary_bytes(spark):
    # Synthetic values, including the packed format's control characters and deliberately invalid UTF-8.
    edge_cases = [
        None,
        b"",
        b"a|b",
        b"\x1e",
        b"\x1f",
        b"\x1e41",
        b"a\x1e\x1f",
        b"\xff\xc3",
        "語 😀".encode(),
    ]
    pairs = list(product(edge_cases, repeat=2))
    df = spark.createDataFrame(pairs, "a binary, b binary").selectExpr(
        "string(a) AS a", "string(b) AS b"
    )
    packed_df = pack_columns(df, ["a", "b"], "parcel")

    assert packed_df.columns == ["parcel"]
    assert collect_multiset(
        unpack_columns(packed_df, ["a", "b"], "parcel").selectExpr(
            "binary(a)", "binary(b)"
        )
    ) == dict.fromkeys(pairs, 1)


@pytest.mark.parametrize("rules", [CLASSIC_RULES, Rules.corrected(EXPORT_TIME)])
def test_role_shuffles_pack_organization_into_one_column(
    spark, odd_dir, configure, rules
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = shuffled_columns(build_master(read_stored_export(spark, odd_dir), rules))
    assert max(len(columns) for columns in shuffles if "party_role" in columns) <= 5
