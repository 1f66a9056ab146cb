"""Tests for model accuracy on the holdout set and for holdout label leakage."""

import pytest
from pyspark.sql.functions import col, when

from partyloom.functions.keys import is_holdout
from partyloom.models.classifier import predict_labels
from partyloom.models.party_types import party_type_model, predict_party_types
from partyloom.models.segments import market_segment_model, predict_segments
from partyloom.plans.lookup import with_trimmed_keys
from partyloom.schema import ORG_KEY
from partyloom.sources.tables import read_stored_export
from tests.support import assert_matches_sql, collect_multiset, write_tables, values

KNOWN_SEGMENTS_SQL = """
    SELECT group_no, first(segment ORDER BY votes DESC, segment) FILTER (segment IS NOT NULL) AS known_segment
    FROM (SELECT trim(group_noabc, ' ') AS group_no, mkt_segmntabc AS segment, count(*) AS votes
          FROM group_lookup WHERE group_noabc IS NOT NULL GROUP BY ALL)
    GROUP BY group_no"""
KNOWN_TYPES_SQL = """
    SELECT o.cabc AS org_class, o.iabc AS org_id, min(c.nameabc) AS known_type
    FROM organizations o LEFT JOIN domain_codes c ON c.iabc = o.partytypeabc
    WHERE o.cabc IS NOT NULL AND o.iabc IS NOT NULL
    GROUP BY ALL"""


def assert_accurate(predictions, min_accuracy: float) -> None:
    labelled = [
        row[-3:] for row in collect_multiset(predictions) if row[-3] is not None
    ]
    is_correct = [
        known == predicted for known, is_test, predicted in labelled if is_test
    ]
    assert 0.15 <= len(is_correct) / len(labelled) <= 0.25
    assert sum(is_correct) / len(is_correct) >= min_accuracy


def assert_only_trained_labels(predictions) -> None:
    rows = [row[-3:] for row in collect_multiset(predictions)]
    training_labels = {
        known for known, is_test, _ in rows if known is not None and not is_test
    }
    assert {predicted for _, _, predicted in rows} <= training_labels
    assert not any(is_test for known, is_test, _ in rows if known is None)


def test_segment_model_is_accurate_without_holdout_leakage(spark, sample_dir):
    predictions = market_segment_model(spark, sample_dir)
    assert_accurate(predictions, 0.75)

    lookup = with_trimmed_keys(
        read_stored_export(spark, sample_dir).lookup
    ).repartition(5)
    corrupted_label = when(is_holdout("group_no"), "Spoiled").otherwise(
        col("market_segment")
    )
    retrained_predictions = predict_segments(
        lookup.withColumn("market_segment", corrupted_label)
    )
    columns = ["group_no", "predicted_segment"]
    assert collect_multiset(retrained_predictions.select(columns)) == collect_multiset(
        predictions.select(columns)
    )


def test_party_type_model_is_accurate_without_holdout_leakage(spark, sample_dir):
    predictions = party_type_model(spark, sample_dir)
    assert_accurate(predictions, 0.85)

    export = read_stored_export(spark, sample_dir)
    corrupted_label = when(
        is_holdout(*ORG_KEY), export.codes.dropna().first().code
    ).otherwise(col("type_code"))
    organizations = export.organizations.repartition(5).withColumn(
        "type_code", corrupted_label
    )
    retrained_predictions = predict_party_types(
        export.replacing(organizations=organizations)
    )
    assert collect_multiset(
        retrained_predictions.select(*ORG_KEY, "predicted_type")
    ) == collect_multiset(predictions.select(*ORG_KEY, "predicted_type"))


def test_malformed_values_do_not_drop_rows(spark, odd_dir):
    segments = market_segment_model(spark, odd_dir)
    types = party_type_model(spark, odd_dir)
    assert_matches_sql(
        segments.select("group_no", "known_segment"), KNOWN_SEGMENTS_SQL, odd_dir
    )
    assert_matches_sql(types.select(*ORG_KEY, "known_type"), KNOWN_TYPES_SQL, odd_dir)
    assert_only_trained_labels(segments)
    assert_only_trained_labels(types)


def test_predicts_majority_class_without_features(spark, tmp_path):
    organizations = [
        ("1", str(number), None, None, None, "T" if number else None)
        for number in range(4)
    ]
    table_dir = write_tables(
        tmp_path, organizations=organizations, domain_codes=[("T", "Employer")]
    )
    assert values(party_type_model(spark, table_dir).select("predicted_type")) == {
        "Employer": 4
    }


def test_makes_no_predictions_without_labels(spark, tmp_path):
    table_dir = write_tables(tmp_path, group_lookup=[("G", "A")])
    assert collect_multiset(market_segment_model(spark, table_dir)) == {
        ("G", None, False, None): 1
    }
    assert party_type_model(spark, table_dir).isEmpty()


@pytest.mark.parametrize(("labels", "tokens"), [(300, 300), (2, 10_000)])
def test_learns_high_cardinality_labels_and_tokens(spark, labels, tokens):
    df = spark.range(15 * tokens).selectExpr(
        "id", f"hex(id % {tokens}) AS token", f"hex(id % {labels}) AS known"
    )
    predictions = predict_labels(df.select("id", "known"), df, ["id"])
    assert values(predictions.select(col("predicted") == col("known"))) == {
        True: 15 * tokens
    }
