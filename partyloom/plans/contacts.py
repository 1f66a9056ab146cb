"""Select one contact per organization."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from partyloom.functions.keys import is_owned, owner_class
from partyloom.functions.text import NULL_TEXT
from partyloom.functions.times import (
    OPEN_FROM,
    OPEN_TO,
    timestamp_literal,
    parse_window_bound,
)
from partyloom.schema import ORG_KEY
from partyloom.sources.tables import EXPORT_TIME, read_stored_export


def parse_validity_bounds() -> dict[str, Column]:
    """Parse a contact's inclusive ``valid_from`` and ``valid_to`` timestamps. Unparseable values become null."""
    return {
        "valid_from": parse_window_bound(col("effective_from"), OPEN_FROM),
        "valid_to": parse_window_bound(col("effective_to"), OPEN_TO),
    }


def is_undated() -> Column:
    """Return whether a contact's start date is the literal string ``NULL``."""
    return col("effective_from") == NULL_TEXT


def is_in_effect(as_of: datetime | None = None) -> Column:
    """Return whether a contact's validity window contains ``as_of``, which defaults to the current time."""
    return timestamp_literal(as_of).between(*parse_validity_bounds().values())


def filter_owned(contacts: DataFrame) -> DataFrame:
    """Return the contacts that belong to an organization."""
    return contacts.filter(is_owned(col("org_class")))


def filter_undated(contacts: DataFrame) -> DataFrame:
    """Return the contacts eligible under the classic rule: owned and with no start date, regardless of end date."""
    return filter_owned(contacts).filter(is_undated())


def filter_in_effect(contacts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the contacts eligible under the corrected rule: owned and in effect at ``as_of``."""
    return filter_owned(contacts).filter(is_in_effect(as_of))


def choose_contact(
    eligible_contacts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per organization with its maximum eligible contact name in binary sort order."""
    keys = [*scope, *ORG_KEY]
    # Group by the join keys only, so the downstream join needs no shuffle. The ID goes first because it sorts fastest.
    selected_contacts = eligible_contacts.groupBy(*reversed(keys)).agg(
        F.max("contact_name").alias("contact_name")
    )
    return selected_contacts.select(*keys, "contact_name")


def classify_contact_windows(
    contacts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each contact's parsed bounds and its state at ``as_of``: the first failed check, or ``effective``."""
    as_of_ts = timestamp_literal(as_of)
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    state = (
        when(~is_owned(col("org_class")), "unowned")
        .when(valid_from.isNull() | valid_to.isNull(), "bad_date")
        .when(valid_from > valid_to, "inverted")
        .when(valid_from > as_of_ts, "future")
        .when(valid_to < as_of_ts, "expired")
        .otherwise("effective")
    )
    windows = contacts.withColumns(parse_validity_bounds()).withColumn(
        "org_class", owner_class(col("org_class"))
    )
    return windows.select(
        *ORG_KEY, "contact_name", "valid_from", "valid_to", state.alias("window_state")
    )


def current_contacts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each organization's contact under the classic rule."""
    return choose_contact(filter_undated(read_stored_export(spark, table_dir).contacts))


def effective_contacts(
    spark: SparkSession, table_dir: str, as_of: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Select each organization's contact from those in effect at ``as_of``; ``None`` means the run's start time."""
    return choose_contact(
        filter_in_effect(read_stored_export(spark, table_dir).contacts, as_of)
    )


def contact_windows(
    spark: SparkSession, table_dir: str, as_of: datetime | None = EXPORT_TIME
) -> DataFrame:
    """Report why each stored contact is or is not in effect at ``as_of``."""
    return classify_contact_windows(
        read_stored_export(spark, table_dir).contacts, as_of
    )
