"""Keys derived from exported strings: the group and account of a contract reference, and the party key."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    pmod,
    regexp_extract,
    substr,
    substring_index,
    when,
    xxhash64,
)

REFERENCE_SEPARATOR = ":"
PARTY_KEY_SEPARATOR = "~"
# Sentinel class for a contact that belongs to no organization.
NO_OWNER = "0"

_NUMERIC_ID_PATTERN = r"\A([+-]?[0-9]+)(?:\.[0-9]*)?\z"


def reference_group(reference: Column) -> Column:
    """Return the text before the first colon of ``group:account``, or the whole string if there is no colon."""
    return substring_index(reference, REFERENCE_SEPARATOR, 1)


def reference_account(reference: Column) -> Column:
    """Return all text after the first colon of ``group:account``, or an empty string if there is no colon."""
    return substr(reference, length(reference_group(reference)) + 2)


def split_reference(reference: Column) -> dict[str, Column]:
    """Split a reference into ``group_no`` and ``account_no`` columns."""
    return {
        "group_no": reference_group(reference),
        "account_no": reference_account(reference),
    }


def integer_part(org_id: Column) -> Column:
    """Extract the signed integer part of an ID as a string; empty if the ID is not numeric."""
    return regexp_extract(org_id, _NUMERIC_ID_PATTERN, 1)


def parse_int_id(org_id: Column) -> Column:
    """Parse an ID as a 32-bit integer, truncating any fraction; null if it is non-numeric or overflows."""
    return integer_part(org_id).try_cast("int")


def party_key(org_class: Column, org_id: Column) -> Column:
    """Build ``class~id`` from the raw values for a positive 32-bit ID; empty for a null ID, otherwise null."""
    key = concat_ws(PARTY_KEY_SEPARATOR, org_class, org_id)
    return when(org_id.isNull(), "").when(parse_int_id(org_id) > 0, key)


def owner_class(org_class: Column) -> Column:
    """Return the class of a contact's owner, defaulting nulls to ``NO_OWNER``."""
    return coalesce(org_class, lit(NO_OWNER))


def is_owned(org_class: Column) -> Column:
    """Check whether a contact has an owner. Classes compare as strings: ``00`` and ``abc`` pass, ``-1`` does not."""
    return org_class > NO_OWNER


def is_holdout(*keys: str) -> Column:
    """Deterministically flag about 20% of keys as the holdout set for model evaluation."""
    return pmod(xxhash64(lit("held out"), *keys), lit(5)) == 0
