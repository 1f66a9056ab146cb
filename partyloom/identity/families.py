"""Corporate families: employers that appear together in contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, struct

from partyloom.operators.components import connected_components
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import inner_join, semi_join
from partyloom.plans.parties import get_known_roles
from partyloom.schema import AFFILIATE, CONTRACT_KEY, ORG_KEY, POLICYHOLDER
from partyloom.sources.export import Export
from partyloom.sources.tables import read_stored_export
from partyloom.storage.scratch import materialize


def group_families(export: Export) -> DataFrame:
    """Assign each policyholder or affiliate to a family using connected components over shared contracts.

    A family's ID is its minimum organization key. Other roles are excluded, as one broker could merge all families.
    """
    roles = semi_join(
        get_known_roles(export, POLICYHOLDER, AFFILIATE),
        export.contracts,
        CONTRACT_KEY,
        export.role_sample,
    )
    memberships = roles.select(
        struct(*ORG_KEY).alias("node"), struct(*CONTRACT_KEY).alias("link")
    )
    memberships = materialize(memberships, "memberships")
    families = materialize(connected_components(memberships), "families")
    family_contracts = inner_join(
        memberships, families, ["node"], KeySample(memberships, ["link"])
    )
    contract_counts = family_contracts.groupBy("root").agg(
        count_distinct("link").alias("links")
    )
    return (
        inner_join(families, contract_counts, ["root"], KeySample(families, ["node"]))
        .select("node.*", "root.*", "size", "links")
        .toDF(*ORG_KEY, "family_class", "family_id", "family_size", "family_contracts")
    )


def employer_families(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group stored employers into corporate families."""
    return group_families(read_stored_export(spark, table_dir))
