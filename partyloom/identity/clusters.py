"""Cluster organizations duplicated under multiple IDs and merge each cluster into a golden record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, posexplode, struct, when

from partyloom.functions.text import normalize_name, normalize_tax_id
from partyloom.functions.times import parse_timestamp
from partyloom.functions.totals import zero_if_null
from partyloom.operators.components import connected_components
from partyloom.operators.grouping import aggregate_by
from partyloom.operators.joins import inner_join, lookup_join
from partyloom.schema import CONTRACT_KEY, ORG_KEY
from partyloom.sources.export import Export
from partyloom.sources.tables import read_stored_export
from partyloom.storage.folders import join_path
from partyloom.storage.scratch import materialize, new_scratch_path
from partyloom.storage.sinks import replace_table

CLUSTER_KEY = ("cluster_class", "cluster_id")


def cluster_organizations(organizations: DataFrame) -> DataFrame:
    """Assign each organization to a cluster using connected components over matching tax IDs or names.

    A cluster is identified by its minimum organization key. Placeholder tax IDs and names never match.
    """
    match_keys = posexplode(
        array(normalize_tax_id(col("tax_id")), normalize_name(col("org_name")))
    ).alias("kind", "key")
    node_keys = organizations.dropna(subset=ORG_KEY).select(
        struct(*ORG_KEY).alias("node"), match_keys
    )
    memberships = node_keys.withColumn(
        "link", when(col("key").isNotNull(), struct("kind", "key"))
    )
    components = connected_components(
        materialize(memberships.select("node", "link"), "keys")
    )
    return components.select("node.*", "root.*", "size").toDF(
        *ORG_KEY, *CLUSTER_KEY, "cluster_size"
    )


def survivorship_aggregates() -> list[Column]:
    """Return aggregates that select the latest non-placeholder ``org_name`` and ``tax_id``."""
    updated_at = parse_timestamp(col("last_update"))
    return [
        F.max(when(normalize(col(name)).isNotNull(), struct(updated_at, name)))[
            name
        ].alias(name)
        for name, normalize in (
            ("org_name", normalize_name),
            ("tax_id", normalize_tax_id),
        )
    ]


def merge_clusters(export: Export, clusters: DataFrame) -> DataFrame:
    """Build one record per cluster with its latest non-placeholder name and tax ID and distinct contract count."""
    clusters = clusters.withColumnRenamed("cluster_size", "members")
    clustered_orgs = inner_join(
        export.organizations, clusters, ORG_KEY, export.org_sample
    )
    records = aggregate_by(
        clustered_orgs, [*CLUSTER_KEY, "members"], *survivorship_aggregates()
    )
    contract_counts = (
        inner_join(export.roles, clusters, ORG_KEY, export.role_sample)
        .groupBy(*CLUSTER_KEY)
        .agg(count_distinct(*CONTRACT_KEY).alias("contract_count"))
    )
    return lookup_join(records, contract_counts, CLUSTER_KEY).withColumn(
        "contract_count", zero_if_null("contract_count")
    )


def write_golden_records(export: Export, output_dir: str) -> DataFrame:
    """Write the organization-to-cluster mapping (``clusters``) and the merged ``records``, and return the latter."""
    clusters = replace_table(
        cluster_organizations(export.organizations), join_path(output_dir, "clusters")
    )
    return replace_table(
        merge_clusters(export, clusters), join_path(output_dir, "records")
    )


def organization_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster stored organizations by transitive matches on tax ID or name."""
    return cluster_organizations(read_stored_export(spark, table_dir).organizations)


def golden_organizations(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one golden record per resolved organization in a stored export."""
    return write_golden_records(
        read_stored_export(spark, table_dir),
        output_dir or new_scratch_path(spark, "golden"),
    )
