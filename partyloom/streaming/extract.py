"""Incremental extract that appends party records as role files arrive, avoiding a full rerun."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from partyloom.operators.copies import COPIES_COLUMN
from partyloom.operators.hot_keys import KeySample, estimate_source_bytes
from partyloom.operators.joins import is_broadcastable, split_by_hot_keys
from partyloom.operators.parcels import unpack_columns, pack_columns
from partyloom.plans.master import (
    rebalance_if_skewed,
    prepare_contracts,
    prepare_organizations,
    expand_party_records,
)
from partyloom.plans.parties import link_by_roles
from partyloom.schema import CONTRACT_KEY, ORG_KEY, PARTY_COLUMNS
from partyloom.sources.export import Export
from partyloom.storage.folders import join_path, create_marker, list_names
from partyloom.storage.scratch import temporary_tables
from partyloom.storage.sinks import overwrite_bucketed_table, replace_table
from partyloom.streaming.arrivals import start

# Target input bytes per bucket of a static join side. The bucket count is capped at the shuffle partition count.
_BUCKET_BYTES = 4 << 20


def start_extract(
    roles: DataFrame, export: Export, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the classic records for each incoming role exactly once, taking the other inputs from ``export``.

    Organizations and contracts are prepared and bucketed once at startup, then joined to each micro-batch of roles.
    Each micro-batch overwrites its own partition and then writes a commit marker, so replaying it is idempotent.
    """
    spark, export = (
        roles.sparkSession,
        export.replacing(party_roles=roles).without_empty_values(),
    )
    organizations = _write_bucketed_side(
        prepare_organizations(export),
        ORG_KEY,
        join_path(output_dir, "prepared", "organizations"),
    )
    contracts = _write_bucketed_side(
        prepare_contracts(export),
        CONTRACT_KEY,
        join_path(output_dir, "prepared", "contracts"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark) as materialize:
            parties = join_role_batch(
                export, materialize(batch), organizations, contracts
            )
            replace_table(
                expand_party_records(rebalance_if_skewed(export, parties)),
                join_path(output_dir, "records", f"batch={batch_id}"),
            )
        create_marker(spark, join_path(output_dir, "finished", str(batch_id)))

    return start(
        export.roles.writeStream.foreachBatch(write_batch), output_dir, interval
    )


def join_role_batch(
    export: Export, roles: DataFrame, organizations: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Join a materialized batch of ``roles`` to the prepared organizations and contracts, salting hot keys.

    If the batch is small enough to broadcast, both tables are first semi-joined to it, so neither is fully shuffled.
    """
    if is_broadcastable(roles):
        organizations = organizations.join(roles, list(ORG_KEY), "semi")
        contracts = contracts.join(roles, list(CONTRACT_KEY), "semi")
    sample = export.with_roles(roles).role_sample
    joined_splits = [
        link_by_roles(export.with_roles(role_subset), org_subset, contract_subset)
        for org_roles, org_subset in _split_hot_roles(
            roles, organizations, ORG_KEY, sample
        )
        for role_subset, contract_subset in _split_hot_roles(
            org_roles, contracts, CONTRACT_KEY, sample
        )
    ]
    return reduce(DataFrame.unionByName, joined_splits)


def read_committed_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records of all committed batches."""
    last_batch_id = max(
        map(int, list_names(spark, join_path(output_dir, "finished"))), default=None
    )
    if last_batch_id is None:
        return spark.createDataFrame([], "record string")
    records = spark.read.schema("record string, batch bigint").parquet(
        join_path(output_dir, "records")
    )
    return records.filter(col("batch") <= last_batch_id).select("record")


def _split_hot_roles(
    roles: DataFrame, side: DataFrame, join_keys: Sequence[str], sample: KeySample
) -> list[tuple[DataFrame, DataFrame]]:
    """Pair non-hot ``roles`` with all of ``side``, and any hot roles with only its hot rows, which salting shuffles."""
    non_hot, hot = split_by_hot_keys(roles, join_keys, sample)
    return (
        [(roles, side)]
        if hot is None
        else [(non_hot, side), (hot, split_by_hot_keys(side, join_keys, sample)[1])]
    )


def _write_bucketed_side(
    side: DataFrame, join_keys: Sequence[str], path: str
) -> DataFrame:
    spark = side.sparkSession
    text_columns = [name for name in PARTY_COLUMNS if name in side.columns]
    target_buckets = max(
        estimate_source_bytes(side) // _BUCKET_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # Rows with a null in any join key match no role, and would skew one bucket.
    df = side.select(
        *(
            name
            for name in side.columns
            if name in {*join_keys, *text_columns, COPIES_COLUMN}
        )
    ).dropna(subset=join_keys)
    df = unpack_columns(
        pack_columns(df, text_columns, "_texts").repartition(num_buckets, *join_keys),
        text_columns,
        "_texts",
    )
    return overwrite_bucketed_table(df, path, join_keys, num_buckets)
