"""Party type prediction for organizations whose code has no label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit

from partyloom.functions.text import tokenize_name
from partyloom.models.classifier import predict_labels
from partyloom.operators.grouping import aggregate_by
from partyloom.plans.parties import label_organizations
from partyloom.schema import ORG_KEY
from partyloom.sources.export import Export
from partyloom.sources.tables import read_stored_export


def predict_party_types(export: Export) -> DataFrame:
    """Return each organization's ``known_type`` and the type predicted from its name tokens and roles."""
    organizations = label_organizations(export).dropna(subset=ORG_KEY)
    examples = aggregate_by(organizations, ORG_KEY, F.min("party_type").alias("known"))
    name_tokens = export.organizations.select(
        *ORG_KEY, explode(tokenize_name(col("org_name"))).alias("token")
    )
    role_tokens = export.roles.select(*ORG_KEY, concat(lit("role:"), "role_code"))
    predictions = predict_labels(examples, name_tokens.union(role_tokens), ORG_KEY)
    return predictions.withColumnsRenamed(
        {"known": "known_type", "predicted": "predicted_type"}
    )


def party_type_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the known and predicted party type of every stored organization."""
    return predict_party_types(read_stored_export(spark, table_dir))
