"""Entity resolution for patients recorded under multiple IDs, which an upsert by ID cannot merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, zeroifnull

from wardlake.models import patient_matching
from wardlake.operators.graphs import connected_components
from wardlake.operators.joins import lookup
from wardlake.sources.datasets import read_current
from wardlake.sources.scratch import materialize


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into connected components by shared SSN, licence or passport number."""
    patients = patient_matching.normalize_patients(
        read_current(spark, data_dir, "patients")
    )
    components = connected_components(
        patient_matching.build_identifier_edges(patients)
    ).toDF("patient_id", "least")
    duplicate_counts = components.groupBy(col("least").alias("cluster_id")).count()
    clustered = patients.join(components, "patient_id", "left").select(
        "patient_id", coalesce("least", "patient_id").alias("cluster_id")
    )
    size = zeroifnull("count") + 1
    return lookup(clustered, duplicate_counts, ["cluster_id"]).select(
        "patient_id", "cluster_id", size.alias("cluster_size")
    )


def fuzzy_patient_matching(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Find pairs of likely duplicate patients using only names, birth date and birthplace.

    Match weights are learned from known duplicates that share an identity number. Only pairs with
    no shared identity number are returned, along with the agreement level for each attribute.
    """
    patients = materialize(
        patient_matching.normalize_patients(read_current(spark, data_dir, "patients"))
    )
    return patient_matching.find_matches(
        patients, patient_matching.fit_match_weights(patients), min_probability
    )
