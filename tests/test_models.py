"""Tests for model-based checks, evaluated on held-out rows. Injected patients and errors are synthetic."""

import math
from collections import Counter
from datetime import date
from itertools import islice, product
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, lit, struct

from tests.helpers import assert_rows_equal, records, save_tables, staged
from wardlake.models import encounter_costs, patient_matching
from wardlake.operators.versions import get_latest_records
from wardlake.plans import identities, learned_checks
from wardlake.sources.datasets import read_current, read_stage
from wardlake.specs import STAGED_ENTITIES


def test_cost_model_halves_median_baseline_error_and_can_be_reloaded(
    spark, data_dir, lake
):
    result_df = learned_checks.encounter_cost_imputation(spark, data_dir, lake.root.uri)
    rows = result_df.collect()
    held_out = [row for row in rows if row.role == "test"]
    median_cost = median(row.total_claim_cost for row in rows if row.role == "train")
    model_error = mean(
        abs(math.log(row.predicted_cost / row.total_claim_cost)) for row in held_out
    )
    assert len(held_out) >= 100
    assert (
        model_error
        <= mean(abs(math.log(median_cost / row.total_claim_cost)) for row in held_out)
        / 2
    )

    patients_df = read_current(spark, data_dir, "patients").select(
        "patient_id", "birthdate", "gender"
    )
    unlabeled_df = read_current(spark, data_dir, "encounters").drop(
        "total_claim_cost", "payer_coverage"
    )
    model = encounter_costs.load(lake.root / learned_checks.COST_MODELS_PATH)
    scored_df = encounter_costs.predict(
        model, unlabeled_df.join(patients_df, "patient_id", "left")
    )
    assert_rows_equal(
        scored_df.select("encounter_id", "predicted_cost"),
        result_df.select("encounter_id", "predicted_cost"),
    )


def test_edge_case_encounters_get_valid_deterministic_predictions(
    spark, scattered, awkward_dir
):
    result_df = learned_checks.encounter_cost_imputation(scattered, awkward_dir)
    assert_rows_equal(
        result_df, learned_checks.encounter_cost_imputation(spark, awkward_dir)
    )
    assert_rows_equal(
        result_df.select("encounter_id"),
        read_current(spark, awkward_dir, "encounters").select("encounter_id"),
    )
    for row in result_df.collect():
        assert 0 < row.predicted_cost < math.inf
        expected_split = (
            "test" if row.encounter_id.endswith(("0", "1", "2")) else "train"
        )
        assert row.role == (
            expected_split if 0 < (row.total_claim_cost or 0) < math.inf else "impute"
        )


DATA_ENTRY_ERRORS = {
    "swapped letters": lambda person: {
        "last": person["last"][0] + person["last"][2:0:-1] + person["last"][3:]
    },
    "other case": lambda person: {
        "first": f" {person['first'].upper()}",
        "birthplace": None,
    },
    "doubled letter": lambda person: {
        "first": person["first"][:2] + person["first"][1:]
    },
    "new surname": lambda person: {"last": "Newlywed"},
    "dropped letter": lambda person: {
        "first": person["first"][:2] + person["first"][3:]
    },
    "wrong initial": lambda person: {"first": "Q" + person["first"][1:]},
    "no first name": lambda person: {"first": None},
    "year off by one": lambda person: {
        "birthdate": person["birthdate"].replace(year=person["birthdate"].year + 1)
    },
    "both misspelt": lambda person: {
        "first": person["first"] + "h",
        "last": "X" + person["last"][1:],
        "birthplace": None,
    },
}


def test_fuzzy_matching_finds_duplicates_without_identifiers_and_rejects_similar_patients(
    spark, data_root, tmp_path
):
    current_df = read_current(spark, str(data_root / "sf0.1"), "patients")
    match_fields = list(patient_matching.MATCH_FIELDS)
    complete_df = current_df.dropna(subset=match_fields).filter("day(birthdate) != 29")
    # Deduplicate by birth date so no patient gets both a twin and a duplicate with no first name, which would match either.
    deduplicated_df = get_latest_records(
        complete_df, ["birthdate"], ["patient_id"]
    ).orderBy("patient_id")
    people = iter(
        records(deduplicated_df.select("patient_id", *match_fields).limit(550))
    )
    duplicates = [
        person
        | inject_error(person)
        | {"patient_id": f"~{error_type}/{person['patient_id']}"}
        for error_type, inject_error in DATA_ENTRY_ERRORS.items()
        for person in islice(people, 50)
    ]
    twins = [
        person | {"patient_id": f"~twin {n}", "first": f"Twin{n}"}
        for n, person in enumerate(people)
    ]
    placeholder_fields = {
        "first": "Unknown",
        "last": "Unknown",
        "birthdate": date(1900, 1, 1),
        "birthplace": "Unknown",
    }
    placeholders = [
        placeholder_fields | {"patient_id": f"~placeholder {n}"} for n in range(1000)
    ]
    patients_df = current_df.unionByName(
        staged(spark, "patients", *duplicates, *twins, *placeholders)
    )
    matches = identities.fuzzy_patient_matching(
        spark, save_tables(tmp_path, patients_stage=patients_df)
    ).collect()

    cluster_by_id = dict(
        row[:2]
        for row in identities.patient_identity_clusters(spark, str(tmp_path)).collect()
    )
    true_positives = [
        match
        for match in matches
        if len({cluster_by_id[patient_id.split("/")[-1]] for patient_id in match[:2]})
        == 1
    ]
    match_counts = Counter(
        patient_id.split("/")[0]
        for patient_id in {match.patient_id for match in true_positives}
    )
    assert {
        error_type: match_counts[f"~{error_type}"]
        for error_type in DATA_ENTRY_ERRORS
        if match_counts[f"~{error_type}"] < 45
    } == {}
    assert len(true_positives) >= 0.95 * len(matches)
    assert [
        match
        for match in matches
        if match.patient_id.startswith(("~twin", "~placeholder"))
    ] == []
    identifiers = {
        row[0]: row[1:4]
        for row in patient_matching.normalize_patients(patients_df).collect()
    }
    pairs = (
        zip(
            identifiers[match.patient_id],
            identifiers[match.matched_patient_id],
            strict=True,
        )
        for match in matches
    )
    assert not any(left and left == right for pair in pairs for left, right in pair)


def test_large_block_avoids_quadratic_comparisons_unless_pairs_can_meet_threshold(
    spark,
):
    people = [
        {
            "patient_id": f"p{n}",
            "first": f"Baby{n}",
            "last": "Doe",
            "birthdate": date(1900, 1, 1),
        }
        for n in range(1000)
    ]
    normalized_df = patient_matching.normalize_patients(
        staged(spark, "patients", *people)
    )
    weights = patient_matching.fit_match_weights(normalized_df)
    assert patient_matching.find_matches(
        normalized_df, weights, min_probability=0
    ).count() == math.comb(len(people), 2)
    assert (
        patient_matching._generate_candidate_pairs(
            normalized_df, weights, min_probability=0.5
        ).count()
        == 0
    )


@pytest.fixture(scope="module")
def crowded_block(spark):
    """Return several hundred synthetic patients who differ only by first name, with match weights for a large table."""
    shared_fields = {
        "last": "Okafor",
        "birthdate": date(1900, 1, 1),
        "birthplace": "Lowell",
    }
    filler_names = map(
        "".join,
        product(
            "DFGHJ", ("al", "em", "ir", "os", "ut"), ("ba", "ke", "li", "no"), "dlmr"
        ),
    )
    people = [
        shared_fields | {"patient_id": str(name), "first": name}
        for name in (None, "Catharine", *filler_names, "Katherine")
    ]
    normalized_df = patient_matching.normalize_patients(
        staged(spark, "patients", *people)
    )
    return normalized_df, patient_matching.fit_match_weights(normalized_df)._replace(
        patients=10_000_000
    )


def test_finds_duplicates_far_apart_in_sort_order(crowded_block):
    pairs = {
        match[:2] for match in patient_matching.find_matches(*crowded_block).collect()
    }
    assert {("Katherine", "Catharine"), ("None", "Katherine")} <= pairs


@pytest.mark.parametrize("patients", [30_000, 10_000_000])
def test_large_block_matches_brute_force_scoring(crowded_block, patients):
    normalized_df = crowded_block[0]
    weights = crowded_block[1]._replace(patients=patients)
    frequencies_df = patient_matching._with_value_frequencies(normalized_df)
    left_df, right_df = (
        frequencies_df.select(struct("*").alias(side)) for side in ("own", "other")
    )
    pairs_df = patient_matching._with_agreement_levels(
        left_df.crossJoin(right_df).filter("own.patient_id > other.patient_id")
    )
    scored_pairs = pairs_df.select(
        "own.patient_id",
        "other.patient_id",
        patient_matching._match_probability(weights),
    ).collect()
    for threshold in (0.5, max(pair[2] for pair in scored_pairs)):
        expected = sorted(pair[:3] for pair in scored_pairs if pair[2] >= threshold)
        matches = patient_matching.find_matches(
            normalized_df, weights, threshold
        ).collect()
        assert expected and sorted(match[:3] for match in matches) == expected


def test_pair_differing_in_one_field_is_compared_regardless_of_name_frequency(spark):
    person = {
        "first": "Maria",
        "last": "Garcia",
        "birthdate": date(1980, 5, 5),
        "birthplace": "Lowell",
    }
    shared_name_patients = [
        person
        | {"patient_id": f"{field} {n}", field: f"N{n}", "birthplace": f"Town{n}"}
        for field in ("first", "last")
        for n in range(100)
    ]
    changes = {
        "~initial": {"first": "Zaria"},
        "~married": {"last": "Zimmer"},
        "~date": {"birthdate": date(1981, 6, 6)},
        "~place": {"birthplace": "Worcester"},
    }
    duplicates = [
        person | change | {"patient_id": patient_id}
        for patient_id, change in changes.items()
    ]
    patients_df = staged(
        spark,
        "patients",
        person | {"patient_id": "original"},
        *shared_name_patients,
        *duplicates,
    )
    normalized_df = patient_matching.normalize_patients(patients_df)
    matches_df = patient_matching.find_matches(
        normalized_df,
        patient_matching.fit_match_weights(normalized_df),
        min_probability=0,
    )
    assert {
        row.patient_id
        for row in matches_df.filter("matched_patient_id = 'original'").collect()
    } == set(changes)


def test_anomaly_scores_flag_files_with_errors_not_covered_by_rules(
    spark, data_root, tmp_path
):
    tables = {
        f"{name}_stage": read_stage(spark, str(data_root / "sf0.01"), name)
        for name in STAGED_ENTITIES
    }
    encounters_df = tables["encounters_stage"]
    recent_df = encounters_df.filter("ingest_time > '2024-10-02'")
    anomalies = {
        "provider_id": lit(None),
        "total_claim_cost": col("total_claim_cost") * 100,
        "encounter_class": lit("virtual"),
    }
    for column, value in anomalies.items():
        metadata = col("file_metadata").withField("file_path", lit(column))
        single_file_df = recent_df.filter(
            col("file_metadata.file_path") == recent_df.first().file_metadata.file_path
        )
        encounters_df = encounters_df.unionByName(
            single_file_df.withColumns({column: value, "file_metadata": metadata})
        )
    input_dir = save_tables(tmp_path, **tables | {"encounters_stage": encounters_df})
    scores = {
        row.file_path: row
        for row in learned_checks.file_anomaly_scores(spark, input_dir).collect()
    }
    assert [
        scores[column].column_name
        for column in anomalies
        if scores[column].is_anomalous
    ] == list(anomalies)
    assert (
        mean(row.is_anomalous for path, row in scores.items() if path not in anomalies)
        < 0.2
    )
