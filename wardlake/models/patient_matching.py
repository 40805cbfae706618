"""Link patient ids that belong to the same person, by exact identifiers or else by name and birth details.

Probabilistic matching follows Fellegi and Sunter, "A Theory for Record Linkage" (1969). Records that agree
on every match field are deduplicated into one profile, so placeholder records cost no more than one patient.
Profiles are blocked on several independent keys, each tolerating a different kind of typo. Within a block,
every pair that meets the probability threshold is found. A profile is pruned from a block only if its value
frequencies rule out such a match. The rest are compared pairwise, in bounded-size tiles distributed across tasks.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    nullif,
    overlay,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sign,
    sort_array,
    soundex,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.columns import any_of, first_matching_label, is_true
from wardlake.operators.frames import union_all
from wardlake.operators.graphs import link_to_min_node
from wardlake.operators.joins import lookup
from wardlake.sources.scratch import materialize

IDENTIFIER_COLUMNS = ("ssn", "drivers", "passport")
PLACEHOLDER_IDENTIFIER = "000-00-0000"
MATCH_FIELDS = ("first", "last", "birthdate", "birthplace")

# Prior m-probabilities: how often two records of the same person agree at each level.
# Surnames have their own priors because they also change on marriage.
AGREEMENT_PRIORS = {"same": 0.7, "slip": 0.2, "similar": 0.05, "different": 0.05}
_SURNAME_AGREEMENT_PRIORS = AGREEMENT_PRIORS | {"same": 0.5, "different": 0.25}

# How often unrelated patients agree at each level. If either value's frequency is higher, it is used instead.
_TEXT_U_PROBABILITIES = {"same": 0.0, "slip": 0.002, "similar": 0.02, "different": 1.0}
_DATE_U_PROBABILITIES = {
    "same": 0.0,
    "slip": 0.0002,
    "similar": 0.004,
    "different": 1.0,
}

_PRIOR_LINK_COUNT = 20
_MIN_DUPLICATE_RATE = 0.02
_TWIN_RATE = 0.015

_DIGITS = 6
_TILE_SIZE = 256


class MatchWeights(NamedTuple):
    """The patient count, average number of duplicate ids per patient, and m-probabilities by field and level."""

    patients: int
    duplicate_rate: float
    agreement: Mapping[str, Mapping[str, float]]


def normalize_patients(patients: DataFrame) -> DataFrame:
    """Normalize each patient's identifiers and match fields. Blanks and placeholder identifiers become null."""

    def normalize_identifier(column: str) -> Column:
        text = lower(trim(column))
        return when(~text.isin("", PLACEHOLDER_IDENTIFIER), text).alias(column)

    def normalize_text(column: str) -> Column:
        return nullif(
            regexp_replace(lower(column), r"[^\p{L}\p{N}]", ""), lit("")
        ).alias(column)

    fields = (
        field if field == "birthdate" else normalize_text(field)
        for field in MATCH_FIELDS
    )
    return patients.select(
        "patient_id", *map(normalize_identifier, IDENTIFIER_COLUMNS), *fields
    )


def build_identifier_edges(normalized: DataFrame) -> DataFrame:
    """Build (node, least) edges from each patient to the smallest patient id sharing an identifier, without self-loops."""
    identifiers = normalized.select(
        col("patient_id").alias("node"), posexplode(array(*IDENTIFIER_COLUMNS))
    )
    return link_to_min_node(
        identifiers.filter("col IS NOT NULL"), "node", ["pos", "col"]
    ).select("node", "least")


def _text_agreement_levels(left: Column, right: Column) -> dict[str, Column]:
    edit_distance = levenshtein(left, right, 2)
    min_length = least(length(left), length(right))
    is_anagram = sort_array(split(left, "")) == sort_array(split(right, ""))
    is_prefix = left.startswith(right) | right.startswith(left)
    return {
        "slip": (edit_distance == 1) | (edit_distance == 2) & is_anagram,
        "similar": (edit_distance == 2) & (min_length > 4)
        | (soundex(left) == soundex(right))
        | is_prefix,
    }


def _date_agreement_levels(left: Column, right: Column) -> dict[str, Column]:
    year_diff, month_diff, day_diff = (
        F.abs(part(left) - part(right)) for part in (F.year, F.month, F.day)
    )
    month_day_swapped = (
        (year_diff == 0)
        & (F.month(left) == F.day(right))
        & (F.day(left) == F.month(right))
    )
    return {
        "slip": (year_diff + month_diff + day_diff == 1)
        | (F.abs(datediff(left, right)) == 1)
        | month_day_swapped,
        "similar": sign(year_diff) + sign(month_diff) + sign(day_diff) == 1,
    }


def _join_link_endpoints(links: DataFrame, patients: DataFrame) -> DataFrame:
    """Look up the patient records at both ends of each link, as `own` and `other` structs."""
    for endpoint, side in (("node", "own"), ("least", "other")):
        links = lookup(
            links,
            patients.select(col("patient_id").alias(endpoint), struct("*").alias(side)),
            [endpoint],
        )
    return links.select("own", "other")


def _with_agreement_levels(pairs: DataFrame) -> DataFrame:
    """Add the agreement level of `own` and `other` for each match field, or null if either value is missing."""

    def agreement_level(field: str) -> Column:
        left = col(f"own.{field}")
        right = col(f"other.{field}")
        fuzzy_levels = (
            _date_agreement_levels(left, right)
            if field == "birthdate"
            else _text_agreement_levels(left, right)
        )
        return first_matching_label(
            {"same": left == right, **fuzzy_levels, "different": left != right}
        )

    # A generator blocks predicate pushdown, so later filters do not recompute a level at every reference.
    return pairs.select(
        "*",
        inline(
            array(
                struct(*(agreement_level(field).alias(field) for field in MATCH_FIELDS))
            )
        ),
    )


def fit_match_weights(normalized: DataFrame) -> MatchWeights:
    """Estimate match weights from pairs that share an identifier. The priors dominate when there are few pairs."""

    def estimate_m_probabilities(field: str) -> Column:
        priors = _SURNAME_AGREEMENT_PRIORS if field == "last" else AGREEMENT_PRIORS
        counts = {
            level: count_if(col(field) == level) + priors[level] * _PRIOR_LINK_COUNT
            for level in AGREEMENT_PRIORS
        }
        return struct(
            *(
                (count / (F.count(field) + _PRIOR_LINK_COUNT)).alias(level)
                for level, count in counts.items()
            )
        )

    pairs = _with_agreement_levels(
        _join_link_endpoints(build_identifier_edges(normalized).distinct(), normalized)
    )
    stats = pairs.agg(
        F.count("*").alias("links"),
        *(estimate_m_probabilities(field).alias(field) for field in MATCH_FIELDS),
    ).first()
    patient_count = max(normalized.count(), 1)
    duplicate_rate = max(stats.links / patient_count, _MIN_DUPLICATE_RATE)
    return MatchWeights(
        patient_count,
        duplicate_rate,
        {field: stats[field].asDict() for field in MATCH_FIELDS},
    )


def _blocking_keys() -> Column:
    """Build the array of blocking keys for a profile.

    The keys are the birth date plus either name with up to one character deleted, both names plus part of the
    birth date, and all match fields except one. Only the last kind treats two nulls as equal.
    """

    def hash_key(*parts: Column | str) -> Column:
        return when(~any_of(map(isnull, parts)), xxhash64(*parts))

    def name_birthdate_keys(name_col: str) -> Column:
        def deletion_key(position: Column) -> Column:
            return hash_key(
                lit(name_col), "birthdate", overlay(name_col, lit(""), position, 1)
            )

        return transform(
            sequence(lit(1), zeroifnull(length(name_col)) + 1), deletion_key
        )

    def key_excluding(excluded: str) -> Column:
        return xxhash64(
            lit(f"without {excluded}"),
            *(field for field in MATCH_FIELDS if field != excluded),
        )

    year, month, day = (part("birthdate") for part in (F.year, F.month, F.day))
    exact_keys = array(
        hash_key("first", "last", month, day),
        hash_key("first", "last", year),
        *map(key_excluding, MATCH_FIELDS),
    )
    return array_distinct(
        array_compact(
            concat(
                name_birthdate_keys("first"), name_birthdate_keys("last"), exact_keys
            )
        )
    )


def _get_u_probabilities(field: str) -> Mapping[str, float]:
    return _DATE_U_PROBABILITIES if field == "birthdate" else _TEXT_U_PROBABILITIES


def _match_probability(weights: MatchWeights) -> Column:
    """Compute the probability that a pair is a duplicate rather than twins or unrelated, given its agreement levels."""

    def level_probability(field: str, probabilities: Mapping[str, float]) -> Column:
        return coalesce(
            *(when(col(field) == level, prob) for level, prob in probabilities.items()),
            lit(1.0),
        )

    def u_probability(field: str) -> Column:
        frequency = (
            greatest(f"own.{field}_count", f"other.{field}_count") / weights.patients
        )
        return greatest(
            level_probability(field, _get_u_probabilities(field)), frequency
        )

    m_first_name, *m_family_fields = (
        level_probability(field, weights.agreement[field]) for field in MATCH_FIELDS
    )
    expected_duplicates = (
        weights.duplicate_rate * m_first_name * math.prod(m_family_fields)
    )
    expected_twins = _TWIN_RATE * u_probability("first") * math.prod(m_family_fields)
    expected_unrelated = weights.patients * math.prod(map(u_probability, MATCH_FIELDS))
    return F.round(
        expected_duplicates
        / (expected_duplicates + expected_twins + expected_unrelated),
        _DIGITS,
    )


def _match_probability_upper_bound(weights: MatchWeights) -> Column:
    """Compute an upper bound on `_match_probability` between a profile and any other in its block.

    Each field uses the lowest u/m ratio across its agreement levels and the missing-value case. The other
    profile's value counts can only raise u, and an exact match requires the value to repeat in the block.
    """

    def min_u_m_ratio(field: str) -> Column:
        frequency = col(f"{field}_count") / weights.patients
        ratios = {
            level: try_divide(
                greatest(lit(_get_u_probabilities(field)[level]), frequency),
                lit(m_probability),
            )
            for level, m_probability in weights.agreement[field].items()
        }
        ratios["same"] = when(col(f"{field}_in_block") > 1, ratios["same"])
        return least(lit(1.0), when(isnotnull(field), least(*ratios.values())))

    twin_weight = _TWIN_RATE * min_u_m_ratio("first")
    unrelated_weight = weights.patients * math.prod(map(min_u_m_ratio, MATCH_FIELDS))
    return (
        weights.duplicate_rate
        / (weights.duplicate_rate + twin_weight + unrelated_weight)
        + 10**-_DIGITS
    )


def _assign_blocks(
    patients_with_counts: DataFrame, weights: MatchWeights, min_probability: float
) -> DataFrame:
    """Assign each `profile`, represented by its lowest-id record, to every `block` in which it may have a match."""
    profiles = (
        patients_with_counts.groupBy(*MATCH_FIELDS)
        .agg(min_by(struct("*"), "patient_id").alias("profile"))
        .select("profile.*")
    )
    blocked = materialize(profiles.withColumn("block", explode(_blocking_keys())))
    members = shared_blocks = materialize(
        lookup(
            blocked,
            blocked.groupBy("block").count().filter("count > 1"),
            ["block"],
            "left_semi",
        )
    )
    for field in MATCH_FIELDS:
        repeated_values = (
            shared_blocks.groupBy("block", field).count().filter("count > 1")
        )
        members = lookup(
            members,
            repeated_values.withColumnRenamed("count", f"{field}_in_block"),
            ["block", field],
        )
    candidates = members.filter(
        _match_probability_upper_bound(weights) >= min_probability
    )
    return materialize(
        candidates.select(
            "block", struct(*patients_with_counts.columns).alias("profile")
        )
    )


def _pairs_in_blocks(members: DataFrame) -> DataFrame:
    """Generate all (`own`, `other`) pairs per block. Blocks are hashed into buckets, and each bucket pair is a tile."""
    members_with_size = lookup(
        members,
        members.groupBy("block").count().filter("count > 1"),
        ["block"],
        "inner",
    )
    num_buckets = ceil(col("count") / _TILE_SIZE)
    tile_keys = ["block", "own_lot", "other_lot"]

    def build_join_side(side: str, opposite_side: str) -> DataFrame:
        replicated = members_with_size.select(
            "block",
            col("profile").alias(side),
            pmod(xxhash64("profile.patient_id"), num_buckets).alias(f"{side}_lot"),
            explode(sequence(lit(0), num_buckets - 1)).alias(f"{opposite_side}_lot"),
        )
        # Tiles are small but expensive to process, so set the partition count to stop AQE from coalescing them.
        return replicated.repartition(
            members.sparkSession.sparkContext.defaultParallelism, *tile_keys
        )

    pairs = build_join_side("own", "other").join(
        build_join_side("other", "own").hint("merge"), tile_keys
    )
    return pairs.filter(col("own.patient_id") > col("other.patient_id")).select(
        "own", "other"
    )


def _with_value_frequencies(normalized: DataFrame) -> DataFrame:
    """Add the number of patients with the same value for each match field."""
    result = normalized
    for field in MATCH_FIELDS:
        result = lookup(
            result,
            normalized.groupBy(field).agg(F.count("*").alias(f"{field}_count")),
            [field],
        )
    return materialize(result)


def _generate_candidate_pairs(
    normalized: DataFrame, weights: MatchWeights, min_probability: float
) -> DataFrame:
    """Pair each record with its profile's lowest-id record, and pair those representatives once per shared block."""
    patients_with_counts = _with_value_frequencies(normalized)
    exact_links = link_to_min_node(
        normalized.select(col("patient_id").alias("node"), *MATCH_FIELDS),
        "node",
        list(MATCH_FIELDS),
    )
    return union_all(
        [
            _pairs_in_blocks(
                _assign_blocks(patients_with_counts, weights, min_probability)
            ),
            _join_link_endpoints(exact_links, patients_with_counts),
        ]
    )


def find_matches(
    normalized: DataFrame, weights: MatchWeights, min_probability: float = 0.5
) -> DataFrame:
    """Link patients to probable duplicates with smaller ids, excluding pairs that share an identifier.

    Common names and placeholder values carry little weight, and missing values are neutral. Pairs are scored
    in the stage that generates them, so only matches are shuffled.
    """
    pairs = _with_agreement_levels(
        _generate_candidate_pairs(normalized, weights, min_probability)
    )
    shares_identifier = any_of(
        is_true(col(f"own.{name}") == col(f"other.{name}"))
        for name in IDENTIFIER_COLUMNS
    )
    scored = pairs.filter(~shares_identifier).select(
        col("own.patient_id").alias("patient_id"),
        col("other.patient_id").alias("matched_patient_id"),
        _match_probability(weights).alias("probability"),
        *(col(field).alias(f"{field}_agreement") for field in MATCH_FIELDS),
    )
    return scored.filter(col("probability") >= min_probability).distinct()
