"""Generate referentially consistent synthetic health records at any scale.

Rows match the schemas and amounts reconcile, but the data follows no clinical model. Every value is
derived from a hash of the seed and row ID, so each table is computed independently, without joins or
shuffles, and stays consistent with the others.
"""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    format_string,
    get,
    initcap,
    inline,
    lit,
    lpad,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wardlake.functions import draws
from wardlake.functions.time import utc_date
from wardlake.specs import TableSpec

_PATIENTS_PER_TASK = 10_000
_MAX_VISITS = 16
_LAST_DAY = 20_088  # 2024-12-31, in days since the Unix epoch
_SECONDS_PER_DAY = 86_400
_SYLLABLES = "an bel cor da el fen gor ha ith jo ka lu mir na ol pa ril sa tu vex wo yar zu".split()

# Encounter class -> (base cost in cents, maximum duration in minutes).
_CLASSES = {
    "ambulatory": (8_500, 60),
    "wellness": (13_600, 60),
    "outpatient": (14_200, 180),
    "emergency": (110_000, 600),
    "inpatient": (320_000, 14_400),
}


def draw_patient_count(seed: int, min_records: int = 1, max_records: int = 1000) -> int:
    """Sample a run's patient count uniformly between the bounds, inclusive."""
    if not 0 <= min_records <= max_records:
        raise ValueError(
            f"Cannot draw a patient count from {min_records} to {max_records}."
        )
    return random.Random(seed).randint(min_records, max_records)


def generate_tables(
    spark: SparkSession,
    specs: Iterable[TableSpec],
    seed: int = 42,
    min_records: int = 1,
    max_records: int = 1000,
) -> list[tuple[TableSpec, DataFrame]]:
    """Generate one run of data for each spec with a supported entity. Columns that are not modelled are null."""
    generator = _RunGenerator(
        spark, seed, draw_patient_count(seed, min_records, max_records)
    )
    builders = {
        "patients": generator.patients,
        "encounters": generator.encounters,
        "conditions": generator.conditions,
        "medications": generator.medications,
        "claims_transactions": generator.transactions,
    }
    return [
        (spec, _project_to_schema(builders[spec.name](), spec))
        for spec in specs
        if spec.name in builders
    ]


def _project_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    existing_columns = set(df.columns)
    projections = (
        (col(field.name) if field.name in existing_columns else lit(None), field)
        for field in spec.schema
    )
    return df.select(
        *(value.cast(field.dataType).alias(field.name) for value, field in projections)
    )


def _cents_to_amount(cents: Column) -> Column:
    return cents.cast("decimal(18,0)") / 100


class _RunGenerator:
    """Generate the tables for one run, using the `person`, `visit` and `item` columns as row IDs."""

    def __init__(self, spark: SparkSession, seed: int, patient_count: int):
        self.seed = seed
        num_partitions = patient_count // _PATIENTS_PER_TASK + 1
        person_ids_df = spark.range(patient_count, numPartitions=num_partitions).toDF(
            "person"
        )
        birth_epoch_day = self.number(
            _LAST_DAY - 36_500, _LAST_DAY - 365, "born", "person"
        )
        self.people = person_ids_df.withColumns(
            {"patient_id": self.uuid("patient", "person"), "born": birth_epoch_day}
        )
        self.visits = self._visits(organizations=patient_count // 50 + 1)

    def number(self, low: int, high: int, salt: str, row_id: str) -> Column:
        return draws.between(low, high, draws.uniform(self.seed, salt, row_id))

    def choice(self, choices: Sequence, salt: str, row_id: Column | str) -> Column:
        return draws.random_choice(choices, draws.uniform(self.seed, salt, row_id))

    def uuid(self, salt: str, row_id: Column | str) -> Column:
        return draws.uuid(self.seed, salt, row_id)

    def word(self, salt: str, row_id: Column | str) -> Column:
        return initcap(
            concat(*(self.choice(_SYLLABLES, f"{salt}{i}", row_id) for i in range(3)))
        )

    def patients(self) -> DataFrame:
        city_id = self.number(1, 200, "town", "person")
        house_number = self.number(1, 999, "house", "person")
        padded_id = lpad(col("person").cast("string"), 12, "0")
        expense_cents = self.number(10_000, 50_000_000, "expenses", "person")
        return self.people.withColumns(
            {
                "birthdate": date_from_unix_date(col("born").cast("int")),
                "ssn": concat(lit(f"999-{self.seed}-"), padded_id),
                "drivers": concat(lit(f"D{self.seed}-"), padded_id),
                "first": self.word("first", "person"),
                "last": self.word("last", "person"),
                "gender": self.choice("FM", "gender", "person"),
                "marital": self.choice("MSDW", "marital", "person"),
                "birthplace": self.word(
                    "place", self.number(1, 200, "birthplace", "person")
                ),
                "address": format_string(
                    "%d %s Lane", house_number, self.word("street", "person")
                ),
                "city": self.word("place", city_id),
                "zip": lpad(city_id.cast("string"), 5, "0"),
                "lat": self.number(35_000_000, 40_000_000, "lat", "person") / 1e6,
                "lon": self.number(-62_000_000, -58_000_000, "lon", "person") / 1e6,
                "healthcare_expenses": _cents_to_amount(expense_cents),
                "healthcare_coverage": _cents_to_amount(floor(expense_cents * 0.6)),
                "income": self.number(0, 200_000, "income", "person"),
            }
        )

    def _visits(self, organizations: int) -> DataFrame:
        first_visit_id = col("person") * _MAX_VISITS
        visit_ids = sequence(
            first_visit_id,
            first_visit_id + self.number(0, _MAX_VISITS - 1, "visits", "person"),
        )
        age_seconds = (_LAST_DAY - col("born")) * _SECONDS_PER_DAY
        start_seconds = col("born") * _SECONDS_PER_DAY + floor(
            age_seconds * draws.uniform(self.seed, "start", "visit")
        )
        class_index = self.number(0, len(_CLASSES) - 1, "class", "visit").cast("int")
        base_cents, max_minutes = (
            get(lit(list(values)), class_index)
            for values in zip(*_CLASSES.values(), strict=True)
        )
        duration_minutes = ceil(
            max_minutes * draws.uniform(self.seed, "duration", "visit")
        )
        cost_cents = floor(base_cents * self.number(100, 400, "markup", "visit") / 100)
        return self.people.withColumn("visit", explode(visit_ids)).withColumns(
            {
                "encounter_id": self.uuid("encounter", "visit"),
                "encounter_start_date": timestamp_seconds(start_seconds),
                "encounter_end_date": timestamp_seconds(
                    start_seconds + 60 * duration_minutes
                ),
                "organization_id": self.uuid(
                    "organization",
                    self.number(1, organizations, "organization", "person"),
                ),
                "provider_id": self.uuid(
                    "provider", self.number(1, 5 * organizations, "provider", "visit")
                ),
                "payer_id": self.uuid("payer", self.number(1, 10, "payer", "person")),
                "encounter_class": get(lit(list(_CLASSES)), class_index),
                "encounter_code": 100_000_000
                + 1000 * class_index
                + self.number(1, 6, "code", "visit"),
                "base_cents": base_cents,
                "cost_cents": cost_cents,
                "covered_cents": floor(
                    cost_cents * self.number(10, 90, "coverage", "visit") / 100
                ),
            }
        )

    def encounters(self) -> DataFrame:
        return self.visits.withColumns(
            {
                "description": concat(
                    self.word("visit", "encounter_code"), lit(" visit")
                ),
                "base_encounter_cost": _cents_to_amount(col("base_cents")),
                "total_claim_cost": _cents_to_amount(col("cost_cents")),
                "payer_coverage": _cents_to_amount(col("covered_cents")),
            }
        )

    def _coded_items(self, item_type: str) -> DataFrame:
        """Generate up to two rows per visit, with distinct `code` values within each visit."""
        item_count = self.number(0, 2, f"{item_type} count", "visit").cast("int")
        items_df = self.visits.withColumn(
            "slot", explode(F.slice(lit([0, 1]), 1, item_count))
        )
        indexed_df = items_df.withColumn("item", 2 * col("visit") + col("slot"))
        return indexed_df.withColumn(
            "code",
            2 * self.number(5_000_000, 5_000_100, item_type, "item") + col("slot"),
        )

    def conditions(self) -> DataFrame:
        onset_date = utc_date("encounter_start_date")
        duration_days = self.number(1, 120, "illness", "item").cast("int")
        return self._coded_items("condition").withColumns(
            {
                "condition_start_date": onset_date,
                "condition_stop_date": when(
                    duration_days <= 90, date_add(onset_date, duration_days)
                ),
                "system": lit("TEST-TERMS"),
                "condition_code": col("code"),
                "code_description": concat(self.word("condition", "code"), lit("itis")),
            }
        )

    def medications(self) -> DataFrame:
        price_cents = self.number(100, 20_000, "price", "code")
        dispenses = self.number(1, 12, "dispenses", "item")
        stop_seconds = (
            unix_seconds("encounter_start_date") + dispenses * 30 * _SECONDS_PER_DAY
        )
        return self._coded_items("medication").withColumns(
            {
                "medication_start_date": col("encounter_start_date"),
                "medication_stop_date": timestamp_seconds(stop_seconds),
                "medication_code": col("code"),
                "medication_code_description": concat(
                    self.word("medication", "code"), lit("ex, 10 mg")
                ),
                "base_cost": _cents_to_amount(price_cents),
                "payer_coverage": _cents_to_amount(floor(price_cents / 2)),
                "dispenses": dispenses,
                "total_cost": _cents_to_amount(price_cents * dispenses),
            }
        )

    def transactions(self) -> DataFrame:
        """Generate each visit's charge, payer payment, balance transfer (out and in) and patient payment."""
        cost_cents = col("cost_cents")
        covered_cents = col("covered_cents")
        zero = lit(0)
        balance_cents = cost_cents - covered_cents
        payer_charge_id = 2 * col("visit")
        ledger = (
            ("CHARGE", payer_charge_id, cost_cents, cost_cents),
            ("PAYMENT", payer_charge_id, covered_cents, balance_cents),
            ("TRANSFEROUT", payer_charge_id, balance_cents, zero),
            ("TRANSFERIN", payer_charge_id + 1, balance_cents, balance_cents),
            ("PAYMENT", payer_charge_id + 1, balance_cents, zero),
        )
        schema = "struct<step int, type string, charge_id bigint, cents bigint, left_cents bigint>"
        entries = array(
            *(
                struct(lit(step), lit(name), *values).cast(schema)
                for step, (name, *values) in enumerate(ledger)
            )
        )
        txn_type = col("type")
        amount = _cents_to_amount(col("cents"))
        return self.visits.select("*", inline(entries)).withColumns(
            {
                "claims_transaction_id": self.uuid(
                    "transaction", len(ledger) * col("visit") + col("step")
                ),
                "claim_id": self.uuid("claim", "visit"),
                "amount": when(txn_type.isin("CHARGE", "TRANSFERIN"), amount),
                "method": when(
                    txn_type == "PAYMENT",
                    self.choice(["CASH", "CC", "ECHECK"], "method", "charge_id"),
                ),
                "from_date": col("encounter_start_date"),
                "to_date": timestamp_seconds(
                    unix_seconds("encounter_end_date") + 3600 * col("step")
                ),
                "place_of_service": col("organization_id"),
                "procedure_code": col("encounter_code"),
                "units": lit(1),
                "unit_amount": when(txn_type == "CHARGE", amount),
                "transfer_out_id": when(txn_type == "TRANSFERIN", payer_charge_id),
                "transfer_type": when(txn_type.startswith("TRANSFER"), "p"),
                "payments": when(txn_type == "PAYMENT", amount),
                "transfers": when(txn_type.startswith("TRANSFER"), amount),
                "outstanding": _cents_to_amount(col("left_cents")),
                "appointment_id": col("encounter_id"),
                "supervising_provider_id": col("provider_id"),
            }
        )
