"""Entity resolution: group linked patient records by person using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lower,
    min_by,
    regexp_replace,
    struct,
    substring,
)

from labscreen.functions.cells import ASCII_SPACE
from labscreen.operators.components import LINKS_PER_TASK, connected_components
from labscreen.operators.follow_up import PHONE_DIGITS
from labscreen.operators.groups import n_rows
from labscreen.operators.screening import MIN_ABNORMAL, build_report_lines
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize


def resolve_person_codes(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each linked patient record to its ``person_code``, the smallest code in its component."""
    roots = connected_components(links.select("pat_code", "same_as"), links_per_task)
    return roots.toDF("pat_code", "person_code")


def build_patient_groups(persons: DataFrame) -> DataFrame:
    """Add each record's group size, ``n_cards``, to the output of ``resolve_person_codes``."""
    group_sizes = persons.groupBy("person_code").agg(n_rows("n_cards"))
    joined = lookup_join(persons, group_sizes, "person_code", bounded_by=persons)
    return joined.select("pat_code", "person_code", "n_cards")


def build_person_report_lines(
    abnormal: DataFrame,
    patients: DataFrame,
    persons: DataFrame,
    min_abnormal: int = MIN_ABNORMAL,
) -> DataFrame:
    """Build the report per person, with contact details from their smallest known ``pat_code``."""
    person_code = coalesce("person_code", "pat_code").alias("pat_code")
    contacts = (
        patients.join(persons, "pat_code", "left")
        .select(person_code, struct("pat_code", "phone", "patient_name").alias("card"))
        .groupBy("pat_code")
        .agg(F.min("card").alias("contact"))
        .select("pat_code", "contact.phone", "contact.patient_name")
    )
    results = abnormal.select("row_id", "pat_code", "an_code", "test_name", "verdict")
    person_results = lookup_join(
        results, persons, "pat_code", "left", costly_rows=True
    ).select(
        "row_id",
        person_code,
        col("pat_code").alias("card"),
        "an_code",
        "test_name",
        "verdict",
    )
    lines = build_report_lines(
        materialize(person_results), materialize(contacts), min_abnormal
    )
    return lines.selectExpr(
        "row_id",
        "pat_code AS person_code",
        "card AS pat_code",
        "phone",
        "patient_name",
        "test_name",
        "verdict",
    )


def suggest_links(patients: DataFrame, persons: DataFrame) -> DataFrame:
    """Suggest links between patient records that share a name and phone but are not yet connected.

    Names are compared ignoring case and whitespace, and phones by their last ten digits. Each
    record is paired only with the smallest matching ``pat_code``, so a placeholder shared by many
    records produces one row per record.
    """
    name = lower(regexp_replace("patient_name", f"[{ASCII_SPACE}]", "")).alias("name")
    phone = substring(
        regexp_replace("phone", "[^0-9]", ""), -PHONE_DIGITS, PHONE_DIGITS
    )
    person_code = coalesce("person_code", "pat_code").alias("person")
    normalized = materialize(
        patients.join(persons, "pat_code", "left")
        .select("pat_code", person_code, name, phone.alias("number"))
        .filter((col("name") != "") & (length("number") == PHONE_DIGITS))
    )
    match_groups = normalized.groupBy("name", "number").agg(
        F.min("pat_code").alias("same_as"),
        min_by("person", "pat_code").alias("first_person"),
        n_rows("n_cards"),
    )
    duplicate_groups = match_groups.filter(col("n_cards") > 1)
    return (
        lookup_join(
            normalized, duplicate_groups, ["name", "number"], bounded_by=normalized
        )
        .filter(col("person") != col("first_person"))
        .select("pat_code", "same_as", "n_cards")
    )
