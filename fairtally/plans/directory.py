"""Dimension lookups for banks, managers and applicants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from fairtally.config import CampaignConfig
from fairtally.functions.text import decode_base64
from fairtally.operators.joins import join_summary, left_join_salting_nulls
from fairtally.operators.per_key import group_for_sorting
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse

CONTACT_COLUMNS = ("id_card", "mobile")
IDENTITY_COLUMNS = ("bank_id", *CONTACT_COLUMNS)


def get_village_banks(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Return ``bank_id`` and ``bank_name`` for all village banks, including retired ones."""
    banks = warehouse["banks"].filter(col("name").contains(config.bank_marker))
    return banks.select(col("id").alias("bank_id"), col("name").alias("bank_name"))


def bank_is_active(config: CampaignConfig) -> Column:
    """Return whether a village bank is active, meaning ``bank_name`` does not contain the retired marker."""
    return ~col("bank_name").contains(config.retired_marker)


def get_active_banks(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    return get_village_banks(warehouse, config).filter(bank_is_active(config))


def get_managers(warehouse: Warehouse) -> DataFrame:
    """Return each manager's ``manager_id``, ``manager_name``, ``account`` and own ``bank_id``."""
    managers = warehouse["managers"].withColumnsRenamed(
        {"id": "manager_id", "user_name": "manager_name"}
    )
    return managers.select("manager_id", "manager_name", "account", "bank_id")


def get_eligible_managers(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Return the managers who can earn points: those whose own bank is active, wherever they did the work."""
    return get_managers(warehouse).join(get_active_banks(warehouse, config), "bank_id")


def with_manager_name(
    tasks: DataFrame, warehouse: Warehouse, join_key: str, output_col: str
) -> DataFrame:
    """Look up the manager ID in ``join_key`` and add the manager's name as ``output_col``."""
    names = warehouse["managers"].select(
        col("id").alias(join_key), col("user_name").alias(output_col)
    )
    return left_join_salting_nulls(tasks, names, join_key, spread="task_id")


def with_decoded_contacts(df: DataFrame) -> DataFrame:
    """Decode ``id_card`` and ``mobile`` for display. The rules always compare the encoded values."""
    return df.withColumns(
        {
            contact_col: decode_base64(col(contact_col))
            for contact_col in CONTACT_COLUMNS
        }
    )


def get_customer_names(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Look up ``customer_name`` as in ``applicant_identities``, but only for the identities in ``df``."""
    identities = df.select(*IDENTITY_COLUMNS).dropna().distinct()
    applicants = join_summary(
        warehouse["applicants"].dropna(subset=IDENTITY_COLUMNS),
        identities,
        IDENTITY_COLUMNS,
        "left_semi",
    )
    names = group_for_sorting(applicants, IDENTITY_COLUMNS).agg(
        F.min("name").alias("customer_name")
    )
    return names.select(*IDENTITY_COLUMNS, "customer_name")


def decode_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each applicant's decoded ID card and phone number, and how many of the two failed to decode."""
    applicants = open_warehouse(spark, source)["applicants"]
    n_non_null = sum(
        col(contact_col).isNotNull().cast("int") for contact_col in CONTACT_COLUMNS
    )
    decoded = with_decoded_contacts(applicants.withColumn("n_stored", n_non_null))
    return decoded.select(
        col("id").alias("applicant_id"),
        *CONTACT_COLUMNS,
        (col("n_stored") - n_non_null).alias("n_undecodable")
    )


def applicant_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per bank, encoded ID card and encoded phone, with counts of registrations and distinct names.

    If an identity has several names, the lexicographically smallest is used, so lookups never duplicate rows.
    """
    applicants = open_warehouse(spark, source)["applicants"].filter(
        col("bank_id").isNotNull()
    )
    identities = group_for_sorting(applicants, IDENTITY_COLUMNS).agg(
        F.min("name").alias("customer_name"),
        count_distinct("name").alias("n_names"),
        count("*").alias("n_records"),
        F.min("id").alias("first_applicant_id"),
    )
    return identities.select(
        *IDENTITY_COLUMNS, "customer_name", "n_names", "n_records", "first_applicant_id"
    )
