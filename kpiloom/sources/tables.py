"""Declared schemas of the activity tables and a typed loader.

Each table is read with an explicit ``StructType``, so that the Parquet
reader prunes columns and pushes filters down to the scan, and
``validate_schema`` checks a stored export against it from file metadata, so
that a changed export fails at the boundary instead of deep inside a report.
Timestamps carry no zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.functions.calendar import ntz

L, I, S = T.LongType(), T.IntegerType(), T.StringType()
TS, D = T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "staff_master": _schema(
        ("row_no", L), ("staff_id", L), ("short_name", S), ("role", S), ("team", S),
        ("section", S), ("employment", S), ("joined_on", D), ("left_on", D),
    ),
    "interviews": _schema(
        ("interview_id", L), ("candidate_id", L), ("interviewer_id", L), ("channel", S),
        ("set_at", TS), ("held_at", TS), ("kind", I), ("section", S), ("team", S),
        ("loaded_at", TS),
    ),
    "matchings": _schema(
        ("matching_id", L), ("requested_at", TS), ("candidate_id", L), ("company_id", L),
        ("matcher_id", L), ("candidate_agent_id", L), ("ownership", S), ("reason", S),
        ("status", S), ("note", S), ("loaded_at", TS),
    ),
    "proposals": _schema(
        ("proposal_id", L), ("matching_id", L), ("response_id", L), ("matcher_id", L),
        ("ownership", S), ("decision", I), ("decided_at", TS), ("client_status", S),
        ("client_status_at", TS), ("updated_at", TS),
    ),
    "settings": _schema(
        ("setting_id", L), ("candidate_id", L), ("company_id", L), ("candidate_agent_id", L),
        ("company_agent_id", L), ("ownership", S), ("response_marker", S), ("set_at", TS),
        ("interview_on", D), ("kind", I), ("channel", S), ("employment", S), ("valid", I),
        ("hands", I), ("negotiation_on", D), ("grade", S), ("loaded_at", TS),
    ),
    "distributions": _schema(
        ("distribution_id", L), ("sender_id", L), ("candidate_id", L), ("job_id", L),
        ("created_at", TS), ("medium", S), ("loaded_at", TS),
    ),
    "deals": _schema(
        ("deal_id", L), ("setting_id", L), ("candidate_id", L), ("company_id", L),
        ("closed_on", D), ("base_salary", MONEY), ("hands", I), ("channel", S), ("kind", I),
        ("employment", S), ("deal_type", S), ("points", MONEY), ("interviewer_id", L),
        ("matcher_id", L), ("candidate_lead_id", L), ("sourcer_id", L), ("loaded_at", TS),
    ),
    "plan_rows": _schema(
        ("plan_row_id", L), ("level", S), ("owner_name", S), ("owner_id", L),
        ("fiscal_year", I), ("period_label", S), ("kpi", S), ("planned", MONEY),
        ("loaded_at", TS),
    ),
    "role_plan_rows": _schema(
        ("role_plan_id", L), ("role", S), ("fiscal_year", I), ("period_label", S), ("kpi", S), ("planned", MONEY),
        ("loaded_at", TS),
    ),
    "sheet_cells": _schema(
        ("sheet", S), ("row_no", L), ("cells", T.ArrayType(S)), ("raw_cells", T.ArrayType(S)),
        ("formulas", T.ArrayType(S)),
    ),
    "partner_slots": _schema(
        ("slot_id", L), ("account_id", L), ("filled_by", S), ("filled_on", D),
    ),
    "rate_rules": _schema(
        ("rule_id", L), ("rule_set", S), ("code", S), ("role", S), ("period", S),
        ("value", T.DecimalType(18, 4)), ("valid_from", D),
    ),
    "holidays": _schema(("day", D), ("label", S)),
}

# Identity column of each fact table: rows sharing it are exact copies.
ID_COLUMNS = {
    "interviews": "interview_id",
    "matchings": "matching_id",
    "proposals": "proposal_id",
    "settings": "setting_id",
    "distributions": "distribution_id",
    "deals": "deal_id",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily loaded activity tables of one source folder.

    Plans take a ``Tables`` so that each report reads only the tables it
    needs; nothing is read until a DataFrame is first used.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def staff_master(self) -> DataFrame:
        return self.table("staff_master")

    @cached_property
    def interviews(self) -> DataFrame:
        return self.table("interviews")

    @cached_property
    def matchings(self) -> DataFrame:
        return self.table("matchings")

    @cached_property
    def proposals(self) -> DataFrame:
        return self.table("proposals")

    @cached_property
    def settings(self) -> DataFrame:
        return self.table("settings")

    @cached_property
    def distributions(self) -> DataFrame:
        return self.table("distributions")

    @cached_property
    def deals(self) -> DataFrame:
        return self.table("deals")

    @cached_property
    def plan_rows(self) -> DataFrame:
        return self.table("plan_rows")

    @cached_property
    def sheet_cells(self) -> DataFrame:
        return self.table("sheet_cells")

    @cached_property
    def partner_slots(self) -> DataFrame:
        return self.table("partner_slots")

    @cached_property
    def rate_rules(self) -> DataFrame:
        return self.table("rate_rules")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.table("holidays")


class TablesBefore(Tables):
    """The tables as they were at a time: only rows that had arrived before it.

    Tables without an arrival time (the staff master, rules and holidays) are whole.
    """

    def __init__(self, spark: SparkSession, base_dir: str, at: dt.datetime):
        super().__init__(spark, base_dir)
        self.at = at

    def table(self, name: str) -> DataFrame:
        arrival = "updated_at" if name == "proposals" else "loaded_at"
        rows = super().table(name)
        return rows.filter(F.col(arrival) < ntz(self.at)) if arrival in rows.columns else rows


QUARANTINE = "_quarantine"  # folder of a staged copy with the rows that its cleaned tables leave out


class StagedTables(Tables):
    """A staged copy as reports need it: its cleaned tables with the quarantined rows put back.

    Reports have their own rules for odd codes and count most of these rows.
    """

    def table(self, name: str) -> DataFrame:
        if name not in ID_COLUMNS:
            return super().table(name)
        paths = f"{self.base_dir}/{name}.parquet", f"{self.base_dir}/{QUARANTINE}/{name}"
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)


def open_tables(spark: SparkSession, base_dir: str) -> Tables:
    """The tables of a source folder or of a staged copy, for reports that give the same figures on both."""
    try:
        spark.read.schema(SCHEMAS["deals"]).parquet(f"{base_dir.rstrip('/')}/{QUARANTINE}/deals")
    except AnalysisException:
        return Tables(spark, base_dir)
    return StagedTables(spark, base_dir.rstrip("/"))


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def validate_schema(spark: SparkSession, base_dir: str, name: str) -> None:
    """Compare the stored table's schema (from file metadata only) with the declared one.

    Raises ``SchemaMismatch`` listing every declared column that is missing
    or stored with another type; extra stored columns are allowed.
    """
    stored = {f.name: f.dataType for f in
              spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name}: stored as {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
