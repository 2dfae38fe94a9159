"""Declared layout of the twelve raw programme tables.

Each table is described once: its raw Spark schema as stored, its primary
key, its references to parent tables and its row rules.  Sources, the
validators and the loader all read these specifications, so a change of
schema is made in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# Load order: parents before children.
TABLE_ORDER = [
    "vaccinetype",
    "manufacturer",
    "vaccinationstations",
    "staffmembers",
    "vaccinebatch",
    "transportationlog",
    "shifts",
    "vaccinations",
    "patients",
    "vaccinepatients",
    "symptoms",
    "diagnosis",
]


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: child column to parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str

    @property
    def child(self) -> str:
        return f"{self.child_table}.{self.child_column}"

    @property
    def parent(self) -> str:
        return f"{self.parent_table}.{self.parent_column}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    raw_ddl: str  # schema as stored in the raw tables
    key: tuple[str, ...]
    flag_columns: tuple[str, ...] = ()  # raw 1/0 flags that become booleans
    date_text_columns: tuple[str, ...] = ()  # raw text dates that need repair

    def column_names(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.raw_ddl.split(",")]


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "vaccinetype",
            "id string, name string, doses int, tempmin int, tempmax int",
            ("id",),
        ),
        TableSpec(
            "manufacturer",
            "id string, country string, phone string, vaccineid string",
            ("id",),
        ),
        TableSpec(
            "vaccinationstations",
            "name string, address string, phone string",
            ("name",),
        ),
        TableSpec(
            "staffmembers",
            "ssno string, name string, dateofbirth date, phone string, role string, "
            "vaccinationstatus int, hospital string",
            ("ssno",),
            flag_columns=("vaccinationstatus",),
        ),
        TableSpec(
            "vaccinebatch",
            "batchid string, numvaccines int, vaccineid string, manufacturer string, "
            "dateproduced date, expirationdate date, location string",
            ("batchid",),
        ),
        TableSpec(
            "transportationlog",
            "batchid string, arrivaldestination string, departuredestination string, "
            "arrivaldate date, departuredate date",
            ("batchid", "arrivaldestination", "departuredestination"),
        ),
        TableSpec(
            "shifts",
            "station string, weekday string, worker string",
            ("weekday", "worker"),
        ),
        TableSpec(
            "vaccinations",
            "vaccinationdate date, location string, batchid string",
            ("vaccinationdate", "location"),
        ),
        TableSpec(
            "patients",
            "ssno string, name string, dateofbirth date, gender string",
            ("ssno",),
        ),
        TableSpec(
            "vaccinepatients",
            "vaccinationdate date, location string, patientssno string",
            ("vaccinationdate", "location", "patientssno"),
        ),
        TableSpec(
            "symptoms",
            "name string, criticality int",
            ("name",),
            flag_columns=("criticality",),
        ),
        TableSpec(
            "diagnosis",
            "patient string, symptom string, reportdate string",
            ("patient", "symptom", "reportdate"),
            date_text_columns=("reportdate",),
        ),
    ]
}

# The sixteen declared references, child column to parent column.
REFERENCES: list[Reference] = [
    Reference("manufacturer", "vaccineid", "vaccinetype", "id"),
    Reference("staffmembers", "hospital", "vaccinationstations", "name"),
    Reference("vaccinebatch", "location", "vaccinationstations", "name"),
    Reference("transportationlog", "arrivaldestination", "vaccinationstations", "name"),
    Reference("transportationlog", "departuredestination", "vaccinationstations", "name"),
    Reference("shifts", "station", "vaccinationstations", "name"),
    Reference("vaccinations", "location", "vaccinationstations", "name"),
    Reference("vaccinepatients", "location", "vaccinationstations", "name"),
    Reference("vaccinebatch", "manufacturer", "manufacturer", "id"),
    Reference("vaccinebatch", "vaccineid", "vaccinetype", "id"),
    Reference("transportationlog", "batchid", "vaccinebatch", "batchid"),
    Reference("vaccinations", "batchid", "vaccinebatch", "batchid"),
    Reference("shifts", "worker", "staffmembers", "ssno"),
    Reference("vaccinepatients", "patientssno", "patients", "ssno"),
    Reference("diagnosis", "patient", "patients", "ssno"),
    Reference("diagnosis", "symptom", "symptoms", "name"),
]

# Clean (loaded) types of the columns whose raw type differs.
CLEAN_TYPES = {
    ("staffmembers", "vaccinationstatus"): "boolean",
    ("symptoms", "criticality"): "boolean",
    ("diagnosis", "reportdate"): "date",
}

# Accepted gender codes of the patients rule.
GENDER_CODES = ["F", "M"]

# Minimum shelf life of a batch, in calendar months.
SHELF_LIFE_MONTHS = 6
