"""Input table schemas and the column groups shared across jobs.

Provider files use Italian field names, which the outputs preserve:

==========================  =====================================================
targa, targa_hmac           plaintext number plate and its hash
categoria_veicolo           vehicle category
tipo_adesione               membership type
alimentazione_veicolo       fuel type
classe_ambientale           emission class
tsp                         telematics provider
data_adesione               date the owner joined
data_attivazione            box activation date, which starts the term
data_fine_adesione          term end date
data_revoca                 revocation date
data_riattivazione          reactivation date
data_raggiungimento_km_max  date the limit was reached, per the provider
km_max_percorribili         term limit in km, including any bonus
soglia                      base allowance in km
di_datafile, di_date        business date and load date of a file
data_oggi                   run date
==========================  =====================================================
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

VEHICLE_KEY = (
    "targa_hmac",
    "categoria_veicolo",
    "tipo_adesione",
    "alimentazione_veicolo",
    "classe_ambientale",
)
CONTRACT_KEY = (*VEHICLE_KEY, "tsp")
TERM_SPAN = ("data_attivazione", "data_fine_adesione")
TERM_KEY = (*CONTRACT_KEY, *TERM_SPAN)

# Delivered records that share this key are versions of the same snapshot.
SNAPSHOT_KEY = (*CONTRACT_KEY, "data_attivazione", "di_datafile")

# Vehicle attributes shared by allowance rules, emission factors and the vehicle registry.
VEHICLE_TYPE_COLUMNS = (
    "categoria_veicolo",
    "alimentazione_veicolo",
    "classe_ambientale",
)

REQUIRED_DATES = ("data_adesione", *TERM_SPAN)
REQUIRED_FIELDS = ("tipo_adesione", *REQUIRED_DATES)
LIFECYCLE_DATES = (*REQUIRED_DATES, "data_revoca")
OPTIONAL_DATES = ("data_revoca", "data_riattivazione")
PARSED_DATES = (*REQUIRED_DATES, *OPTIONAL_DATES)
LIMIT_COLUMNS = ("km_max_percorribili", "soglia")

# The ten counters in file order. Names encode area (a1, a2), road (u urban, a motorway, e rural)
# and driving band (eco, noeco); rural roads have no band.
COUNTERS = (
    "a1_u_eco",
    "a1_a_noeco",
    "a1_u_noeco",
    "a1_a_eco",
    "a1_e",
    "a2_e",
    "a2_u_eco",
    "a2_u_noeco",
    "a2_a_noeco",
    "a2_a_eco",
)
KM_COUNTERS = tuple(f"km_{counter}" for counter in COUNTERS)

# Each subtotal sums the counters whose names contain every token of its suffix.
KM_SUBTOTALS = {
    f"km_tot_{suffix}": tuple(
        counter
        for counter in KM_COUNTERS
        if set(suffix.split("_")) <= set(counter.split("_"))
    )
    for suffix in (
        "eco",
        "noeco",
        "a1",
        "a2",
        "u",
        "a",
        "e",
        "a1_u",
        "a1_a",
        "a2_u",
        "a2_a",
    )
}

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_TIME = TimestampNTZType()
_DOUBLE = DoubleType()


def _build_schema(*groups: tuple[Iterable[str], DataType]) -> StructType:
    return StructType(
        [StructField(name, dtype) for names, dtype in groups for name in names]
    )


# The 25 fields of a record in a provider file.
PROVIDER_SCHEMA = _build_schema(
    (
        [
            "targa_hmac",
            "targa",
            *CONTRACT_KEY[1:],
            *PARSED_DATES,
            "data_raggiungimento_km_max",
        ],
        _TEXT,
    ),
    (LIMIT_COLUMNS, _INT),
    (COUNTERS, _TEXT),
)

# Lineage columns added to each record during ingestion.
LINEAGE_SCHEMA = _build_schema(
    (["di_datafile"], _DATE),
    (["di_filename", "di_week"], _TEXT),
    (["di_date"], _DATE),
    (["di_run"], _LONG),
)

SNAPSHOT_SCHEMA = StructType(PROVIDER_SCHEMA.fields + LINEAGE_SCHEMA.fields)

TABLE_SCHEMAS = {
    "box_snapshots": SNAPSHOT_SCHEMA,
    "landing_lines": _build_schema(
        (["di_filename"], _TEXT),
        (["di_run", "line_no"], _LONG),
        (["received_at"], _TIME),
        (["line_text"], _TEXT),
    ),
    "box_events": _build_schema(
        (["event_id", "box_id"], _LONG),
        (["targa_hmac", "tsp"], _TEXT),
        (["event_ts"], _TIME),
        (["event_type", "detail"], _TEXT),
    ),
    "vehicle_registry": _build_schema(
        (["record_id"], _LONG),
        (["targa_hmac"], _TEXT),
        (["valid_from"], _DATE),
        (["owner_id"], _LONG),
        (["province", "town", *VEHICLE_TYPE_COLUMNS], _TEXT),
        (["built_year"], _INT),
        (["replaces_hmac"], _TEXT),
    ),
    "odometer_checks": _build_schema(
        (["check_id"], _LONG),
        (["targa_hmac"], _TEXT),
        (["checked_on"], _DATE),
        (["odometer_km"], _INT),
        (["station"], _TEXT),
    ),
    "revocation_reviews": _build_schema(
        (["review_id"], _LONG),
        (["targa_hmac"], _TEXT),
        (["data_revoca", "reviewed_on"], _DATE),
        (["genuine"], BooleanType()),
    ),
    "box_inspections": _build_schema(
        (["inspection_id"], _LONG),
        (["targa_hmac"], _TEXT),
        (["inspected_on"], _DATE),
        (["tampered"], BooleanType()),
    ),
    "providers": _build_schema(
        (["tsp", "provider_name"], _TEXT),
        (["accredited_from", "accredited_to"], _DATE),
        (["max_delay_days"], _INT),
    ),
    "allowance_rules": _build_schema(
        (["rule_id"], _LONG),
        (VEHICLE_TYPE_COLUMNS, _TEXT),
        (["valid_from", "valid_to"], _DATE),
        (["km_per_year"], _INT),
    ),
    "emission_factors": _build_schema(
        (["factor_id"], _LONG),
        ([*VEHICLE_TYPE_COLUMNS, "road"], _TEXT),
        (["nox_g_km", "pm_g_km"], _DOUBLE),
    ),
    "events": _build_schema(
        (["event_id", "user_id"], _LONG), (["ts"], _TIME), (["value"], _DOUBLE)
    ),
    "orders": _build_schema((["o_custkey"], _LONG), (["o_orderdate"], _TIME)),
    "customer": _build_schema((["c_custkey"], _LONG)),
}
