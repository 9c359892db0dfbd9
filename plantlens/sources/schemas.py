"""Explicit schemas of the plant tables.

Every reader in the library applies one of these instead of trusting the
file footer, so a file written with a narrower or drifting type fails loudly
at the scan (or is cast on read) rather than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENSOR_DEFINITIONS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("data_source", T.StringType()),
    ]
)

MEASUREMENTS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("value", T.IntegerType()),
    ]
)

KUNDE = T.StructType(
    [
        T.StructField("kundeid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("adresse", T.StringType()),
        T.StructField("kontaktdaten", T.StringType()),
    ]
)

ZAHNRADTYP = T.StructType(
    [
        T.StructField("zahnradtypid", T.LongType()),
        T.StructField("typbezeichnung", T.StringType()),
        T.StructField("durchmesser", T.IntegerType()),
        T.StructField("vorgabeproduktionszeit", T.IntegerType()),
    ]
)

MASCHINE = T.StructType(
    [
        T.StructField("maschineid", T.LongType()),
        T.StructField("hersteller", T.StringType()),
        T.StructField("baujahr", T.IntegerType()),
    ]
)

MASCHINENFAEHIGKEIT = T.StructType(
    [
        T.StructField("maschineid", T.LongType()),
        T.StructField("zahnradtypid", T.LongType()),
    ]
)

AUFTRAG = T.StructType(
    [
        T.StructField("auftragid", T.LongType()),
        T.StructField("kundeid", T.LongType()),
        T.StructField("bestelldatum", T.DateType()),
        T.StructField("geplantesfertigstellungsdatum", T.DateType()),
        T.StructField("tatsaechlichesfertigstellungsdatum", T.DateType()),
    ]
)

AUFTRAG_POSITION = T.StructType(
    [
        T.StructField("auftragpositionid", T.LongType()),
        T.StructField("auftragid", T.LongType()),
        T.StructField("zahnradtypid", T.LongType()),
        T.StructField("bestelltemenge", T.IntegerType()),
        T.StructField("geplanteproduktionsdauer", T.IntegerType()),
    ]
)

PRODUKTION = T.StructType(
    [
        T.StructField("produktionid", T.LongType()),
        T.StructField("auftragpositionid", T.LongType()),
        T.StructField("maschineid", T.LongType()),
        T.StructField("startzeit", T.TimestampNTZType()),
        T.StructField("endzeit", T.TimestampNTZType()),
        T.StructField("ausschuss", T.BooleanType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "sensor_definitions": SENSOR_DEFINITIONS,
    "measurements": MEASUREMENTS,
    "kunde": KUNDE,
    "zahnradtyp": ZAHNRADTYP,
    "maschine": MASCHINE,
    "maschinenfaehigkeit": MASCHINENFAEHIGKEIT,
    "auftrag": AUFTRAG,
    "auftrag_position": AUFTRAG_POSITION,
    "produktion": PRODUKTION,
}

# Primary keys each table is meant to have; the audits and loads check them.
KEYS: dict[str, tuple[str, ...]] = {
    "sensor_definitions": ("data_source", "address"),
    "measurements": ("data_source", "address", "timestamp"),
    "kunde": ("kundeid",),
    "zahnradtyp": ("zahnradtypid",),
    "maschine": ("maschineid",),
    "maschinenfaehigkeit": ("maschineid", "zahnradtypid"),
    "auftrag": ("auftragid",),
    "auftrag_position": ("auftragpositionid",),
    "produktion": ("produktionid",),
}
