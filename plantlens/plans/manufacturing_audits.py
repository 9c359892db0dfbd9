"""Key audits of the manufacturing tables.

Parquet enforces no primary or foreign key; these reports list where the
intended keys are broken, so loads and reports can be judged against them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.operators.keys import key_violations, orphan_keys
from plantlens.sources.tables import read_table

# Intended primary key of each audited table.
PRIMARY_KEYS = [
    ("kunde", "kundeid"),
    ("zahnradtyp", "zahnradtypid"),
    ("maschine", "maschineid"),
    ("auftrag", "auftragid"),
    ("auftrag_position", "auftragpositionid"),
    ("produktion", "produktionid"),
]

# Intended references: (child table, child column, parent table, parent column).
REFERENCES = [
    ("auftrag", "kundeid", "kunde", "kundeid"),
    ("auftrag_position", "auftragid", "auftrag", "auftragid"),
    ("auftrag_position", "zahnradtypid", "zahnradtyp", "zahnradtypid"),
    ("produktion", "auftragpositionid", "auftrag_position", "auftragpositionid"),
    ("produktion", "maschineid", "maschine", "maschineid"),
    ("maschinenfaehigkeit", "maschineid", "maschine", "maschineid"),
    ("maschinenfaehigkeit", "zahnradtypid", "zahnradtyp", "zahnradtypid"),
]

MANUFACTURING_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS rows, count(DISTINCT x) AS distinct_rows
FROM {t} x GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"""
    for t, k in PRIMARY_KEYS
)

MANUFACTURING_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, x.{cc} AS key_value, count(*) AS rows
FROM {c} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})
GROUP BY x.{cc}"""
    for c, cc, p, pc in REFERENCES
)


def manufacturing_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows of a table, or null, with rows and distinct rows per value."""
    parts = [
        key_violations(tables[t], [k], with_distinct_rows=True).select(
            F.lit(t).alias("table_name"), F.col(k).cast("long").alias("key_value"), "rows", "distinct_rows"
        )
        for t, k in PRIMARY_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def manufacturing_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null reference values that name no parent row, with the number of child rows per value."""
    parts = [
        orphan_keys(tables[c], [cc], tables[p], [pc]).select(
            F.lit(c).alias("child_table"), F.lit(cc).alias("child_column"), F.col(cc).alias("key_value"), "rows"
        )
        for c, cc, p, pc in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = {t for t, _ in PRIMARY_KEYS} | {r[0] for r in REFERENCES} | {r[2] for r in REFERENCES}
    return {n: read_table(spark, root, n) for n in names}


def manufacturing_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return manufacturing_key_audit(_tables(spark, root))


def manufacturing_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return manufacturing_orphans(_tables(spark, root))
