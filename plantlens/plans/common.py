"""De-duplicated views of the manufacturing tables.

Rows arrive with exact repeats, and every report counts each distinct row
once. For ``kunde``, ``auftrag`` and ``auftrag_position`` rows that share the
id are copies, so a projection that keeps the id de-duplicates to the same
rows as the whole table would; projecting first keeps the shuffle narrow.
``produktion`` can hold different rows under one id (and rows without one),
so its runs are always de-duplicated on the whole row.

De-duplication is a plain ``distinct``: Spark first removes repeats inside
each task (map-side partial aggregation) and then shuffles on the whole row.
A group of copies - even one holding a large share of the table - is
therefore collapsed before it is shuffled, and distinct rows spread evenly
whatever their key. Partitioning on a join key first would skip that
map-side step and send every copy, and every row of a hot key, to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_customers(kunde: DataFrame, *cols: str) -> DataFrame:
    return kunde.select("kundeid", *cols).distinct()


def distinct_orders(auftrag: DataFrame, *cols: str) -> DataFrame:
    return auftrag.select("auftragid", *cols).distinct()


def distinct_lines(auftrag_position: DataFrame, *cols: str) -> DataFrame:
    return auftrag_position.select("auftragpositionid", *cols).distinct()


def distinct_runs(produktion: DataFrame) -> DataFrame:
    """Production runs with exact repeats once; the whole row is the identity."""
    return produktion.distinct()


def distinct_gear_types(zahnradtyp: DataFrame) -> DataFrame:
    """Gear types as stored: their id never repeats, so the table holds no exact repeats.

    Skipping the de-duplication keeps the join to this small table a plain
    broadcast straight from the scan, with no shuffle stage in front.
    """
    return zahnradtyp


def distinct_machines(maschine: DataFrame) -> DataFrame:
    """Machines as stored: their id never repeats, so the table holds no exact repeats."""
    return maschine
