"""Device changes as an upsert script, for stores with upserts but no ``MERGE``.

Each statement replaces one whole row, so the script can be run in any order, in
parts by many clients, and again after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopwatch.functions import float_text
from hopwatch.schemas import DEVICE_COLUMNS, DEVICE_SCHEMA
from hopwatch.sinks.jdbc import KEY_LENGTH


def _literal(name: str, kind: str) -> Column:
    """The column's value as the store reads it: quoted text, a plain number, or ``null``."""
    c = F.col(name)
    if kind == "string":
        escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
        value = F.concat(F.lit("'"), escaped, F.lit("'"))
    else:
        value = float_text(c) if kind == "float" else c.cast("string")
    return F.coalesce(value, F.lit("null"))


def upsert_statements(present: DataFrame, wanted: DataFrame, table: str = "DEVICE_INFO") -> tuple[DataFrame, DataFrame]:
    """What turns the ``present`` device table into the ``wanted`` one.

    Returns ``ip``, ``action`` (``insert`` or ``update``) and ``statement`` for each
    row of ``wanted`` that is new or differs in any column, and the rows with keys
    that are too long for the store.  Rows only in ``present`` stay as they are.
    """
    rest = [c for c in DEVICE_COLUMNS if c != "ip"]
    old = present.select("ip", F.struct(*rest).alias("_old"))
    joined = wanted.select(*DEVICE_COLUMNS).join(old, "ip", "left")
    changed = joined.filter(F.col("_old").isNull() | ~F.struct(*rest).eqNullSafe(F.col("_old")))
    fits = F.length("ip") <= KEY_LENGTH
    values = [_literal(f.name, f.dataType.simpleString()) for f in DEVICE_SCHEMA.fields]
    statement = F.concat(F.lit(f"upsert into {table} values ("), F.concat_ws(", ", *values), F.lit(")"))
    action = F.when(F.col("_old").isNull(), "insert").otherwise("update")
    return (changed.filter(fits).select("ip", action.alias("action"), statement.alias("statement")),
            changed.filter(~fits).select(*DEVICE_COLUMNS))


def write_script(statements: DataFrame, path: str) -> None:
    """Write the statements as text files, each ended by ``;`` and a line break."""
    statements.select(F.concat("statement", F.lit(";"))).write.mode("errorifexists").text(path)
