"""Everything stored about a company, for tenants that leave or ask for their data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.numeric import finite

#: Columns that never leave the catalog.
SECRETS = ("password", "mfa_secret")
JSON_FORM = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}


def _record(table: DataFrame) -> Column:
    """A row as a JSON object: every column but secrets, nulls included, and null for NaN and infinities."""
    return F.to_json(F.struct(*[
        (F.when(finite(F.col(f.name)), F.col(f.name)) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).alias(f.name)
        for f in table.schema if f.name not in SECRETS]), JSON_FORM)


def company_records(tables: dict[str, DataFrame], entries: DataFrame) -> DataFrame:
    """(company_id, table_name, row_id, record) of all catalog rows and history entries that a company owns.

    Users and silos belong to their company; devices, alerts and summaries to that of their
    silo; history entries, under the table name 'history' and without a row id, to that of
    their device. Rows that lead to no existing company are left out.
    """
    companies = tables["companies"].select(F.col("id").alias("_company"))
    silos = tables["silos"].select(F.col("id").alias("_silo"), F.col("company_id").alias("_company")).join(companies, "_company", "left_semi")
    devices = tables["devices"].select(F.col("id").alias("_device"), F.col("silo_id").alias("_silo")).join(silos, "_silo").drop("_silo")

    def owned(name: str, rows: DataFrame, by: str, owners: DataFrame, key: str, row_id: Column) -> DataFrame:
        packed = rows.select(F.col(by).alias(key), row_id.cast("string").alias("row_id"), _record(rows).alias("record"))
        return packed.join(owners, key).select(F.col("_company").alias("company_id"), F.lit(name).alias("table_name"), "row_id", "record")

    parts = [owned("companies", tables["companies"], "id", companies, "_company", F.col("id"))]
    parts += [owned(name, tables[name], "company_id", companies, "_company", F.col("id")) for name in ("users", "silos")]
    parts += [owned(name, tables[name], "silo_id", silos, "_silo", F.col("id")) for name in ("devices", "alerts", "summaries")]
    parts.append(owned("history", entries, "device_id", devices, "_device", F.lit(None)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
