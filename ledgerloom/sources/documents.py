"""Document collections: one JSON-lines folder per source table.

Staging copies every raw table into a collection of the same name, one
document per row.  Values are coerced by type in one schema-driven
``select`` (binary to text with invalid bytes dropped, decimals to doubles,
optionally dates to midnight timestamps); NULL fields are written as
``null`` rather than dropped, so a reader with a declared schema sees every
field.  Collections are read back with a declared schema: absent fields are
NULL, and type mismatches become NULL instead of failing the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DecimalType, StructType

from ledgerloom.parallel import run_concurrently
from ledgerloom.sources.tables import SOURCE_SCHEMAS, scan_table

# Timestamps keep full microsecond precision in documents.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def to_documents(df: DataFrame, midnight_dates: bool = False) -> DataFrame:
    """Coerce a table's columns to document-friendly types."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, BinaryType):
            # Invalid UTF-8 becomes U+FFFD, which is then dropped.
            c = F.regexp_replace(F.make_valid_utf8(c.cast("string")), "�", "")
        elif isinstance(f.dataType, DecimalType):
            c = c.cast("double")
        elif midnight_dates and isinstance(f.dataType, DateType):
            c = F.to_timestamp(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_documents(df: DataFrame, path: str) -> int:
    """Replace the collection at ``path`` with ``df``; returns rows written.

    The count is observed during the write itself (no second pass).  An
    empty input still replaces, leaving an empty collection.
    """
    obs = Observation("documents")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").options(**JSON_OPTIONS).option("ignoreNullFields", False).json(path)
    return int(obs.get["rows"])


def scan_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a collection with a declared schema; absent fields are NULL."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "PERMISSIVE").json(path)


@dataclass
class StageReport:
    collection: str
    rows_written: int | None
    status: str
    error: str | None = None


def replicate(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    tables: Iterable[str] | None = None,
    skip: Iterable[str] = ("sysdiagrams",),
    midnight_dates: Mapping[str, bool] | None = None,
) -> list[StageReport]:
    """Copy each source table into ``<target_dir>/<table>`` as a collection.

    A table that fails is reported as ``failed`` and does not stop the rest.
    """
    skipped = {s.lower() for s in skip}
    names = [n for n in (tables if tables is not None else SOURCE_SCHEMAS) if n.lower() not in skipped]

    def copy(name: str) -> StageReport:
        collection = name.lower()
        try:
            docs = to_documents(scan_table(spark, source_dir, name), (midnight_dates or {}).get(name, False))
            return StageReport(collection, write_documents(docs, f"{target_dir.rstrip('/')}/{collection}"), "ok")
        except Exception as exc:  # a failed table is reported, the others still run
            return StageReport(collection, None, "failed", str(exc))

    # The copies are independent jobs; they run concurrently.
    done = run_concurrently({n: (lambda n=n: copy(n)) for n in names})
    return [done[n] for n in names]
