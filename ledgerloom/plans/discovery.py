"""Finds out what nobody declared: the fields of document collections, the keys
of tables and the references between them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.parallel import run_concurrently
from ledgerloom.session import work_path

FIELD = ["collection", "field_path", "value_type"]


def read_undeclared(spark: SparkSession, path: str) -> DataFrame:
    """A collection's documents as one VARIANT column ``document``; every value
    keeps its own type, whatever others the field has elsewhere."""
    return spark.read.option("singleVariantColumn", "document").json(path)


def _value_type(value: str):
    """JSON type of a VARIANT value."""
    names = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}
    known = F.create_map(*[F.lit(word) for pair in names.items() for word in pair])
    return F.coalesce(F.try_element_at(known, F.substring_index(F.schema_of_variant(value), "<", 1)), F.lit("number"))


def field_types(collections: dict[str, DataFrame]) -> DataFrame:
    """In how many documents each field has values of each type.

    ``outer.inner`` is a field inside an object, and ``list[]`` stands for the
    elements of an array.  Objects and arrays are opened level by level, as
    deep as the deepest document; a field counts if only one document has it.
    Those inside documents are stored before they are opened, so that no level
    is read again for the ones below it.
    """
    level = None
    for name, documents in collections.items():
        rows = documents.select(F.lit(name).alias("collection"), F.monotonically_increasing_id().alias("id"),
                                F.lit(None).cast("string").alias("field_path"), F.lit("object").alias("value_type"), F.col("document").alias("value"))
        level = rows if level is None else level.union(rows)
    spark, found = level.sparkSession, None
    while True:
        inside = spark.sql("""
            SELECT collection, id, v.value,
                   CASE WHEN value_type = 'array' THEN concat(field_path, '[]') ELSE concat_ws('.', field_path, v.key) END AS field_path
            FROM {level} AS l, LATERAL variant_explode(l.value) AS v""", level=level)
        inside = inside.withColumn("value_type", _value_type("value"))
        once = inside.select("id", *FIELD)
        if found is not None:  # only elements of arrays can give a document several values at one path
            in_array = F.col("field_path").contains("[]")
            once = once.where(~in_array).union(once.where(in_array).distinct())
        path = work_path(spark, "fields")
        once.groupBy(*FIELD).agg(F.count("*").alias("documents")).write.parquet(f"{path}/counts")
        counts = spark.read.parquet(f"{path}/counts")
        found = counts if found is None else found.union(counts)
        is_open = F.col("value_type").isin("object", "array")
        deeper = [row[0] for row in counts.where(is_open).select("collection").distinct().collect()]
        if not deeper:
            return found
        inside.where(F.col("collection").isin(deeper) & is_open).select(*level.columns).write.parquet(f"{path}/values")
        level = spark.read.parquet(f"{path}/values")


def minimal_keys(rows: DataFrame) -> list[tuple[str, ...]]:
    """Every smallest set of columns without NULLs that tells all rows apart.

    Repeated rows count once.  Sets are tried by size, and none that holds a
    key.  Estimated numbers of distinct values rule most of them out; the rest
    are counted exactly, each over the whole table.  Only the columns of a set
    are shuffled for that, and whole rows once.
    """
    names = sorted(rows.columns)
    total, about, *held = rows.agg(F.count("*"), F.approx_count_distinct(F.struct(*names), 0.02), *[F.count(c) for c in names]).first()
    level, keys, different = [(c,) for c, n in zip(names, held) if n == total], [], None
    while level and total:
        estimates = rows.agg(*[F.approx_count_distinct(F.struct(*s), 0.02) for s in level]).first()
        likely = [s for s, n in zip(level, estimates) if n > 0.8 * about]  # seven times the usual error of both
        if likely and different is None:
            different = rows.distinct().count()
        keys += [s for s in likely if rows.select(*s).distinct().count() == different]
        repeating = set(level) - set(keys)
        columns = sorted({c for s in repeating for c in s})
        size = len(level[0])
        level = [s for s in combinations(columns, size + 1) if all(part in repeating for part in combinations(s, size))]
    return keys


def _references(tables: dict[str, DataFrame], keys: dict[str, list[tuple[str, ...]]]) -> list[tuple[str, str, str, str]]:
    """(table, column, other table, its key) wherever a whole-number column is
    named after the one-column key of another table."""
    numbers = {t: [c for c, kind in df.dtypes if kind == "bigint"] for t, df in tables.items()}
    single = [(t, key[0]) for t, found in keys.items() for key in found if len(key) == 1 and key[0] in numbers[t]]
    return [(t, c, other, key) for t, columns in numbers.items() for c in columns for other, key in single if other != t and c.endswith(key)]


def keys_and_references(tables: dict[str, DataFrame]) -> DataFrame:
    """The keys of each table and its references to the others, with the number
    of rows whose reference leads nowhere.

    Repeated rows count once.  Only names and counts reach the driver.
    """
    spark = next(iter(tables.values())).sparkSession
    keys = run_concurrently({name: (lambda df=df: minimal_keys(df)) for name, df in tables.items()})
    found = [(t, "key", ",".join(key), None, 0) for t, sets in keys.items() for key in sets]
    out = spark.createDataFrame(found, "table_name string, kind string, column_names string, refers_to string, unmatched_rows long")
    for table, column, other, key in _references(tables, keys):
        telling = min(keys[table], key=len, default=tables[table].columns)  # rows that agree in a key are repeats
        different = tables[table].where(F.col(column).isNotNull()).select(*{column: 0, **dict.fromkeys(telling)}).distinct()
        named = different.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        lost = named.join(tables[other].select(F.col(key).alias("value")), "value", "left_anti")
        out = out.union(lost.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(
            F.lit(table), F.lit("reference"), F.lit(column), F.lit(f"{other}.{key}"), "n"))
    return out
