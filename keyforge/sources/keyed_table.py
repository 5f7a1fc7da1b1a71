"""Keyed tables on plain Parquet catalog tables.

A keyed table is a catalog table whose key columns are recorded in its table
properties.  Writes are upserts: an incoming row replaces the stored row with
the same key when its ordering value is at least as great (the incoming row
wins ties), which makes re-running a load a no-op.

An upsert never changes files in place.  It

1. reads only the stored rows that can clash -- for a partitioned table, the
   partitions the batch touches;
2. resolves the latest row per key over stored + incoming rows (an aggregate,
   combined map-side, so a hot key is not gathered into one task);
3. writes the result once, to a new folder; and
4. points the table, or each touched partition, at its new folder.

A failure before step 4 leaves the table as it was.  Step 4 only changes the
catalog, one partition at a time; repeating an interrupted upsert completes it.
Writers are expected to be single per table.  Folders of replaced versions are
deleted when the same run wrote them; those of earlier runs stay for the
storage's retention policy, as other readers may still be on them.

A table created with ``versions_by`` takes small batches without rewriting it:
a batch is added as files of its own, and the rows read are the latest of each
key by those columns.  Once the added files outweigh the merged ones, the next
upsert merges all of them, so loading many batches costs in proportion to their
rows.  Such a table is read with :func:`read_keyed` or :func:`lookup`.

Partitions are named by a derived column that is never empty, because an empty
partition value is stored as null; the key columns themselves are ordinary data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyforge.operators.dedup import latest_per_key, require_keys
from keyforge.session import child_folders, delete_path, folder_bytes, scratch_path

KEY_PROPERTY = "keyforge.key"
VERSIONS_PROPERTY = "keyforge.versions_by"
# Bytes of a table's files when all its rows were last merged.
MERGED_PROPERTY = "keyforge.merged_bytes"
# Prefix of the derived columns that partition a table.
PARTITION_PREFIX = "part_of_"
_EMPTY_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")
# Folders of table versions written by this run, by table and partition.
_written: dict[tuple[str, str], str] = {}


@dataclass(frozen=True)
class KeyedTable:
    """Handle of a keyed catalog table."""

    name: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    versions_by: tuple[str, ...] = ()


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _partition_value(column: str) -> Column:
    """The text that names the partition of a row, never empty."""
    text = F.col(column).cast("string")
    return F.when(text.isin(*_EMPTY_VALUES), F.lit("(empty)")).otherwise(text)


def _partition_columns(table: KeyedTable) -> dict[str, Column]:
    return {PARTITION_PREFIX + c: _partition_value(c) for c in table.partition_by}


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a catalog namespace (database) when absent."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop a namespace; it must be empty."""
    spark.sql(f"DROP NAMESPACE IF EXISTS {_quote(namespace)} RESTRICT")


def create_keyed_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    versions_by: Sequence[str] = (),
) -> KeyedTable:
    """Create a Parquet table keyed by ``key`` when absent, and return its handle.

    ``partition_by`` should be a coarse column (a day, never the key itself) so
    that an upsert rewrites only the partitions a batch touches.  Where the key
    has none, ``versions_by`` names the columns that order a key's versions, and
    small batches are added without rewriting the table.
    """
    if partition_by and versions_by:
        raise ValueError("a table is either partitioned or keeps versions")
    missing = [k for k in [*key, *partition_by, *versions_by] if k not in schema.fieldNames()]
    if missing:
        raise ValueError(f"key or partition columns not in schema: {missing}")
    if not set(partition_by) <= set(key):
        # An upsert reads only the partitions its batch touches, so a key must
        # never move between partitions: partition columns come from the key.
        raise ValueError(f"partition columns {list(partition_by)} must be part of the key {list(key)}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    cols += "".join(f", `{PARTITION_PREFIX}{p}` string" for p in partition_by)
    parts = f" PARTITIONED BY ({', '.join(f'`{PARTITION_PREFIX}{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet{parts} "
        f"TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(key)}', '{VERSIONS_PROPERTY}' = '{','.join(versions_by)}')"
    )
    return KeyedTable(name, tuple(key), tuple(partition_by), tuple(versions_by))


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()}


def open_keyed_table(spark: SparkSession, name: str) -> KeyedTable:
    """Handle of an existing keyed table, with key and partitioning read from the catalog."""
    props = _properties(spark, name)
    if KEY_PROPERTY not in props:
        raise ValueError(f"{name} is not a keyed table")
    parts = tuple(c.name.removeprefix(PARTITION_PREFIX) for c in spark.catalog.listColumns(name) if c.isPartition)
    versions_by = tuple(filter(None, props.get(VERSIONS_PROPERTY, "").split(",")))
    return KeyedTable(name, tuple(props[KEY_PROPERTY].split(",")), parts, versions_by)


def read_keyed(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The table's rows, in its declared column order."""
    return _latest(spark, table, spark.table(table.name)).drop(*_partition_columns(table))


# Of equal versions of a key, the one in the later file is the later one.
_FILE_TIME = "_metadata.file_modification_time"


def _latest(spark: SparkSession, table: KeyedTable, stored: DataFrame) -> DataFrame:
    """One row per key of the stored rows; a table without versions has no others."""
    if not table.versions_by:
        return stored
    columns = stored.columns
    timed = stored.select(*columns, F.col(_FILE_TIME).alias("_file_time"))
    return latest_per_key(timed, table.key, [*table.versions_by, "_file_time"], columns=columns).select(*columns)


def lookup(spark: SparkSession, table: KeyedTable, **key_values: object) -> DataFrame:
    """Rows whose key columns equal the given values (any subset of the key).

    Values on partition columns prune whole partitions; the others reach the
    Parquet reader as pushed filters, which skip row groups because files are
    written sorted by key.
    """
    unknown = [k for k in key_values if k not in table.key]
    if unknown:
        raise ValueError(f"not key columns of {table.name}: {unknown}")
    rows = spark.table(table.name)
    for column, value in key_values.items():
        rows = rows.where(F.col(column) == F.lit(value))
        if column in table.partition_by:
            rows = rows.where(F.col(PARTITION_PREFIX + column) == ("(empty)" if value in _EMPTY_VALUES else str(value)))
    return _latest(spark, table, rows).drop(*_partition_columns(table))


def drop_keyed_table(spark: SparkSession, table: KeyedTable) -> None:
    """Drop a keyed table (its files go with it)."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table.name)}")


def upsert_positional(
    spark: SparkSession,
    table: KeyedTable,
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    order: Sequence[Column | str] = (),
) -> None:
    """Upsert rows whose columns are bound by position.

    ``rows``' columns are renamed, in order, to ``columns`` (default: all the
    table's columns); a table column left out must be nullable and is written
    as null.
    """
    target = read_keyed(spark, table).schema
    names = list(columns) if columns is not None else target.fieldNames()
    if len(names) != len(rows.columns):
        raise ValueError(f"{len(rows.columns)} columns given for {len(names)} names")
    bound = rows.toDF(*names)
    missing = [f for f in target.fields if f.name not in names]
    bound = bound.select(*names, *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    upsert(spark, table, bound, order)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _switch(spark: SparkSession, table: KeyedTable, folder: str) -> None:
    """Point the table, or the partitions that ``folder`` holds, at the files in ``folder``."""
    name = _quote(table.name)
    if not table.partition_by:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_literal(folder)}")
        replaced = [_written.get((table.name, ""))]
        _written[table.name, ""] = folder
    else:
        found = {(): folder}
        for _ in table.partition_by:
            found = {(*at, child): path for at, parent in found.items() for child, path in child_folders(spark, parent).items()}
        present = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        added, replaced = [], []
        for parts, path in found.items():
            values = [part.split("=", 1) for part in parts]
            spec = f"PARTITION ({', '.join(f'`{c}` = {_literal(unquote(v))}' for c, v in values)})"
            if "/".join(parts) in present:
                spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {_literal(path)}")
                replaced.append(_written.get((table.name, "/".join(parts))))
            else:
                added.append(f"{spec} LOCATION {_literal(path)}")
            _written[table.name, "/".join(parts)] = path
        if added:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(added)}")
    spark.catalog.refreshTable(table.name)
    for path in filter(None, replaced):
        delete_path(spark, path)


def _add_version(spark: SparkSession, table: KeyedTable, incoming: DataFrame) -> bool:
    """Add ``incoming`` to the table's files, unless it is time to merge them; tell whether it was added."""
    merged = int(_properties(spark, table.name).get(MERGED_PROPERTY, 0))
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table.name)}").where("col_name = 'Location'")
    location = described.first()["data_type"]
    if not merged or folder_bytes(spark, location) > 2 * merged:
        return False
    # Written apart first: a row that fails the batch does so before the table changes.
    batch = scratch_path(spark, "batch")
    incoming.sortWithinPartitions(*table.key).write.parquet(batch)
    spark.read.schema(incoming.schema).parquet(batch).write.mode("append").parquet(location)
    delete_path(spark, batch)
    spark.catalog.refreshTable(table.name)
    return True


def upsert(
    spark: SparkSession,
    table: KeyedTable,
    updates: DataFrame,
    order: Sequence[Column | str] = (),
) -> None:
    """Merge ``updates`` into ``table``: per key, the row with the greatest ``order`` wins.

    Incoming rows win ties with stored rows, so with an empty ``order`` every
    incoming row replaces its stored version.  A null key column fails the job
    before the table changes.
    """
    stored = spark.table(table.name)
    parts = _partition_columns(table)
    columns = [c for c in stored.columns if c not in parts]
    incoming = require_keys(updates.select(*columns), table.key)
    if table.versions_by:
        if tuple(order) != table.versions_by:
            raise ValueError(f"{table.name} orders versions by {list(table.versions_by)}")
        if _add_version(spark, table, incoming):
            return
        stored = read_keyed(spark, table)
    if parts and spark.sql(f"SHOW PARTITIONS {_quote(table.name)}").limit(1).count():
        # One row per touched partition, so that the scan of the stored rows is pruned to them.
        touched = incoming.select(*[c.alias(n) for n, c in parts.items()]).distinct().collect()
        for name in parts:
            stored = stored.where(F.col(name).isin(sorted({r[name] for r in touched})))
    versions = stored.select(*columns).withColumn("_incoming", F.lit(0)).unionByName(incoming.withColumn("_incoming", F.lit(1)))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order] + [F.col("_incoming")]
    merged = latest_per_key(versions, table.key, order_cols, columns=columns).select(*columns)
    if parts:
        # Few files per partition value; adaptive execution still splits a
        # value that holds a large share of the rows over several tasks.
        merged = merged.withColumns(parts).hint("rebalance", *parts)
    # Sorted by key, each file's row groups cover narrow key ranges and lookups skip most of them.
    merged = merged.sortWithinPartitions(*parts, *table.key)
    folder = scratch_path(spark, "table")
    writer = merged.write.partitionBy(*parts) if parts else merged.write
    writer.parquet(folder)
    _switch(spark, table, folder)
    if table.versions_by:
        spark.sql(f"ALTER TABLE {_quote(table.name)} SET TBLPROPERTIES ('{MERGED_PROPERTY}' = '{folder_bytes(spark, folder)}')")
