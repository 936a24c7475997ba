"""Wide-column tables kept as Parquet folders under one root.

Layout::

    <root>/_manifest/seq=<n>/   one row per commit: the table definitions, the data
                                folders of each table, and change-log progress
    <root>/data/<uuid>/         cells written by one job, partitioned by family
                                (and by key-range bucket for pre-split tables)
    <root>/log/step=<b>/        changes of the delivery batches applied in one step
                                (b is its first batch), each with its reject reason
                                (NULL for a valid change)

Data folders never change once written. A job writes new folders, then commits a
new manifest that points at them, so readers see either the old or the new state.
A table may also point at an input dataset that holds several tables' cells; reads
always filter on ``table_name``. There is one writer per store at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions.wide import CELL_COLUMNS

CELL_SCHEMA = (
    "table_name string, row_key string, family string, qualifier string, version bigint, value string"
)
MUTATION_COLUMNS = [
    "mutation_id", "batch", "ts", "table_name", "op", "row_key", "family", "columns", "cell_values",
]
MUTATION_SCHEMA = (
    "mutation_id bigint, batch bigint, ts timestamp_ntz, table_name string, op string, "
    "row_key string, family string, columns array<string>, cell_values array<string>"
)
# A manifest is one row holding the commit as a JSON document.
MANIFEST_SCHEMA = "manifest string"


@dataclass(frozen=True)
class WideTable:
    table_name: str
    families: tuple[str, ...]
    max_versions: int = 1
    split_keys: tuple[str, ...] | None = None
    hex_start: str | None = None
    hex_end: str | None = None
    hex_regions: int | None = None
    data_paths: tuple[str, ...] = ()


@dataclass(frozen=True)
class Manifest:
    tables: dict[str, WideTable] = field(default_factory=dict)
    applied_batch: int | None = None
    open_steps: tuple[str, ...] = ()  # logged steps that are not yet part of the cells


class WideStore:
    """Create, list, read, write and drop wide-column tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # (seq, manifest) last read or committed by this handle; one writer per store.
        self._known: tuple[int, Manifest] | None = None

    # -- manifest ---------------------------------------------------------------------

    def _seq(self) -> int | None:
        if self._known is not None:
            return self._known[0]
        try:
            found = self.spark.read.parquet(f"{self.root}/_manifest").agg(F.max("seq")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return found[0]

    def manifest(self) -> Manifest:
        if self._known is not None:
            return self._known[1]
        seq = self._seq()
        if seq is None:
            return Manifest()
        row = (
            self.spark.read.parquet(f"{self.root}/_manifest")
            .where(F.col("seq") == seq)
            .first()
        )
        doc = json.loads(row["manifest"])
        tables = {}
        for t in doc["tables"]:
            tables[t["table_name"]] = WideTable(
                t["table_name"],
                tuple(t["families"]),
                t["max_versions"],
                tuple(t["split_keys"]) if t["split_keys"] is not None else None,
                t["hex_start"],
                t["hex_end"],
                t["hex_regions"],
                tuple(t["data_paths"]),
            )
        manifest = Manifest(tables, doc["applied_batch"], tuple(doc["open_steps"]))
        self._known = (seq, manifest)
        return manifest

    def refresh(self) -> None:
        """Forget the remembered manifest, so the next read sees other writers' commits."""
        self._known = None

    def commit(self, manifest: Manifest) -> None:
        seq = (self._seq() or 0) + 1
        doc = {
            "tables": [
                {
                    "table_name": t.table_name, "families": list(t.families),
                    "max_versions": t.max_versions,
                    "split_keys": list(t.split_keys) if t.split_keys is not None else None,
                    "hex_start": t.hex_start, "hex_end": t.hex_end, "hex_regions": t.hex_regions,
                    "data_paths": list(t.data_paths),
                }
                for t in sorted(manifest.tables.values(), key=lambda t: t.table_name)
            ],
            "applied_batch": manifest.applied_batch,
            "open_steps": list(manifest.open_steps),
        }
        df = self.spark.createDataFrame([(json.dumps(doc),)], MANIFEST_SCHEMA)
        # A commit interrupted before its job commit leaves a folder without data files,
        # which readers never see; the next commit of the same number replaces it.
        df.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_manifest/seq={seq}")
        self._known = (seq, manifest)

    # -- tables -----------------------------------------------------------------------

    def create_tables(self, tables: list[WideTable]) -> list[tuple[str | None, str]]:
        """Create tables that do not exist yet; existing ones are left alone.

        Returns refusals as ``(table_name, reason)``: a blank name or no families.
        """
        m = self.manifest()
        current = dict(m.tables)
        refused = []
        for t in tables:
            if t.table_name is None or t.table_name.strip() == "":
                refused.append((t.table_name, "blank_table_name"))
                continue
            families = tuple(dict.fromkeys(f for f in t.families if f is not None))
            if not families:
                refused.append((t.table_name, "no_families"))
                continue
            if t.table_name not in current:
                current[t.table_name] = replace(t, families=families)
        self.commit(replace(m, tables=current))
        return refused

    def table_names(self) -> list[str]:
        return sorted(self.manifest().tables)

    def list_tables(self) -> DataFrame:
        return self.spark.createDataFrame([(n,) for n in self.table_names()], "table_name string")

    def families(self) -> DataFrame:
        """``table_name, family, max_versions`` of every declared family."""
        rows = [
            (t.table_name, f, t.max_versions)
            for t in self.manifest().tables.values()
            for f in t.families
        ]
        return self.spark.createDataFrame(rows, "table_name string, family string, max_versions int")

    def catalog(self) -> DataFrame:
        """``table_name, families, max_versions, split_keys, hex_start, hex_end, hex_regions``."""
        rows = [
            (t.table_name, list(t.families), t.max_versions,
             list(t.split_keys) if t.split_keys is not None else None,
             t.hex_start, t.hex_end, t.hex_regions)
            for t in self.manifest().tables.values()
        ]
        return self.spark.createDataFrame(
            rows,
            "table_name string, families array<string>, max_versions int, split_keys array<string>, "
            "hex_start string, hex_end string, hex_regions int",
        )

    def drop_table(self, name: str) -> bool:
        """Forget a table and its cells; a missing table counts as success."""
        m = self.manifest()
        if name not in m.tables:
            return False
        tables = dict(m.tables)
        del tables[name]
        self.commit(replace(m, tables=tables))
        return True

    def drop_family(self, table: str, family: str) -> None:
        """Remove a family and its cells; refuses an unknown table or family, or the last one."""
        m = self.manifest()
        t = m.tables.get(table)
        if t is None:
            raise ValueError(f"unknown wide table: {table!r}")
        if family not in t.families:
            raise ValueError(f"table {table!r} has no family {family!r}")
        if len(t.families) == 1:
            raise ValueError(f"cannot drop {family!r}: it is the only family of {table!r}")
        kept = self.cells([table]).where(F.col("family") != family)
        path = self._write(kept)
        tables = dict(m.tables)
        tables[table] = replace(
            t, families=tuple(f for f in t.families if f != family), data_paths=(path,)
        )
        self.commit(replace(m, tables=tables))

    # -- cells ------------------------------------------------------------------------

    def cells(self, tables: list[str] | None = None, manifest: Manifest | None = None,
              with_bucket: bool = False) -> DataFrame:
        """Stored cell versions of the given tables (all by default), long form.

        ``with_bucket`` adds the key-range bucket of pre-split tables (NULL elsewhere).
        """
        m = manifest or self.manifest()
        names = sorted(m.tables) if tables is None else [t for t in tables if t in m.tables]
        by_path: dict[str, list[str]] = {}
        for name in names:
            for path in m.tables[name].data_paths:
                by_path.setdefault(path, []).append(name)
        columns = [*CELL_COLUMNS, "bucket"] if with_bucket else CELL_COLUMNS
        out = self.spark.createDataFrame([], f"{CELL_SCHEMA}, bucket int").select(*columns)
        for path, owners in sorted(by_path.items()):
            # An explicit schema keeps partition values such as family names as strings.
            bucketed = self.spark.read.schema(f"{CELL_SCHEMA}, bucket int").parquet(path) \
                if self._has_buckets(path) else \
                self.spark.read.schema(CELL_SCHEMA).parquet(path).withColumn("bucket", F.lit(None).cast("int"))
            part = bucketed.where(F.col("table_name").isin(owners))
            out = out.unionByName(part.select(*columns))
        return out

    def bounds(self, table: str) -> list[str] | None:
        """Key-range boundaries of a pre-split table in byte order (None if not pre-split).

        The hex range wins over split keys: boundary i = start + i * ((end - start) div n)
        as 16 lower-case hex digits. Computed from the table definition alone.
        """
        t = self.manifest().tables[table]
        if t.hex_start is not None and t.hex_end is not None and t.hex_regions is not None:
            start, end, n = int(t.hex_start, 16), int(t.hex_end, 16), t.hex_regions
            keys = [format(start + i * ((end - start) // n), "016x") for i in range(1, n)]
        elif t.split_keys:
            keys = [k for k in t.split_keys if k is not None]
        else:
            return None
        return sorted(set(keys), key=lambda k: k.encode("utf-8"))

    def key_range(self, table: str, start: str, stop: str) -> DataFrame:
        """Cell versions of ``table`` with ``start <= row_key < stop``.

        For a pre-split table the scan also gets the range of buckets those keys can
        fall in, so of the folders written by bucket only those buckets are read. Cells
        written without buckets are all read.
        """
        cells = self.cells([table], with_bucket=True).where(
            (F.col("row_key") >= start) & (F.col("row_key") < stop)
        )
        bounds = self.bounds(table)
        if bounds is None:
            return cells
        first = sum(1 for b in bounds if b.encode("utf-8") <= start.encode("utf-8"))
        last = sum(1 for b in bounds if b.encode("utf-8") <= stop.encode("utf-8"))
        return cells.where(F.col("bucket").isNull() | F.col("bucket").between(first, last))

    def lookup(self, table: str, keys: DataFrame) -> DataFrame:
        """Cell versions of the row keys in ``keys`` (a ``row_key`` column) in ``table``.

        For a pre-split table each key gets its bucket from the table's boundaries; the
        distinct buckets (at most the table's bucket count) become a partition filter, so
        of the folders written by bucket only those are read. Cells written without
        buckets are all read.
        """
        cells = self.cells([table], with_bucket=True)
        wanted = keys.select("row_key").distinct()
        bounds = self.bounds(table)
        if bounds is None:
            return cells.join(wanted, "row_key", "left_semi").select(*CELL_COLUMNS, "bucket")
        literal = F.array(*[F.lit(b) for b in bounds])
        keyed = wanted.withColumn("bucket", F.size(F.filter(literal, lambda b: b <= F.col("row_key"))))
        hit = [r[0] for r in keyed.select("bucket").distinct().collect()]
        pruned = cells.where(F.col("bucket").isNull() | F.col("bucket").isin(hit))
        return pruned.join(wanted, "row_key", "left_semi").select(*CELL_COLUMNS, "bucket")

    @staticmethod
    def _has_buckets(path: str) -> bool:
        return path.endswith("-bucketed")

    def _write(self, cells: DataFrame, buckets: bool = False) -> str:
        """Write cells to a new folder, by family (and bucket), sorted by row key.

        Bucketed tables are range-partitioned on (table, family, bucket, row key) first,
        so a hot bucket is spread over several tasks and files stay key-sorted.
        """
        path = f"{self.root}/data/{uuid.uuid4().hex}" + ("-bucketed" if buckets else "")
        parts = ["family", "bucket"] if buckets else ["family"]
        if buckets:
            cells = cells.repartitionByRange("table_name", "family", "bucket", "row_key")
        (
            cells.sortWithinPartitions(*parts, "table_name", "row_key")
            .write.partitionBy(*parts)
            .parquet(path)
        )
        return path

    def attach(self, tables: list[str], path: str) -> None:
        """Add an existing cell dataset (holding a ``table_name`` column) to tables."""
        m = self.manifest()
        updated = dict(m.tables)
        for name in tables:
            t = updated[name]
            updated[name] = replace(t, data_paths=(*t.data_paths, path))
        self.commit(replace(m, tables=updated))

    def append(self, cells: DataFrame, tables: list[str]) -> None:
        """Append cell versions of the named tables (which must exist)."""
        m = self.manifest()
        missing = [t for t in tables if t not in m.tables]
        if missing:
            raise ValueError(f"unknown wide tables: {missing}")
        path = self._write(cells.where(F.col("table_name").isin(tables)).select(*CELL_COLUMNS))
        self.attach(tables, path)

    def replace(self, cells: DataFrame, tables: list[str], buckets: bool = False,
                manifest: Manifest | None = None) -> None:
        """Make ``cells`` the whole content of the named tables, in one commit."""
        m = manifest or self.manifest()
        cols = [*CELL_COLUMNS, "bucket"] if buckets else CELL_COLUMNS
        path = self._write(cells.where(F.col("table_name").isin(tables)).select(*cols), buckets)
        updated = dict(m.tables)
        for name in tables:
            updated[name] = replace(updated[name], data_paths=(path,))
        self.commit(replace(m, tables=updated))
