"""Bucketed tables, which need no shuffle when joined on their bucket keys."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from pricedesk.sources.store import VersionedStore


class BucketedTable:
    """A Spark bucketed table backed by a ``VersionedStore``.

    Spark reads bucketing metadata only from its catalog, so each version is registered under a
    unique name. The store manifest holds the metadata needed to register it in another catalog.
    """

    def __init__(self, store: VersionedStore, name: str):
        self.store = store
        self.name = name

    def replace(self, rows: DataFrame, keys: Sequence[str], buckets: int) -> None:
        """Overwrite the table with ``rows``.

        Writes one sorted file per bucket so that sort-merge joins can skip the shuffle.
        """
        table_name = f"{self.name}_{uuid4().hex}"
        with self.store.transaction() as manifest:
            writer = (
                rows.repartition(buckets, *keys)
                .write.bucketBy(buckets, *keys)
                .sortBy(*keys)
            )
            writer.saveAsTable(
                table_name, "parquet", path=f"{self.store.path}/{table_name}"
            )
            manifest.notes[self.name] = {
                "entry": table_name,
                "columns": rows.schema.toNullable().toDDL(),
                "keys": ", ".join(keys),
                "buckets": buckets,
            }

    def read(self) -> DataFrame:
        """Read the current table version, registering it in the catalog if needed."""
        spark = self.store.spark
        metadata = self.store.manifest().notes[self.name]
        create_table_sql = (
            "CREATE TABLE IF NOT EXISTS {entry} ({columns}) USING parquet "
            "CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION :folder"
        )
        spark.sql(
            create_table_sql.format(**metadata),
            {"folder": f"{self.store.path}/{metadata['entry']}"},
        )
        return spark.table(metadata["entry"])
