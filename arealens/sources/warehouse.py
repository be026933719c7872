"""The star schema as versioned tables: facts plus the area and year dimensions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from arealens.schema import AREA_DIM_SCHEMA, FACT_SCHEMA, YEAR_DIM_SCHEMA
from arealens.session import fresh_dir
from arealens.sources.store import TableStore
from arealens.sources.tables import table_path

STAR_TABLES = {
    "socio_facts": FACT_SCHEMA,
    "area_dim": AREA_DIM_SCHEMA,
    "year_dim": YEAR_DIM_SCHEMA,
}
# Facts are read by year far more than by anything else; files are sorted so.
FACT_CLUSTERING = {"cluster_by": ["year_id", "area_code"]}
CLUSTERING = {"socio_facts": FACT_CLUSTERING}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def open_warehouse(spark: SparkSession, root: str | None = None,
                   location: str | None = None) -> TableStore:
    """The star schema at ``location``, creating each table if absent.

    A table created here starts from the Parquet table of the same name in
    ``root`` when there is one (referenced, not copied), else empty. Without
    a location, a new warehouse folder is made under the shared folder.
    """
    store = TableStore(spark, location or fresh_dir(spark, "warehouse"))
    for name, schema in STAR_TABLES.items():
        seed = table_path(root, name) if root else None
        store.create(name, schema, [seed] if seed and _exists(spark, seed) else [],
                     meta=CLUSTERING.get(name))
    return store
