"""Star versions that readers see only after they pass every constraint.

Each offered version is stored whole in folders of its own and audited there.
One row in the table of decisions then publishes or refuses it. SQL users read
views that look up the latest published version whenever they are queried, so
all tables change together and nobody registers anything again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.quality import constraint_audit
from vitrine.plans.warehouse import to_declared
from vitrine.schemas import WAREHOUSE_TABLES
from vitrine.sources.files import path_exists

TABLES = ["dim_category", "dim_time", "dim_business", "fact_sales"]
DECISIONS = ("versao int, entrega string, registros bigint, violacoes bigint, publicada boolean, "
             "restricoes array<struct<tabela: string, restricao: string, violacoes: bigint>>")


class AuditedStar:
    """The versions of a star below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str, delivery: str | None = None) -> str:
        return os.path.join(self.root, name, *[f"entrega={delivery}"] * (delivery is not None))

    def register(self, prefix: str = "publicada_") -> list[str]:
        """Create one view per table, ``prefix`` and its name; they are empty until a version is published."""
        if not path_exists(self.spark, os.path.join(self._path("decisoes"), "_SUCCESS")):
            for name in TABLES:
                empty = self.spark.createDataFrame([], WAREHOUSE_TABLES[name])
                empty.write.mode("append").parquet(self._path(name, "nenhuma"))
            self.spark.createDataFrame([], DECISIONS).write.mode("append").parquet(self._path("decisoes"))
        for name in TABLES:
            columns = ", ".join(f"`{f.name}`" for f in WAREHOUSE_TABLES[name].fields)
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{name} AS SELECT {columns} FROM parquet.`{self._path(name)}` "
                f"WHERE entrega = (SELECT max_by(entrega, versao) FROM parquet.`{self._path('decisoes')}` WHERE publicada)")
        return [prefix + name for name in TABLES]

    def decisions(self) -> DataFrame:
        """One row per decided version, with the violations of every constraint."""
        return self.spark.read.schema(DECISIONS).parquet(self._path("decisoes"))

    def offer(self, version: int, tables: dict) -> Row:
        """Store, audit and publish or refuse a version; returns its row of ``decisions``.

        A version is published if its fact has rows and no constraint is broken.
        One that has been decided stays as it is. After a stopped call nothing of
        the version is visible, and the call can be repeated. ``register`` must have run once.
        """
        decided = self.decisions().where(F.col("versao") == version).first()
        if decided:
            return decided
        # The letter keeps Spark from reading the folder's name as a number.
        delivery = f"e{uuid.uuid4().hex}"
        stored = {}
        for name in TABLES:
            to_declared(tables[name], WAREHOUSE_TABLES[name]).write.parquet(self._path(name, delivery))
            stored[name] = self.spark.read.schema(WAREHOUSE_TABLES[name]).parquet(self._path(name, delivery))
        audit = [tuple(r) for r in constraint_audit(stored).collect()]
        rows, broken = stored["fact_sales"].count(), sum(r[2] for r in audit)
        row = (version, delivery, rows, broken, rows > 0 and broken == 0, audit)
        # A single file, so the decision becomes visible in one step.
        self.spark.createDataFrame([row], DECISIONS).coalesce(1).write.mode("append").parquet(self._path("decisoes"))
        return self.decisions().where(F.col("versao") == version).first()
