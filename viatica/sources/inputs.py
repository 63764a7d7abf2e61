"""Input table definitions. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from viatica.model import ENTITIES, PAYMENTS, TRIPS
from viatica.sources.folders import escape_glob

# Process a backlog in micro-batches of this size, so that a restart reprocesses at most one of them.
BYTES_PER_BATCH = 64 << 30


@dataclass(frozen=True)
class Input:
    """An input table with its declared schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def verify_columns(self, spark: SparkSession, data_dir: str) -> None:
        """Raise if the files are missing a declared column, which ``read`` would silently fill with nulls."""
        actual_columns = spark.read.parquet(f"{data_dir}/{self.name}.parquet").columns
        if missing_columns := [
            name
            for name in self.read(spark, data_dir).columns
            if name not in actual_columns
        ]:
            raise ValueError(f"{self.name} lacks the columns {missing_columns}")

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a streaming file source."""
        # The file source treats a plain path as a directory; a glob also matches a single file.
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(f"{escape_glob(data_dir)}/{self.name}.{{parquet}}")


ARCHIVES = Input(
    "arquivos_zip",
    "id_arquivo bigint, nome_arquivo string, recebido_em timestamp_ntz, conteudo binary",
)
REVISIONS = Input(
    "revisoes_viagem",
    f"id_revisao bigint, publicado_em timestamp_ntz, operacao string, {TRIPS.raw_schema}",
)
POSTINGS = Input(
    "lancamentos_pagamento",
    f"id_lancamento bigint, lancado_em timestamp_ntz, {PAYMENTS.raw_schema}",
)
RAW_INPUTS = {entity: Input(entity.raw.name, entity.raw_schema) for entity in ENTITIES}
