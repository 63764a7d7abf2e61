"""The data model: four entities with their columns, length limits and constraints.

CSV schemas, table definitions, cleaning rules and quality reports are all generated from
these declarations, so adding a column or changing a limit only requires an edit here.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto

TRIP_ID = "id_viagem"
ARCHIVE_ID = "id_arquivo"
DEFAULT_YEAR = 2025


class FieldKind(Enum):
    """How a raw string column is converted in the silver layer."""

    IDENTIFIER = auto()  # preserved verbatim
    TEXT = auto()  # trimmed, blank becomes null
    MONEY = auto()
    DATE = auto()
    SEQUENCE = auto()
    RAW_ONLY = auto()  # excluded from silver and never validated


SQL_TYPES = {
    FieldKind.IDENTIFIER: "string",
    FieldKind.TEXT: "string",
    FieldKind.MONEY: "decimal(10,2)",
    FieldKind.DATE: "date",
    FieldKind.SEQUENCE: "int",
}


@dataclass(frozen=True)
class Field:
    """A column of the source files. ``limit`` is its maximum length in code points."""

    name: str
    limit: int
    kind: FieldKind = FieldKind.TEXT
    required: bool = False
    non_negative: bool = False

    @property
    def stays_text(self) -> bool:
        return self.kind in (FieldKind.IDENTIFIER, FieldKind.TEXT)


@dataclass(frozen=True)
class DerivedColumn:
    """A silver column computed from the typed columns."""

    name: str
    sql_type: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A table definition: its name, the length limits and properties stored in the catalog, and its sort order."""

    name: str
    limits: Mapping[str, int] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class Entity:
    """A record type with its schemas and tables, from source CSV to silver."""

    name: str
    fields: tuple[Field, ...]
    generated_key: str | None = None
    unique_key: tuple[str, ...] = ()
    derived: tuple[DerivedColumn, ...] = ()

    @property
    def is_child(self) -> bool:
        """Whether this entity's rows reference a parent trip."""
        return self.generated_key is not None

    @property
    def primary_key(self) -> str:
        return self.generated_key or TRIP_ID

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def kept_fields(self) -> list[Field]:
        """The fields included in silver, in file order."""
        return [f for f in self.fields if f.kind is not FieldKind.RAW_ONLY]

    @property
    def value_columns(self) -> list[str]:
        """The silver columns, excluding the surrogate key."""
        return [f.name for f in self.kept_fields] + [d.name for d in self.derived]

    @property
    def required_columns(self) -> list[str]:
        """The non-nullable silver columns."""
        generated = [self.generated_key] if self.generated_key else []
        return generated + [f.name for f in self.fields if f.required]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.raw_columns)

    @property
    def silver_schema(self) -> str:
        key_ddl = [f"{self.generated_key} bigint"] if self.generated_key else []
        source_ddl = [f"{f.name} {SQL_TYPES[f.kind]}" for f in self.kept_fields]
        derived_ddl = [f"{d.name} {d.sql_type}" for d in self.derived]
        return ", ".join(key_ddl + source_ddl + derived_ddl)

    @property
    def raw(self) -> Table:
        """The table of unvalidated records, stored as strings."""
        return Table(f"raw_{self.name}", {f.name: f.limit for f in self.fields})

    @property
    def malformed(self) -> Table:
        """The quarantine table for CSV records that do not conform to the raw table."""
        return Table(f"malformed_{self.name}")

    @property
    def overlong(self) -> Table:
        """The quarantine table for records from standalone CSV files that exceed a length limit."""
        return Table(f"overlong_{self.name}")

    @property
    def silver(self) -> Table:
        """The table of cleaned and typed rows."""
        constraints = {
            "primary_key": self.primary_key,
            "not_null": ",".join(self.required_columns),
            "non_negative": ",".join(f.name for f in self.fields if f.non_negative),
            "unique": ",".join(self.unique_key),
            "foreign_key": f"{TRIP_ID} -> {TRIPS.silver.name}" if self.is_child else "",
        }
        return Table(
            f"silver_{self.name}",
            {f.name: f.limit for f in self.fields if f.stays_text},
            {
                f"constraint.{name}": value
                for name, value in constraints.items()
                if value
            },
        )

    @property
    def refused(self) -> Table:
        """The table of raw rows rejected from silver, with the rejection reason."""
        return Table(f"refused_{self.name}")

    def member_name(self, year: int) -> str:
        """Return this entity's CSV file name in the extract for ``year``."""
        return f"{year}_{self.name.capitalize()}.csv"

    def columns_of(self, kind: FieldKind) -> list[str]:
        return [f.name for f in self.fields if f.kind is kind]


# The columns of the four published files, in file order, with their declared lengths.

TRIPS = Entity(
    name="viagem",
    unique_key=(TRIP_ID,),
    fields=(
        Field(TRIP_ID, 20, FieldKind.IDENTIFIER, required=True),
        Field("num_proposta", 20),
        Field("situacao", 50),
        Field("viagem_urgente", 5),
        Field("justificativa", 4000, FieldKind.RAW_ONLY),
        Field("cod_orgao_superior", 20),
        Field("nome_orgao_superior", 255, required=True),
        Field("cod_orgao_sol", 20, FieldKind.RAW_ONLY),
        Field("nome_orgao_sol", 255, FieldKind.RAW_ONLY),
        Field("cpf_viajante", 30, FieldKind.RAW_ONLY),
        Field("nome_viajante", 255),
        Field("cargo", 255),
        Field("funcao", 255, FieldKind.RAW_ONLY),
        Field("descricao_funcao", 255, FieldKind.RAW_ONLY),
        Field("data_inicio", 10, FieldKind.DATE),
        Field("data_fim", 10, FieldKind.DATE),
        Field("destinos", 4000),
        Field("motivo", 4000),
        Field("valor_diarias", 30, FieldKind.MONEY, non_negative=True),
        Field("valor_passagens", 30, FieldKind.MONEY),
        Field("valor_devolucao", 30, FieldKind.MONEY),
        Field("valor_outros_gastos", 30, FieldKind.MONEY),
    ),
    derived=(
        DerivedColumn(
            "valor_total",
            "decimal(12,2)",
            "nvl(valor_diarias, 0) + nvl(valor_passagens, 0) + nvl(valor_outros_gastos, 0)"
            " - nvl(valor_devolucao, 0)",
        ),
        DerivedColumn("duracao_dias", "int", "datediff(data_fim, data_inicio)"),
    ),
)

PAYMENTS = Entity(
    name="pagamento",
    generated_key="id_pagamento",
    fields=(
        Field(TRIP_ID, 20, FieldKind.IDENTIFIER, required=True),
        Field("num_proposta", 20),
        Field("cod_orgao_superior", 20, FieldKind.RAW_ONLY),
        Field("nome_orgao_superior", 255, FieldKind.RAW_ONLY),
        Field("cod_orgao_pagador", 20, FieldKind.RAW_ONLY),
        Field("nome_orgao_pagador", 255),
        Field("cod_ug_pagadora", 20, FieldKind.RAW_ONLY),
        Field("nome_ug_pagadora", 255),
        Field("tipo_pagamento", 50, required=True),
        Field("valor", 30, FieldKind.MONEY, non_negative=True),
    ),
)

TICKETS = Entity(
    name="passagem",
    generated_key="id_passagem",
    fields=(
        Field(TRIP_ID, 20, FieldKind.IDENTIFIER, required=True),
        Field("num_proposta", 20, FieldKind.RAW_ONLY),
        Field("meio_transporte", 50),
        Field("pais_origem_ida", 60),
        Field("uf_origem_ida", 40),
        Field("cidade_origem_ida", 80),
        Field("pais_destino_ida", 60),
        Field("uf_destino_ida", 40),
        Field("cidade_destino_ida", 80),
        Field("pais_origem_volta", 60, FieldKind.RAW_ONLY),
        Field("uf_origem_volta", 40, FieldKind.RAW_ONLY),
        Field("cidade_origem_volta", 80, FieldKind.RAW_ONLY),
        Field("pais_destino_volta", 60, FieldKind.RAW_ONLY),
        Field("uf_destino_volta", 40, FieldKind.RAW_ONLY),
        Field("cidade_destino_volta", 80, FieldKind.RAW_ONLY),
        Field("valor_passagem", 30, FieldKind.MONEY, non_negative=True),
        Field("taxa_servico", 30, FieldKind.MONEY, non_negative=True),
        Field("data_emissao", 10, FieldKind.DATE),
        Field("hora_emissao", 10, FieldKind.RAW_ONLY),
    ),
)

LEGS = Entity(
    name="trecho",
    generated_key="id_trecho",
    unique_key=(TRIP_ID, "sequencia_trecho"),
    fields=(
        Field(TRIP_ID, 20, FieldKind.IDENTIFIER, required=True),
        Field("num_proposta", 20, FieldKind.RAW_ONLY),
        Field("sequencia_trecho", 10, FieldKind.SEQUENCE),
        Field("origem_data", 10, FieldKind.DATE),
        Field("pais_origem", 60, FieldKind.RAW_ONLY),
        Field("origem_uf", 40),
        Field("origem_cidade", 80),
        Field("destino_data", 10, FieldKind.DATE),
        Field("pais_destino", 60, FieldKind.RAW_ONLY),
        Field("destino_uf", 40),
        Field("destino_cidade", 80),
        Field("meio_transporte", 50),
        Field("numero_diarias", 30, FieldKind.MONEY, non_negative=True),
        Field("missao", 10, FieldKind.RAW_ONLY),
    ),
)

CHILD_ENTITIES = (PAYMENTS, TICKETS, LEGS)
ENTITIES = (TRIPS, *CHILD_ENTITIES)


def get_table_by_name(name: str) -> Table:
    """Look up a raw or silver table by name, falling back to a table with no length limits."""
    return next(
        (table for e in ENTITIES for table in (e.raw, e.silver) if table.name == name),
        Table(name),
    )
