"""The five landed tabs and the other input tables.

A landed tab holds one row per *version* of a sheet row: every daily
extract that found the row new or changed appends its text. Each tab starts
with ``workbook`` (spreadsheet ID), ``row_no`` (1-based sheet row) and
``extracted_at`` (capture time); the rest are the tab's text cells under
lower-case ASCII names, blank cells being ''.

:class:`TabSpec` says, for each tab, which cell is the row key, which cells
hold the date and the amount, and what the staged English names are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

VERSION_KEY = ("workbook", "row_no")
VERSION_ORDER = "extracted_at"
META_COLUMNS = ("workbook", "row_no", "extracted_at")


@dataclass(frozen=True)
class TabSpec:
    """How one landed tab is keyed, parsed and renamed by its staging model."""

    tab: str                      # landed table name, e.g. 'tattoo_tab'
    sheet: str                    # tab name in the workbook, e.g. 'Tatuajes'
    key: str                      # raw cell that must not be '' for a row to stage
    date: str                     # raw date cell
    amount: str                   # raw amount cell
    text: tuple[tuple[str, str], ...]  # (raw cell, staged name) copied verbatim
    date_name: str                # staged date column
    amount_name: str              # staged amount column
    cells: tuple[str, ...] = field(default=())  # every text cell of the tab, in order


TATTOOS = TabSpec(
    tab="tattoo_tab", sheet="Tatuajes", key="nombre", date="fecha_tattoo", amount="precio",
    text=(("nombre", "client_name"), ("rut", "client_rut"), ("comuna", "client_comuna"),
          ("telefono", "client_phone"), ("ig", "client_instagram"), ("mail", "client_email"),
          ("tatuaje", "tattoo_description"), ("zona", "body_zone"),
          ("metodo_de_pago", "payment_method"), ("lugar_modalidad", "location_type"),
          ("estilo", "style"), ("tipo_cliente", "client_type"),
          ("canal_adquisicion", "acquisition_channel"), ("notas", "notes")),
    date_name="tattoo_date", amount_name="price_clp",
    cells=("nombre", "rut", "comuna", "telefono", "ig", "mail", "tatuaje", "zona",
           "fecha_tattoo", "precio", "sena", "metodo_de_pago", "lugar_modalidad", "estilo",
           "tipo_cliente", "canal_adquisicion", "notas"),
)

ART = TabSpec(
    tab="art_tab", sheet="Arte", key="nombre", date="fecha", amount="precio",
    text=(("nombre", "client_name"), ("cuadro", "artwork_description"), ("estilo", "style"),
          ("notas", "notes")),
    date_name="sale_date", amount_name="price_clp",
    cells=("nombre", "fecha", "cuadro", "precio", "estilo", "notas"),
)

MAKEUP = TabSpec(
    tab="makeup_tab", sheet="Maquillaje", key="nombre", date="fecha", amount="precio",
    text=(("nombre", "client_name"), ("lugar", "location"), ("estilo", "style"),
          ("notas", "notes")),
    date_name="booking_date", amount_name="price_clp",
    cells=("nombre", "fecha", "precio", "lugar", "estilo", "notas"),
)

EXPENSES = TabSpec(
    tab="expense_tab", sheet="💸 Gastos", key="fecha", date="fecha", amount="monto",
    text=(("negocio", "business"), ("descripcion", "description"), ("categoria", "category"),
          ("metodo_de_pago", "payment_method"), ("notas", "notes")),
    date_name="expense_date", amount_name="amount_clp",
    cells=("fecha", "negocio", "descripcion", "categoria", "monto", "metodo_de_pago", "notas"),
)

WITHDRAWALS = TabSpec(
    tab="withdrawal_tab", sheet="💸 Retiros", key="fecha", date="fecha", amount="monto",
    text=(("negocio", "business"), ("concepto", "concept"), ("motivo", "reason"),
          ("metodo", "payment_method"), ("notas", "notes")),
    date_name="withdrawal_date", amount_name="amount_clp",
    cells=("fecha", "negocio", "concepto", "monto", "motivo", "metodo", "notas"),
)

#: The header that each text cell has in the exported sheets.
HEADERS = {
    "nombre": "Nombre", "rut": "RUT", "comuna": "Comuna", "telefono": "Teléfono", "ig": "IG",
    "mail": "Mail", "tatuaje": "Tatuaje", "zona": "Zona", "fecha_tattoo": "Fecha tattoo",
    "precio": "Precio ($)", "sena": "Seña ($)", "metodo_de_pago": "Método de Pago",
    "lugar_modalidad": "Lugar / Modalidad", "estilo": "Estilo", "tipo_cliente": "Tipo Cliente",
    "canal_adquisicion": "Canal Adquisición", "notas": "Notas", "fecha": "Fecha",
    "cuadro": "Cuadro", "lugar": "Lugar", "negocio": "Negocio", "descripcion": "Descripción",
    "categoria": "Categoría", "monto": "Monto ($)", "concepto": "Concepto", "motivo": "Motivo",
    "metodo": "Método",
}

SALES_TABS = (TATTOOS, ART, MAKEUP)
OUTFLOW_TABS = (EXPENSES, WITHDRAWALS)
ALL_TABS = SALES_TABS + OUTFLOW_TABS
TAB_BY_NAME = {spec.tab: spec for spec in ALL_TABS}


def tab_schema(spec: TabSpec) -> StructType:
    """The declared schema of a landed tab: meta columns, then every text cell."""
    return StructType([StructField("workbook", StringType()),
                       StructField("row_no", IntegerType()),
                       StructField("extracted_at", TimestampType()),
                       *[StructField(c, StringType()) for c in spec.cells]])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_tab(spark: SparkSession, tables_dir: str, spec: TabSpec) -> DataFrame:
    """Scan a landed tab, keeping only its own columns in their declared order."""
    return read_table(spark, tables_dir, spec.tab).select(*META_COLUMNS, *spec.cells)
