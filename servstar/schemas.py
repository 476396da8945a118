"""Declared schemas of the raw inputs and of the star tables.

Table and column names are the data contract of the source system and stay
in Italian; the Python API around them is English.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RICHIESTE = _schema(
    ("richiesta_id", StringType()), ("cliente_id", StringType()),
    ("fornitore_id", StringType()), ("operatore_id", StringType()),
    ("data_ora", StringType()), ("importo", DoubleType()),
    ("tempo_erogazione_minuti", DoubleType()), ("stato", StringType()),
    ("ricevuto_il", TimestampNTZType()))

CLIENTI = _schema(("cliente_id", StringType()), ("zona", StringType()),
                  ("data_iscrizione", DateType()))

FORNITORI = _schema(("fornitore_id", StringType()), ("nome", StringType()),
                    ("categoria_servizio", StringType()), ("zona_operativa", StringType()))

OPERATORI = _schema(("operatore_id", StringType()), ("zona_competenza", StringType()),
                    ("tipo_attivita", StringType()))

VARIAZIONI_OPERATORI = _schema(
    ("operatore_id", StringType()), ("zona_competenza", StringType()),
    ("tipo_attivita", StringType()), ("valido_dal", TimestampNTZType()),
    ("registrato_il", TimestampNTZType()))

RAW_SCHEMAS = {
    "richieste": RICHIESTE,
    "clienti": CLIENTI,
    "fornitori": FORNITORI,
    "operatori": OPERATORI,
    "variazioni_operatori": VARIAZIONI_OPERATORI,
}

FACT_RICHIESTE = _schema(
    ("richiesta_id", StringType()), ("cliente_id", StringType()),
    ("fornitore_id", StringType()), ("operatore_id", StringType()),
    ("tempo_id", StringType()), ("importo", DoubleType()),
    ("tempo_erogazione_minuti", DoubleType()), ("stato", StringType()))

DIM_TEMPO = _schema(
    ("tempo_id", StringType()), ("data_ora", TimestampNTZType()), ("anno", IntegerType()),
    ("mese", IntegerType()), ("giorno", IntegerType()), ("ora", IntegerType()),
    ("giorno_settimana", StringType()))

STAR_SCHEMAS = {
    "dim_clienti": CLIENTI,
    "dim_fornitori": FORNITORI,
    "dim_operatori": OPERATORI,
    "dim_tempo": DIM_TEMPO,
    "fact_richieste": FACT_RICHIESTE,
}

# Primary key of each raw and star table.
KEYS = {
    "richieste": "richiesta_id",
    "clienti": "cliente_id",
    "fornitori": "fornitore_id",
    "operatori": "operatore_id",
    "dim_clienti": "cliente_id",
    "dim_fornitori": "fornitore_id",
    "dim_operatori": "operatore_id",
    "dim_tempo": "tempo_id",
    "fact_richieste": "richiesta_id",
}
