"""CSV input by header name, CSV output round trip, and missing inputs."""

from __future__ import annotations

import os

import pytest

from servstar import jobs
from servstar.schemas import CLIENTI, RICHIESTE
from servstar.sources.csv import read_csv, write_csv
from servstar.sources.tables import RawTables


def test_csv_binds_columns_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "clienti.csv")
    # two customers made up for the test, columns deliberately out of order
    with open(path, "w") as f:
        f.write("data_iscrizione,zona,cliente_id\r\n2025-01-05,Centro,CLI_0001\r\nNA,,CLI_0002\r\n")
    rows = read_csv(spark, path, CLIENTI).orderBy("cliente_id").collect()
    assert [tuple(r) for r in rows][0][0] == "CLI_0001"
    assert rows[0].zona == "Centro" and str(rows[0].data_iscrizione) == "2025-01-05"
    assert rows[1].zona is None and rows[1].data_iscrizione is None


def test_csv_round_trip_of_requests(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001",
                                             "richieste.parquet"))
    out = os.path.join(scratch_dir, "richieste")
    write_csv(source, out)
    back = read_csv(spark, out, RICHIESTE, missing_tokens=[],
                    timestamp_format="yyyy-MM-dd HH:mm:ss.SSSSSS")
    # NaN equals itself here
    assert back.exceptAll(source).isEmpty() and source.exceptAll(back).isEmpty()


def test_large_csv_files_are_split(spark, scratch_dir):
    out = os.path.join(scratch_dir, "clienti")
    write_csv(spark.range(50_000).selectExpr("concat('CLI_', id) AS cliente_id", "if(id % 2 = 0, '', NULL) AS zona",
                                             "DATE'2025-01-05' AS data_iscrizione").coalesce(1), out)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = read_csv(spark, out, CLIENTI, missing_tokens=[])
        assert back.rdd.getNumPartitions() > 1
        assert back.where("zona = ''").count() == back.where("zona IS NULL").count() == 25_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_missing_input_fails_before_work(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        RawTables(spark, scratch_dir).require("clienti", "richieste")
    with pytest.raises(FileNotFoundError):
        jobs.build_warehouse(spark, scratch_dir, os.path.join(scratch_dir, "wh"))


# The golden example as the source system exports it (made up for the test): headed
# CSV files with CRLF line ends, and a request file without an arrival time.
GOLDEN_CSV = {
    "clienti": "cliente_id,zona,data_iscrizione\r\nCLI_0001,Centro,2025-01-05\r\n"
               "CLI_0002,Sud,2025-02-01\r\nCLI_0003,Centro,2025-03-01\r\nCLI_0004,Isole,2025-04-01\r\n"
               "CLI_0005,Nord-Est,2025-05-01\r\n",
    "fornitori": "fornitore_id,nome,categoria_servizio,zona_operativa\r\n"
                 "FOR_001,Alpha Servizi #1,Consegne Rapide,Sud\r\nFOR_002,EasyHome #2,Manutenzione Casa,Centro\r\n",
    "operatori": "operatore_id,zona_competenza,tipo_attivita\r\nOPE_001,Centro,Standard\r\n"
                 "OPE_002,Isole,Premium\r\n",
    "richieste": "richiesta_id,cliente_id,fornitore_id,operatore_id,data_ora,importo,"
                 "tempo_erogazione_minuti,stato\r\n"
                 "REQ_00001,CLI_0001,FOR_001,OPE_001,2025-06-01 12:45:00,100.0,90.0,Completata\r\n"
                 "REQ_00002,CLI_0001,FOR_002,OPE_002,2025-06-01 12:05:00,50.25,60.0,Completata\r\n"
                 "REQ_00003,CLI_0002,FOR_001,OPE_001,2025-06-02 08:00:00,0.0,,Annullata\r\n"
                 "REQ_00004,CLI_0002,FOR_001,OPE_002,2025-06-02 09:30:00,40.0,,In Corso\r\n"
                 "REQ_00005,CLI_0003,FOR_002,OPE_001,2025-12-31 23:59:00,,0.0,Completata\r\n"
                 "REQ_00006,CLI_0004,FOR_002,OPE_001,2026-01-01 00:00:00,30.0,,Completata\r\n"
                 "REQ_00007,,FOR_001,OPE_002,2026-03-29 02:30:00,-10.0,-5.0,Completata\r\n"
                 "REQ_00008,,FOR_002,OPE_002,2026-03-29 02:50:00,20.0,45.0,completata\r\n",
}
