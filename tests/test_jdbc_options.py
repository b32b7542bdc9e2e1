"""JDBC helpers that need no database: declared column types and replace options."""

from pesolens import schemas
from pesolens.sources import jdbc
from pesolens.sources.targets import JdbcTarget


def test_declared_schema_becomes_custom_schema_ddl():
    ddl = jdbc._type_ddl(schemas.CLIENTES)
    assert ddl == ("id_cliente bigint, nombre string, apellido_paterno string, apellido_materno string, "
                   "genero string, fecha_nacimiento date")


def test_replace_uses_overwrite_with_batched_inserts(spark, monkeypatch):
    seen = {}

    class FakeWriter:
        def mode(self, m):
            seen["mode"] = m
            return self

        def options(self, **o):
            seen["options"] = o
            return self

        def jdbc(self, url, table):
            seen["target"] = (url, table)

    df = spark.createDataFrame([(1,)], "x int")
    monkeypatch.setattr(type(df), "write", property(lambda self: FakeWriter()))
    # Made-up connection details for the test; nothing is contacted.
    JdbcTarget("jdbc:postgresql://db.invalid/bank", {"user": "u"}).replace(df, "etl_prueba")
    assert seen["mode"] == "overwrite" and seen["target"] == ("jdbc:postgresql://db.invalid/bank", "etl_prueba")
    assert seen["options"]["batchsize"] == "10000" and seen["options"]["truncate"] == "false"
