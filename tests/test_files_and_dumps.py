"""Round-trip tests for CSV staging and SQL dumps."""

import pytest
from flightmart.plans.export import dump_export
from flightmart.plans.restore import (
    DUMP_QUARANTINE,
    dump_restore,
    refresh_from_dump,
    restore,
)
from flightmart.plans.star_views import read_stored_facts
from flightmart.schemas.operational import OPERATIONAL_TABLES
from flightmart.sources.lines import read_numbered_lines
from flightmart.sources.operational import Sources
from tests.awkward import generate_edge_case_tables
from tests.rows import customer, flight, lines
from tests.support import sort_rows, collect_sorted


def insert_statements(tables):
    def to_sql_literal(value):
        if value is None:
            return "NULL"
        return (
            str(value)
            if isinstance(value, int)
            else "'" + str(value).replace("'", "''") + "'"
        )

    for spec in OPERATIONAL_TABLES:
        for row in tables.get(spec.name, []):
            values = ", ".join(
                to_sql_literal(row.get(column)) for column in spec.columns
            )
            yield f"INSERT INTO {spec.name.capitalize()} VALUES ({values});"


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    texts = [f"line {number * 7919 % 400}" for number in range(400)]
    (tmp_path / "a.sql").write_text("\n".join(texts[:100]))
    (tmp_path / "b.sql").write_text("\r\n".join(texts[100:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    assert collect_sorted(read_numbered_lines(session, str(tmp_path))) == list(
        enumerate(texts, 1)
    )


def test_dump_restore_is_lossless_and_idempotent(spark, make_sources, warehouse):
    tables = generate_edge_case_tables(11)
    statements = list(insert_statements(tables))
    duplicate = statements[0]
    truncated = statements[1][:-5]
    dump = lines("-- made up", duplicate, *statements, truncated, "COMMIT;")

    for _ in range(2):
        dump_restore(spark, make_sources(volcado_sql=dump).location, warehouse.location)

    for spec in OPERATIONAL_TABLES:
        expected = sort_rows(map(row.get, spec.columns) for row in tables[spec.name])
        assert collect_sorted(Sources(spark, warehouse.location).read(spec)) == expected
    quarantined = [
        (3, duplicate, "repeated"),
        (len(statements) + 3, truncated, "malformed"),
    ]
    assert (
        collect_sorted(warehouse.read(DUMP_QUARANTINE), "posicion", "texto", "outcome")
        == quarantined
    )


def test_multiline_statement_in_dump_file_is_malformed(spark, tmp_path):
    tables = {"clientes": [customer("P1", "Two\nlines"), customer("P2", "O'Bel 名前")]}
    (tmp_path / "archive.sql").write_text(
        "\n".join(insert_statements(tables)), encoding="utf-8"
    )
    audit = collect_sorted(dump_restore(spark, str(tmp_path), dump_file="archive.sql"))
    assert audit == [
        (1, "clientes", None, "malformed"),
        (3, "clientes", "P2", "loaded"),
    ]


def test_warehouse_is_built_from_a_dump_alone(spark, tmp_path, warehouse):
    tables = {
        "vuelos": [flight("V1"), flight("V2", None)],
        "clientes": [customer("P1")],
    }
    (tmp_path / "archive.sql").write_text("\n".join(insert_statements(tables)))

    report = refresh_from_dump(spark, str(tmp_path), warehouse.location, "archive.sql")

    expected = {"vuelos": 2, "dim_vuelo": 2, "dim_clientes": 1, "resumen_clientes": 0}
    assert dict(collect_sorted(report)).items() >= expected.items()
    assert collect_sorted(read_stored_facts(warehouse), "id_vuelo", "origen") == [
        ("V1", "AAA")
    ]


def test_exported_dump_is_ordered_and_round_trips(
    scattered, make_sources, warehouse, tmp_path
):
    sources = make_sources(**generate_edge_case_tables(3))
    dump = dump_export(scattered, sources.location, str(tmp_path / "dump"))
    files = sorted(tmp_path.glob("dump/run-000000001/part-*"))
    statements = "".join(f"{text}\n" for _, text in collect_sorted(dump))
    assert b"".join(path.read_bytes() for path in files).decode() == statements
    restore(dump, warehouse)
    for table in OPERATIONAL_TABLES:
        assert collect_sorted(warehouse.read(table)) == collect_sorted(
            sources.read(table)
        )
