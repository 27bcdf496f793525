"""Two sample deal rules, plus helpers to inspect a persisted warehouse and inject failures."""

from dealvault.sources.tables import Load, Table
from tests.support.rows import rule

SOAP = rule("Soap", 1, "product_name", "CONTAINS", "soap")
CHEAP = rule("Cheap", 1, "price", "LESS_THAN", "11")


def sizes(warehouse):
    return {name: df.count() for name, df in warehouse.read_vault().items()}


def table_versions(warehouse):
    return {
        name: table.version
        for name, table in Table.all_in(warehouse.spark, warehouse.root).items()
    }


def inject_commit_failure(monkeypatch, table, version):
    """Patch ``Load.commit`` to raise ``InterruptedError`` for the given table and version."""
    original_commit = Load.commit

    def commit_or_fail(load, **progress):
        if load.table.path.endswith(f"/{table}") and load.table.version + 1 == version:
            raise InterruptedError
        return original_commit(load, **progress)

    monkeypatch.setattr(Load, "commit", commit_or_fail)
