from tesserae.plans.integrity import BankTables
from tesserae.sources import catalog


def test_setup_insert_and_rename(spark, sf_small, tmp_path):
    tables = BankTables.read(spark, sf_small)
    listing = {r.table_name: r.rows for r in
               catalog.bank_table_setup(spark, tables, "bank_test", str(tmp_path / "db")).collect()}
    assert len(listing) == 14 and listing["account_detail"] > 0 and listing["deposit"] == 0
    comment = [r for r in spark.sql("DESCRIBE TABLE EXTENDED bank_test.account_detail").collect()
               if r.col_name == "Comment"]
    assert comment and "status" in comment[0].data_type
    rows = spark.createDataFrame([(1, 10), (2, 11)], "contract_id long, employee_id long")
    catalog.insert_select(rows, "bank_test.contract_employee", ["contract_id", "employee_id"])
    got = sorted(tuple(r) for r in spark.table("bank_test.contract_employee").collect())
    assert got == [(1, None, None, 10), (2, None, None, 11)]
    from tesserae.sources.tables import read_named_table
    assert read_named_table(spark, "contract_employee", "bank_test").count() == 2
    catalog.rename_table(spark, "bank_test", "deposit", "deposit_old")
    assert "deposit_old" in [t.name for t in spark.catalog.listTables("bank_test")]


def test_setup_twice_keeps_counts_and_loses_no_row(spark, sf_medium, tmp_path):
    tables = BankTables.read(spark, sf_medium)
    runs = [sorted(map(tuple, catalog.bank_table_setup(spark, tables, "bank_twice", str(tmp_path / "db")).collect()))
            for _ in range(2)]
    assert runs[0] == runs[1]
    counts = {name: (rows, left_out) for name, rows, left_out in runs[1]}
    for name in catalog.LOADABLE:
        assert sum(counts[name]) == tables.table(name).count()
    assert counts["account_transaction"][1] > 0


def test_foreign_tables_are_kept(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS bank_foreign LOCATION '{tmp_path}/db'")
    spark.sql(f"CREATE TABLE bank_foreign.loan_info USING parquet LOCATION '{tmp_path}/own' AS SELECT 7 AS loan_id")
    for _ in range(2):
        catalog.create_bank_tables(spark, "bank_foreign", str(tmp_path / "model"))
    names = [table.name for table in spark.catalog.listTables("bank_foreign") if not table.isTemporary]
    (kept,) = [name for name in names if name.startswith("loan_info_before_")]
    assert len(names) == 15 and spark.table(f"bank_foreign.{kept}").collect() == [(7,)]
