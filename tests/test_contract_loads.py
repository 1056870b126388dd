from pyspark.sql import functions as F

from tesserae.plans import contract_loads

LOADS = "load_id string, employee_id bigint, employment_type string"


def _table(spark, database):
    return sorted(map(tuple, spark.table(f"{database}.contract_employee").collect()))


def test_each_load_counts_once(spark, tmp_path, monkeypatch):
    contract_loads.create_contract_tables(spark, "contract_test", str(tmp_path / "db"))
    contract_loads.create_contract_tables(spark, "contract_test", str(tmp_path / "db"))
    first = spark.createDataFrame([("a", 5, "Contract"), ("a", 3, "contract"), ("a", 4, "permanent"), (None, 9, "contract")], LOADS)
    second = spark.createDataFrame([("b", 1, "contract"), ("b", 2, None), ("c", 7, "contract "), ("a", 8, "contract")], LOADS)
    for _ in range(2):
        contract_loads.load_contract_employees(spark, "contract_test", first)
    assert _table(spark, "contract_test") == [(1, 3, "a"), (2, 5, "a")]

    # A load that breaks off after its insert leaves nothing visible and may be repeated.
    insert, calls = contract_loads.insert_select, []

    def broken(df, table, columns):
        if calls:
            raise RuntimeError("lost")
        calls.append(table)
        insert(df, table, columns)

    monkeypatch.setattr(contract_loads, "insert_select", broken)
    try:
        contract_loads.load_contract_employees(spark, "contract_test", second)
    except RuntimeError:
        pass
    assert len(calls) == 1 and len(_table(spark, "contract_test")) == 2
    monkeypatch.setattr(contract_loads, "insert_select", insert)
    for _ in range(2):
        contract_loads.load_contract_employees(spark, "contract_test", second)
    assert _table(spark, "contract_test") == [(1, 3, "a"), (2, 5, "a"), (3, 1, "b")]
    assert spark.table("contract_test.finished_load").select(F.sort_array(F.collect_list("load_id"))).first()[0] == ["a", "b", "c"]
