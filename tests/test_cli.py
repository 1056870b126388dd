from tesserae.__main__ import available_jobs, main


def test_list_and_run(spark, sf_small, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "workforce.department_report" in listed and len(listed) == len(available_jobs())
    out = str(tmp_path / "extremes")
    assert main(["run", "workforce.department_extremes", sf_small, out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf_small}/dept_emp.parquet").select(
        "emp_no").distinct().count()
