import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tesserae.plans import prices as pr
from tesserae.sources.html_tables import html_table_header, html_table_rows, table_cells
from tesserae.streaming.price_stream import run_price_stream, start_price_stream

WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　"

# Pages made up for the test: a decoy table first, loose markup, entities, line breaks.
PAGE = """<html><body>
<table class="table-price2"><tr><td>Date</td><td>Silver</td></tr><tr><td>2024-01-01</td><td>1</td></tr></table>
<table class="wide table-price1 striped">
<tr><td>Date</td><td>Rate A</td><td>Rate B</td></tr>
<tr><td colspan=3>note &amp; more</td></tr>
<tr><td>&nbsp;2024-01-03 </td><td><span>5,1</span><b>00.00</b></td><td>4,0\r\n00.00</td>
<tr><td>2024-01-02<td>4,999.99
</table><p>after</p></body></html>"""


def test_parser_handles_loose_markup():
    rows = table_cells(PAGE)
    assert rows[0] == ["Date", "Rate A", "Rate B"]
    assert rows[1] == ["note & more"]
    assert rows[2] == ["\xa02024-01-03 ", "5,100.00", "4,0\r\n00.00"]
    assert rows[3] == ["2024-01-02", "4,999.99\n"]
    assert table_cells("<html><table class='other'><tr><td>x</td></tr></table></html>") is None
    assert table_cells("") is None


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, html string")


def test_page_level_outputs(spark):
    t = dt.datetime(2024, 1, 3, 17, 5)
    pages = _pages(spark, [(1, "u", t, PAGE), (2, "u", t, "<html>error</html>")])
    header = sorted(tuple(r) for r in html_table_header(pages).collect())
    assert header == [(1, 1, "Date"), (1, 2, "Rate A"), (1, 3, "Rate B")]
    rows = sorted((r.row_no, r.cells) for r in html_table_rows(pages).collect())
    assert rows == [(0, ["\xa02024-01-03 ", "5,100.00", "4,000.00"]), (1, ["2024-01-02", "4,999.99"])]
    quote = pr.latest_quote(pages).collect()
    assert [(q.page_id, q.date, q.rate_a, q.rate_b) for q in quote] == [(1, "2024-01-03", "5,100.00", "4,000.00")]
    back = sorted(tuple(r) for r in pr.price_backfill(pages).collect())
    assert back == [("u", "2024-01-02", "4,999.99", None), ("u", "2024-01-03", "5,100.00", "4,000.00")]


def _expected(pages_rows):
    """Brute force in plain Python over the parsed pages."""
    quotes = []
    for p in pages_rows:
        rows = table_cells(p.html) or []
        for i, cells in enumerate(rows[2:]):
            cells = [c.replace("\r", "").replace("\n", "") for c in cells]
            date = cells[0].strip(WS) if cells else None
            quotes.append((p.page_id, p.url, p.fetched_at, i, date,
                           cells[1] if len(cells) > 1 else None, cells[2] if len(cells) > 2 else None))
    latest = [q for q in quotes if q[3] == 0]
    first = {}
    for q in sorted(latest, key=lambda q: (q[2], q[0])):
        first.setdefault((q[1], q[4]), (q[1], q[4], q[5], q[6], q[0]))
    back = {}
    for q in sorted(quotes, key=lambda q: (q[2], q[0])):
        back[(q[1], q[4])] = (q[1], q[4], q[5], q[6])
    return latest, first, back


def test_history_jobs_match_brute_force(spark, sf_medium, tmp_path):
    pages = spark.read.parquet(f"{sf_medium}/price_pages.parquet")
    latest, first, back = _expected(pages.collect())
    got_latest = sorted((r.page_id, r.date, r.rate_a, r.rate_b) for r in pr.latest_quote(pages).collect())
    assert got_latest == sorted((q[0], q[4], q[5], q[6]) for q in latest)
    assert sorted(tuple(r) for r in pr.price_backfill(pages).collect()) == sorted(back.values())
    path = str(tmp_path / "history")
    hist = sorted(tuple(r) for r in pr.price_history_append(spark, pages, path).collect())
    assert hist == sorted(first.values())
    again = sorted(tuple(r) for r in pr.price_history_append(spark, pages, path).collect())
    assert again == hist  # a rerun adds nothing
    added = sorted(tuple(r) for r in pr.price_history_gap_fill(spark, pages, path).collect())
    assert added == sorted(v for k, v in back.items() if k not in first)
    assert pr.price_history_gap_fill(spark, pages, path).count() == 0


def test_stream_restart_replay_and_late_snapshot(spark, sf_medium, tmp_path):
    table = pq.read_table(f"{sf_medium}/price_pages.parquet").sort_by("fetched_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    history, checkpoint = str(tmp_path / "history"), str(tmp_path / "checkpoint")
    n = table.num_rows
    early, late = table.slice(0, n // 2), table.slice(n // 2)
    pq.write_table(early, landing / "a.parquet")
    first = run_price_stream(spark, str(landing), history, checkpoint).count()
    # Restart with nothing new: no change.
    assert run_price_stream(spark, str(landing), history, checkpoint).count() == first
    # A replayed file and the later snapshots arrive.
    pq.write_table(early, landing / "a_replay.parquet")
    pq.write_table(late, landing / "b.parquet")
    final = run_price_stream(spark, str(landing), history, checkpoint)
    _, expected, _ = _expected(spark.read.parquet(f"{sf_medium}/price_pages.parquet").collect())
    assert sorted((r.url, r.date) for r in final.collect()) == sorted(expected)
    assert len(os.listdir(checkpoint)) > 0


def test_daily_change_against_brute_force(spark, sf_medium):
    from decimal import Decimal, InvalidOperation

    pages = spark.read.parquet(f"{sf_medium}/price_pages.parquet")
    history = pr.price_backfill(pages)
    got = {(r.url, r.date): r for r in pr.price_daily_change(history).collect()}

    def value(t):
        try:
            return None if t is None else Decimal(t.strip(WS).replace(",", "")).quantize(Decimal("0.01"))
        except InvalidOperation:
            return None

    by_url = {}
    for r in history.collect():
        by_url.setdefault(r.url, []).append(r)
    for url, rows in by_url.items():
        rows.sort(key=lambda r: r.date)
        prev = None
        for r in rows:
            g = got[(url, r.date)]
            assert g.rate_a == value(r.rate_a) and g.previous_date == (prev.date if prev else None)
            if prev is not None and g.rate_a is not None and value(prev.rate_a) is not None:
                assert g.change_a == g.rate_a - value(prev.rate_a)
            prev = r


def test_parser_edge_cases():
    # Markup made up for the test.
    nested = ("<TABLE CLASS='table-price1'><TR><TH>skip</TH><TD>a<table><tr><td>in</td></tr></table>b</TD>"
              "<TD><!-- note -->c</TD></TR><tbody><tr><td>x</td></tr></tbody></TABLE>")
    assert table_cells(nested) == [["ainb", "c"], ["x"]]
    assert table_cells("<table class='table-price1'></table>") == []
    assert table_cells("<table class='table-price1'><tr></tr><tr><td></td></tr>") == [[], [""]]


def test_monthly_average_against_brute_force(spark, sf_medium):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    pages = spark.read.parquet(f"{sf_medium}/price_pages.parquet")
    history = pr.price_backfill(pages)
    got = {(r.url, r.month.isoformat()[:7]): r for r in pr.price_monthly_average(history).collect()}

    def value(t):
        try:
            return None if t is None else Decimal(t.strip(WS).replace(",", "")).quantize(Decimal("0.01"))
        except InvalidOperation:
            return None

    groups = {}
    for r in history.collect():
        if r.date and len(r.date) == 10 and r.date[4] == "-":
            groups.setdefault((r.url, r.date[:7]), []).append(value(r.rate_a))
    assert set(got) == set(groups)
    for k, vals in groups.items():
        present = [v for v in vals if v is not None]
        want = ((sum(present) / len(present)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
                if present else None)
        assert got[k].days == len(vals) and got[k].avg_rate_a == want


def test_missing_date_is_stored_once(spark, tmp_path):
    page = "<table class='table-price1'><tr><td>Date</td></tr><tr><td>note</td></tr><tr></tr><tr><td>2024-01-02</td></tr></table>"
    pages = _pages(spark, [(1, "u", dt.datetime(2024, 1, 3), page)])
    path = str(tmp_path / "history")
    assert [pr.price_history_append(spark, pages, path).count() for _ in range(3)] == [1, 1, 1]


def test_stream_reads_a_table_of_part_files(spark, sf_medium, tmp_path):
    from tesserae.streaming.price_stream import price_history_stream_job

    spark.read.parquet(f"{sf_medium}/price_pages.parquet").repartition(3).write.parquet(str(tmp_path / "price_pages.parquet"))
    keys = [sorted((r.url, r.date) for r in price_history_stream_job(spark, folder).collect())
            for folder in (sf_medium, str(tmp_path))]
    assert keys[0] == keys[1] and keys[0]


def test_appends_read_only_their_own_buckets(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = [(f"http://site{i}", f"2024-01-{d:02}", "1", "2", None) for i in range(300) for d in (1, 2)]
    full = spark.createDataFrame(rows, pr.HISTORY_SCHEMA)
    assert pr.append_if_new(spark, path, full).count() == 600
    one = full.where("url = 'http://site7'").withColumn("date", F.regexp_replace("date", "-01-0", "-02-0"))
    near = pr.read_history(spark, path, one)
    assert 2 <= near.count() < 100 and near.select(F.input_file_name()).distinct().count() == 1
    assert "PartitionFilters: [isnotnull(bucket" in near._jdf.queryExecution().executedPlan().toString()
    assert pr.append_if_new(spark, path, one.union(full)).count() == 2
    assert pr.append_if_new(spark, path, one).count() == 0
    copy = pr.merged_history(spark, path, str(tmp_path / "merged"))
    assert len(copy.inputFiles()) <= pr.HISTORY_BUCKETS and len(copy.inputFiles()) < len(pr.read_history(spark, path).inputFiles())
    assert sorted(map(tuple, copy.select("url", "date").collect())) == sorted(
        map(tuple, full.union(one).select("url", "date").collect()))


def test_stream_batches_do_not_read_the_history(spark, sf_small, tmp_path):
    source = tmp_path / "pages"
    source.mkdir()
    pq.write_table(pq.read_table(f"{sf_small}/price_pages.parquet"), source / "a.parquet")
    history = str(tmp_path / "history")
    query = start_price_stream(spark, str(source), history, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert query.exception() is None
    progress = [batch for batch in query.recentProgress if batch["numInputRows"]]
    assert [source["description"].count("history") for batch in progress for source in batch["sources"]] == [0]
    assert progress[0]["stateOperators"][0]["numRowsTotal"] == spark.read.parquet(history).count() > 0
