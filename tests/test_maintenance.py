"""Keeping the history: compaction, undoing a run, appending changes only; stops and concurrent appends."""

import pytest
from pyspark.sql import functions as F

from menuscope.operators import changes, versions
from menuscope.plans import maintenance, refresh
from menuscope.schemas import MENU_ITEM_KEY, STAGING_MENU
from menuscope.sources.lake import Lake, batch_id
from menuscope.sources.tables import read_table

from .compare import normalize_rows
from .conftest import data_dir

FOLDER = "sf0.001"
TR, TM = "2024-03-22 09:00:00.000000", "2024-03-22 09:05:00.000000"


def _rows(df):
    return normalize_rows(df.collect())


def _lake(spark, root, folder=FOLDER):
    lake = Lake(spark, root)
    for t in refresh.HISTORY_TABLES:
        lake.append_batch(read_table(spark, data_dir(folder), t), t, "base")
    return lake


def _menu(spark, *rows):
    return spark.createDataFrame(rows, STAGING_MENU)


@pytest.mark.parametrize("folder", [FOLDER, "odd"])
def test_compaction_keeps_each_row_once(spark, scratch, folder):
    lake = _lake(spark, scratch + "/lake", folder)
    before = {t: lake.read(t) for t in refresh.HISTORY_TABLES}
    want = {t: (df.distinct().count(), df.select("uploaded_at").distinct().count(), df.count() - df.distinct().count()) for t, df in before.items()}
    report = {r[0]: tuple(r)[1:] for r in maintenance.compact_history(spark, lake.root).collect()}
    assert report == want
    for t, df in before.items():
        assert _rows(lake.read(t)) == _rows(df.distinct()) and len(lake.batches(t)) == want[t][1]
        assert lake.version(t) == 1
    again = maintenance.compact_history(spark, lake.root).collect()
    assert all(r["copies_removed"] == 0 for r in again) and lake.version("staging_menu") == 1
    loaded_at = lake.read("staging_menu").where("uploaded_at is not null").first()["uploaded_at"]
    assert lake.has_batch("staging_menu", loaded_at)


def test_compaction_shuffles_the_history_once(spark):
    row, other = ("r", "Dish", None, "€1", "2024-01-01 08:00:00"), ("r", "Dish", "", "€1", None)
    counted = maintenance.counted_by_batch(_menu(spark, row, other, row), "staging_menu")
    assert {(tuple(r)[:5], r["copies"]) for r in counted.collect()} == {(row, 2), (other, 1)}
    assert counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1


def test_batches_appended_during_compaction_stay(spark, scratch, monkeypatch):
    lake = Lake(spark, scratch + "/lake")
    first, late, last = (("r", "Dish", None, f"€{p}", f"2024-01-0{p} 08:00:00") for p in (1, 2, 3))
    lake.append_batch(_menu(spark, first, first), "staging_menu", "base")
    publish = lake.move_late_batches

    def append_before_moving(table):
        monkeypatch.setattr(lake, "move_late_batches", publish)
        # Another job that found the old version moves its batch into it only now.
        _menu(spark, late).write.parquet(f"{lake.version_path(table, 0)}/batch_id={batch_id(table, late[-1])}")
        raise RuntimeError("stopped before late batches were moved")

    read = lake.batches("staging_menu")
    monkeypatch.setattr(lake, "move_late_batches", append_before_moving)
    with pytest.raises(RuntimeError, match="stopped"):
        lake.replace_history(lake.history_rows("staging_menu", read).distinct(), "staging_menu", read)
    assert _rows(lake.read("staging_menu")) == _rows(_menu(spark, first))
    lake.append_batch(_menu(spark, last), "staging_menu", last[-1])
    assert _rows(lake.read("staging_menu")) == _rows(_menu(spark, first, late, last))


@pytest.mark.parametrize("compacted", [False, True])
def test_undone_run_was_never_there(spark, scratch, compacted):
    lake = _lake(spark, scratch + "/lake")
    if compacted:  # every run then has a folder of its own, which is set aside whole
        maintenance.compact_history(spark, lake.root)
    version = lake.version("staging_menu")
    tables = {t: lake.read(t) for t in refresh.HISTORY_TABLES}
    times = {t: maintenance.latest_load_time(lake, t) for t in tables}
    left = {t: _rows(df.where(~F.col("uploaded_at").startswith(times[t]))) for t, df in tables.items()}
    counts = {t: df.count() for t, df in tables.items()}
    current = versions.menu_current(tables["staging_menu"].where(~F.col("uploaded_at").startswith(times["staging_menu"])))
    current = _rows(current)
    report = {r["table_name"]: r for r in maintenance.undo_run(spark, lake.root).collect()}
    assert len(report) == 9 and lake.version("staging_menu") == version + (not compacted)
    for t in tables:
        assert _rows(lake.read(t)) == left[t]
        assert report[t]["rows_removed"] == counts[t] - report[t]["row_count"] > 0
    assert _rows(refresh.read_mart(lake, "menu_current")) == current


def test_restarted_undo_takes_back_no_further_run(spark, scratch, monkeypatch):
    lake = _lake(spark, scratch + "/lake")
    monkeypatch.setattr(maintenance, "build_marts", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        maintenance.undo_run(spark, lake.root)
    left = lake.read("staging_menu").count()
    monkeypatch.undo()
    maintenance.undo_run(spark, lake.root)
    assert lake.read("staging_menu").count() == left


def test_states_of_a_batch(spark):
    old, new = "2024-01-01 08:00:00", "2024-02-01 08:00:00"
    history = _menu(spark, ("r", "A", None, "1", old), ("r", "A", None, "2", new), ("r", "A", None, "3", new), ("r", "B", "x", None, new),
                    ("r", "C", "", "1", new), ("r", "C", "", "9", "unknown"), ("r", "D", "x", "1", new))
    batch = _menu(spark, ("r", "A", None, "3", TM), ("r", "A", None, "2", TM), ("r", "B", "x", None, TM), ("r", "C", "", "1", TM), ("r", "C", None, "1", TM),
                  ("r", "D", "x", "1", TM), ("r", "D", "x", "2", TM))
    states = changes.compare_with_latest(batch, history, MENU_ITEM_KEY)
    assert {tuple(r)[1:] for r in states.collect()} == {("A", None, "unchanged"), ("B", "x", "unchanged"), ("C", "", "unchanged"), ("C", None, "new"),
                                                       ("D", "x", "changed")}
    assert _rows(changes.changed_rows(batch, states, MENU_ITEM_KEY)) == _rows(batch.where("menu_item_name = 'D' or menu_item_desc is null and menu_item_name = 'C'"))


def test_second_ingest_of_changes_appends_nothing(spark, scratch):
    lake = _lake(spark, scratch + "/lake")
    before = {t: lake.read(t).count() for t in refresh.HISTORY_TABLES}
    first = maintenance.ingest_changes_only(spark, lake.root, data_dir(FOLDER), TR, TM).collect()
    assert first == maintenance.ingest_changes_only(spark, lake.root, data_dir(FOLDER), TR, TM).collect()
    for r in first:
        assert lake.read(r["table_name"]).count() == before[r["table_name"]] + r["rows_appended"] and r["rows_appended"] > 0
    again = maintenance.ingest_changes_only(spark, lake.root, data_dir(FOLDER), TR.replace("22", "23"), TM.replace("22", "23")).collect()
    assert all(r["new_keys"] == r["changed_keys"] == r["rows_appended"] == 0 < r["unchanged_keys"] for r in again)


def test_reports_are_published_in_reading_order(spark, scratch):
    import glob
    lake = _lake(spark, scratch + "/lake", "sf0.01")
    refresh.build_marts(spark, lake.root).collect()
    rows = refresh.publish_reports(spark, lake.root).collect()
    stored = sorted((r["restaurant_id"], -r["number_of_menu_items"]) for r in refresh.read_mart(lake, "price_by_restaurant").collect())
    want = [entry for entry, _ in sorted(stored, key=lambda x: (x[1], x[0]))]
    assert [r["entry"] for r in sorted((r for r in rows if r["report_name"] == "price_by_restaurant"), key=lambda r: r["position"])] == want
    for name in {r["report_name"] for r in rows}:
        positions = []
        for path in sorted(glob.glob(f"{lake.root}/published/{name}/part-*.csv")):
            with open(path) as lines:
                positions += [int(line.split(",")[1]) for line in list(lines)[1:]]
        assert positions == list(range(1, sum(r["report_name"] == name for r in rows) + 1))


def test_pages_to_refetch(spark):
    from menuscope.operators import pages
    at = "2024-03-22 08:0{}:00"
    listing = [(1, "mitte", 1, "u1", "u1", 200, 1), (2, "mitte", 2, "u2", "u2", 503, 1), (3, "mitte", 2, "u2b", "u2b", 500, 2),
               (4, "mitte", 3, "u3", "u3", 503, 1), (5, "mitte", 3, "u3", "u3", 200, 2), (6, "mitte", 4, "u4", "u3", 200, 1), (7, "mitte", 5, "u5", "u5", 503, 1)]
    menus = [(11, "a", "m", 200, 1), (12, "b", "m", 503, 1), (13, "b", "m", 404, 2), (14, "x", "m", 503, 1)]
    lp = spark.createDataFrame([(*r[:-1], at.format(r[-1])) for r in listing],
                               "fetch_id long, location string, page int, url string, final_url string, status int, fetched_at string")
    mp = spark.createDataFrame([(*r[:-1], at.format(r[-1])) for r in menus], "fetch_id long, restaurant_id string, url string, status int, fetched_at string")
    wanted = spark.createDataFrame([(i, f"menu/{i}") for i in "abc"], "restaurant_id string, menu_url string")
    assert {tuple(r) for r in pages.pages_to_refetch(lp, mp, wanted).collect()} == {
        ("listing", "mitte", 2, "u2b", 2, 500), ("menu", "b", None, "menu/b", 2, 404), ("menu", "c", None, "menu/c", 0, None)}
