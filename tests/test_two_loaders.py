"""Several loaders on one warehouse: at the same time, and after one of them stopped anywhere."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerline.jobs.warehouse_jobs import RELOAD_TABLES, parallel_batch_load
from ledgerline.plans import warehouse
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import read_text, subfolders, write_once

from landed import batches, rfm, tx, write_tables

KEYS = ("customer_sk", "product_id", "branch_id", "date_id")


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    write_tables(spark, folder,
                 [tx(1, 1, "T1", "2024-01-05", "C1", "Laptop", "1", "1000.00"), tx(1, 2, "T2", "2024-02-01", "C2", "Tablet", "2", ""),
                  tx(2, 1, "T1", "2024-01-05", "C1", "Laptop", "9", "1.00"), tx(2, 2, "T3", "2024-07-15", "C2", "Tablet", "1", "300", branch="Old Mill")],
                 [rfm(1, 1, "C1", "Low"), rfm(1, 2, "C2", "High"), rfm(2, 1, "C1", "High")], batches(2))
    return folder


@pytest.fixture(scope="module")
def alone(spark, landing, tmp_path_factory):
    """What a single loader gives."""
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("alone")))
    wh.load(landing)
    return contents(wh)


def contents(wh):
    wh = Warehouse(wh.spark, wh.root)
    tables = {t: sorted(map(str, wh.table(*t).drop(*KEYS).collect())) for t in RELOAD_TABLES}
    staged = {t: sorted(map(str, wh.staged(t, [1, 2]).collect())) for t in ("raw_transactions", "raw_rfm")}
    return tables, staged, sorted(map(str, wh.commits().drop("landed_until").collect()))


def test_two_loaders_at_once(spark, landing):
    assert {tuple(r) for r in parallel_batch_load(spark, landing).collect()} == {(1, 1, 1, 2, 2), (2, 2, 1, 1, 1)}


@pytest.mark.parametrize("step, after", [("write_once", 0), ("move_folder", 0), ("move_folder", 5), ("move_folder", 8)])
def test_another_loader_goes_on_where_one_stopped(spark, landing, alone, tmp_path, monkeypatch, step, after):
    real, calls = getattr(warehouse, step), []

    def stops(*args):
        calls.append(args)
        if len(calls) > after:
            raise KeyboardInterrupt
        return real(*args)
    wh = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, step, stops)
        wh.load(landing)
    assert Warehouse(spark, wh.root).committed_seq() == 0
    Warehouse(spark, wh.root).load(landing)
    assert contents(wh) == alone


def test_first_writer_wins(spark, tmp_path):
    path = f"{tmp_path}/decided/seq=1"
    with ThreadPoolExecutor(8) as writers:
        seen = list(writers.map(lambda n: write_once(spark, path, f"writer {n}") or read_text(spark, path), range(24)))
    assert len(set(seen)) == 1 and seen[0].startswith("writer ")
    assert read_text(spark, f"{path}0") is None and subfolders(spark, f"{tmp_path}/decided") == []


def test_all_batches_are_prepared_in_one_pass(spark, landing, alone, tmp_path, monkeypatch):
    real, calls = warehouse.finish, []
    monkeypatch.setattr(warehouse, "finish", lambda *args, **options: calls.append(args) or real(*args, **options))
    wh = Warehouse(spark, str(tmp_path))
    wh.load(landing)
    assert len(calls) == 1 and contents(wh) == alone


@pytest.mark.parametrize("step, after", [("write_once", 0), ("move_folder", 0), ("move_folder", 5), ("move_folder", 8)])
def test_another_loader_goes_on_where_a_set_based_load_stopped(spark, landing, alone, tmp_path, monkeypatch, step, after):
    real, calls = getattr(warehouse, step), []

    def stops(*args):
        calls.append(args)
        if len(calls) > after:
            raise KeyboardInterrupt
        return real(*args)
    wh = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, step, stops)
        wh.load(landing, backfill=True)
    assert Warehouse(spark, wh.root).committed_seq() == 0
    Warehouse(spark, wh.root).load(landing, backfill=True)
    assert contents(wh) == alone


def test_two_loaders_do_not_load_batch_by_batch(spark, landing, monkeypatch):
    calls = []
    monkeypatch.setattr(Warehouse, "load_batch", lambda *args: calls.append(args))
    assert parallel_batch_load(spark, landing).count() == 2 and not calls
