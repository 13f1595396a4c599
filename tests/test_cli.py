"""End-to-end CLI tests, from a CSV log to store lookups."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from shopsignals.cli import main
from shopsignals.queries.catalog import all_queries
from shopsignals.sources.store import Store
from shopsignals.streaming.carts import ALERTS_TABLE
from tests.helpers import make_event, write_shop

LOG_CSV = """\
session_id,user_id,item_id,event_type,timestamp,category
s1,ann,kettle,purchase,2025-03-03,kitchen
s1,ann,mug,purchase,2025-03-03,kitchen
s2,bo,kettle,view,2025-03-03,kitchen
s2,bo,kettle,cart,2025-03-03,kitchen
"""


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments, exit_code: int = 0) -> str:
        assert main([str(argument) for argument in arguments]) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_command


@pytest.fixture
def log(tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(LOG_CSV)
    return path


def test_individual_phases_and_all_lookups(run, log, tmp_path):
    def locate_table(output: str, table: str) -> str:
        return json.loads(run("locate", "--output", tmp_path / output))[table][0]

    def run_lookup(lookup_type: str, *options) -> list[list]:
        lines = run("lookup", lookup_type, "--store", store, *options).splitlines()
        return sorted(list(json.loads(line).values()) for line in lines)

    store = tmp_path / "store"
    run("baskets", "--log", log, "--output", tmp_path / "baskets")
    run("affinity", "--log", log, "--output", tmp_path / "affinity")
    profiles_path = locate_table("affinity", "profiles_json")
    pairs_path = locate_table("baskets", "top_pairs_csv")
    run(
        "refresh-store",
        "--profiles",
        profiles_path,
        "--pairs",
        pairs_path,
        "--store",
        store,
    )
    run("campaign", "--log", log, "--store", store, "--output", tmp_path / "campaign")

    assert locate_table("campaign", "high_discount_csv")
    stderr = run(
        "refresh-store",
        "--profiles",
        log,
        "--pairs",
        pairs_path,
        "--store",
        store,
        exit_code=1,
    )
    assert "bad_json" in stderr
    assert run_lookup("recommend", "--user", "ann") == [
        ["ann", 1, "kettle", 5],
        ["ann", 2, "mug", 5],
    ]
    assert run_lookup("discount", "--user", "bo", "--item", "mug") == [
        ["bo", "mug", "STANDARD_REMINDER"]
    ]
    for lookup_type, option in [("recommend", "--user"), ("together", "--item")]:
        assert "not found" in run(
            "lookup", lookup_type, "--store", store, option, "eve", exit_code=1
        )
    assert run_lookup("together", "--item", "mug") == [["mug", 1, "kettle", 1]]
    assert run_lookup("interested", "--item", "kettle") == [
        ["kettle", 1, "ann", 5],
        ["kettle", 2, "bo", 4],
    ]


def test_all_phases_populates_store_for_downstream_commands(
    run, log, small_shop, tmp_path
):
    def read_published_text(output: str, table: str) -> str:
        (table_dir,) = json.loads(run("locate", "--output", tmp_path / output))[table]
        return "".join(file.read_text() for file in Path(table_dir).glob("part-*"))

    store = tmp_path / "store"
    sends_path = f"{small_shop}/campaign_sends.parquet"
    run(
        "all-phases",
        "--log",
        log,
        "--output",
        tmp_path,
        "--run-id",
        "first",
        "--parse-once",
    )
    run(
        "send-list",
        "--log",
        log,
        "--store",
        store,
        "--sends",
        sends_path,
        "--output",
        tmp_path / "out",
    )
    requests_path = f"{small_shop}/lookup_requests.parquet"
    run(
        "answer",
        "--requests",
        requests_path,
        "--store",
        store,
        "--output",
        tmp_path / "answers",
    )
    run(
        "stream",
        "discounts",
        "--data",
        small_shop,
        "--store",
        store,
        "--output",
        tmp_path / "now",
    )
    for _ in range(2):
        run("export-profiles", "--store", store, "--output", tmp_path / "export")

    assert "bo,kettle,High_Discount" in read_published_text(
        "campaign", "high_discount_csv"
    )
    assert "bo,kettle,High_Discount,2025-03-03" in read_published_text(
        "out", "messages_high_discount_csv"
    )
    assert '{"product_id":"kettle","score":4}' in read_published_text(
        "export", "profiles_json"
    )
    assert (
        len(json.loads(run("locate", "--output", tmp_path / "export", "--superseded")))
        == 3
    )

    run(
        "affinity",
        "--log",
        log,
        "--output",
        tmp_path / "other",
        "--length",
        1,
        "--cart",
        10,
    )
    assert sorted(
        read_published_text("other", "top_products_csv").splitlines()[1:]
    ) == [
        "ann,kettle,5,1",
        "bo,kettle,11,1",
    ]


def test_invalid_input_returns_exit_code_one(run, log, tmp_path):
    log.write_text(LOG_CSV.replace("mug", "kettle"))
    output = tmp_path / "output"
    missing_store = tmp_path / "nowhere"

    assert "no session" in run("baskets", "--log", log, "--output", output, exit_code=1)
    assert "no 'profiles' table" in run(
        "campaign",
        "--log",
        log,
        "--store",
        missing_store,
        "--output",
        output,
        exit_code=1,
    )
    assert "load_date" in run(
        "merge", "scores", "--log", log, "--store", output, exit_code=1
    )
    assert "--item" in run("lookup", "together", "--store", missing_store, exit_code=1)
    assert not output.exists()


@pytest.mark.parametrize(
    "arguments, table",
    [
        ("ingest --files {csv} --output {out}", "events"),
        ("load --deliveries {csv} --output {out}", "typed_log"),
        ("erase --data {shop} --output {out} --retention-days 14", "receipt"),
        ("upsert-profiles --log {csv} --store {out}", "profiles"),
        ("partners --log {csv} --store {out}", "partners"),
        ("merge scores --log {shop}/shop_log.parquet --store {out}", "scores"),
        ("history --log {shop}/shop_log.parquet --output {out}", "campaign_changes"),
        ("stream discounts --data {shop} --output {out}", "decisions"),
    ],
)
def test_command_publishes_expected_table(
    run, log, small_shop, tmp_path, arguments, table
):
    paths = {"csv": log, "shop": small_shop, "out": tmp_path / "output"}

    run(*(argument.format(**paths) for argument in arguments.split()))

    assert table in json.loads(run("locate", "--output", paths["out"]))


def test_handover_writes_campaign_to_fixed_path(spark, run, log, tmp_path):
    run(
        "handover",
        "--files",
        log,
        "--output",
        tmp_path / "out",
        "--load-date",
        "2025-03-04",
    )
    run("compact", "--output", tmp_path / "out" / "log")

    campaign_df = spark.read.csv(
        str(tmp_path / "out" / "campaign" / "campaign_csv"), header=True
    )
    assert campaign_df.collect() == [("bo", "kettle", "High_Discount")]


def test_settle_flag_flushes_last_pending_cart(spark, run, tmp_path):
    shop = write_shop(tmp_path, shop_log=[make_event("s", "ann", "A", "cart")])
    output = tmp_path / "out"

    alert_counts = []
    for options in ([], ["--settle"]):
        run("stream", "alerts", "--data", shop, "--output", output, *options)
        alert_counts.append(Store(spark, output).read(ALERTS_TABLE).count())

    assert alert_counts == [0, 1]


def test_query_runs_by_name_and_writes_full_result(spark, run, small_shop, tmp_path):
    run(
        "query",
        "campaign_summary",
        "--data",
        small_shop,
        "--output",
        tmp_path / "result",
    )

    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    assert all(query.__doc__ for query in all_queries().values())


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()

    assert set(re.findall(r"(?m)^\| `(\w+)` \|", text)) == all_queries().keys()
