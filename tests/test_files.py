"""Tests for reading raw input files and round-tripping exports without data loss."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopsignals.jobs import affinity_profiles, ingest, serving
from shopsignals.operators import deliveries, exports
from shopsignals.reporting import JobError
from shopsignals.sources.files import read_lines
from shopsignals.sources.logs import read_log
from tests.helpers import MONDAY, NOON, assert_rows, day, create_df, settings

HEADER = "session_id,user_id,product_id,event_type,timestamp,category"

# Synthetic test data, intentionally malformed.
MALFORMED_JSON = [
    '{"user_id": "a"',
    '{"user_id": "a"} and more',
    '{"user_id": "a"}{"user_id": "b"}',
    '{"user_id": "a"}, {"user_id": "b"}',
    '{"user_id": "a"}], [{"user_id": "b"}',
    '{"user_id": "a",}',
    '{"user_id": "a"}\n{"user_id":\n"b"}',
    '[{"user_id": "a"}',
    '[{"user_id": "a"}]]',
    '[{"user_id": "a"}], []',
    '[{"user_id": "a"}]\n[{"user_id": "b"}]',
    ' [{"user_id": "a"}]',
    '[[{"user_id": "a"}]]',
    "{'user_id': 'a'}",
    '{"extra": NaN}',
    "null",
    "[null]",
    '""',
    "[7]",
    '{"user_id": 7}',
    '{"user_id": true}',
    '{"user_id": {"name": "a"}}',
    '{"top_products": ""}',
    '{"top_products": {"score": 1}}',
    '{"top_products": ["A"]}',
    '{"top_products": [{"product_id": 7}]}',
    '{"top_products": [{"score": "1"}]}',
    '{"top_products": [{"score": ""}]}',
    '{"top_products": [{"score": 1.5}]}',
    '{"top_products": [{"score": true}]}',
    '{"top_products": [{"score": 9223372036854775808}]}',
]


def test_csv_log_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(
        "timestamp,event_type,item_id,price,user_id,session_id\n"
        '2025-03-03 12:00:00,view,"a,""b""\\",9, ann ,s\n'
        "2025-03-03,cart,,9,ann,s\n"
        "yesterday,cart,B,9,ann,s\n"
    )

    assert_rows(
        read_log(spark, str(path)).drop("load_date"),
        [
            ("s", " ann ", 'a,"b"\\', "view", NOON, None),
            ("s", "ann", None, "cart", dt.datetime(2025, 3, 3), None),
            ("s", "ann", "B", "cart", None, None),
        ],
    )


def test_rejects_csv_log_missing_required_column(spark, tmp_path):
    (tmp_path / "log").write_text("session_id,user_id,event_type\ns,ann,view\n")

    with pytest.raises(JobError, match="product_id"):
        read_log(spark, str(tmp_path), "csv")


def test_rejects_parquet_log_missing_required_column(spark, small_shop):
    with pytest.raises(JobError, match="session_id, event_type"):
        read_log(spark, f"{small_shop}/campaign_sends.parquet")


def test_column_names_are_resolved_per_file(spark, store, tmp_path):
    def make_delivery_path(day_offset: int, file_name: str):
        partition_dir = tmp_path / "deliveries" / f"load_date={day(day_offset)}"
        partition_dir.mkdir(parents=True)
        return partition_dir / file_name

    common_columns = {
        "session_id": ["s"],
        "user_id": ["u"],
        "event_type": ["view"],
        "category": ["toys"],
    }
    canonical_columns = {**common_columns, "product_id": ["A"], "event_time": [NOON]}
    aliased_columns = {"timestamp": [NOON], "item_id": ["A"], **common_columns}
    pq.write_table(pa.table(canonical_columns), make_delivery_path(0, "a.parquet"))
    pq.write_table(pa.table(aliased_columns), make_delivery_path(1, "b.parquet"))
    make_delivery_path(2, "c.csv").write_text(
        f"\ufeff{HEADER}\ns,u,A,view,{NOON},toys\n"
    )
    reordered_header = "user_id,session_id,price,category,timestamp,event_type,item_id"
    make_delivery_path(3, "d.csv").write_text(
        f"{reordered_header}\r\nu,s,9,toys,{NOON},view,A\r\n"
    )

    ingest.load_mixed(str(tmp_path / "deliveries"), store)

    expected = [
        ("s", "u", "A", "view", NOON, "toys", day(day_offset))
        for day_offset in range(4)
    ]
    assert_rows(read_log(spark, f"{store.root}/typed_log"), expected)
    pq.write_table(
        pa.table({**common_columns, "item_id": ["A"], "ts": [NOON]}),
        make_delivery_path(4, "odd.parquet"),
    )
    with pytest.raises(JobError, match=r"odd\.parquet lacks the columns event_time"):
        ingest.load_mixed(str(tmp_path / "deliveries"), store)


@pytest.mark.parametrize(
    "name, header, reason",
    [
        (
            "z.csv",
            HEADER.replace("user_id", "customer"),
            "z.csv lacks the columns user_id",
        ),
        ("z.csv", f"{HEADER},user_id", "z.csv has the columns user_id more than once"),
        ("z.txt", HEADER, "z.txt doesn't tell its format"),
    ],
)
def test_error_identifies_invalid_file_among_valid_files(
    spark, tmp_path, name, header, reason
):
    (tmp_path / "a.csv").write_text(f"{HEADER}\ns,u,A,view,,\n")
    (tmp_path / name).write_text(f"{header}\n")

    with pytest.raises(JobError, match=reason):
        read_log(spark, str(tmp_path))


def test_json_log_accepts_column_aliases(spark, tmp_path):
    common_fields = {"session_id": "s", "user_id": "u", "event_type": "view"}
    column_names = [("item_id", "timestamp"), ("product_id", "event_time")]
    records = [
        {**common_fields, product_col: "A", time_col: str(NOON)}
        for product_col, time_col in column_names
    ]
    path = tmp_path / "log.jsonl"
    path.write_text("\n".join(map(json.dumps, records)))

    assert_rows(
        read_log(spark, str(path)), [("s", "u", "A", "view", NOON, None, None)] * 2
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        str(line_number) if line_number % 7 else "" for line_number in range(1, 2000)
    ]
    (tmp_path / "large.csv").write_text("\r\n".join(lines))
    (tmp_path / "small.csv").write_text("1\n")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path)).drop("file_name")

    assert_rows(lines_df, [*enumerate(lines, start=1), (1, "1")])


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a"' * 100_000
    escaped_text = text.replace('"', '""')
    lines = [
        ("f", 1, HEADER),
        ("f", 2, f'"{escaped_text}",,,,,'),
        ("f", 3, "," * 100_000),
    ]
    validated_df = deliveries.validate_lines(create_df(spark, "log_lines", lines))

    assert_rows(deliveries.parse_events(validated_df).select("session_id"), [(text,)])
    assert_rows(
        deliveries.get_rejected_lines(validated_df).select("reason"), [("field_count",)]
    )


def test_malformed_profile_files_are_reported_as_unreadable(spark):
    files_df = create_df(
        spark, "profile_files", [(text, MONDAY, text) for text in MALFORMED_JSON]
    )
    parsed_df = exports.parse_files(files_df)

    assert_rows(exports.get_valid_profiles(parsed_df), [])
    assert_rows(
        exports.unreadable_files(parsed_df), [(text, MONDAY) for text in MALFORMED_JSON]
    )


def test_json_array_and_json_lines_profiles_parse_to_same_rows(spark):
    profiles = [
        {
            "user_id": "é\u2028🎁\n",
            "top_products": [{"score": -3, "note": 1}],
            "error": {"a": []},
        },
        {"user_id": "7", "top_products": []},
        {"user_id": None},
    ]
    lines = [json.dumps(profile, ensure_ascii=False) for profile in profiles]
    file_contents = {
        "array": json.dumps(profiles, indent=2) + "\n",
        "lines": "\r\n\t\r\n".join(["", *lines]),
    }
    files_df = create_df(
        spark,
        "profile_files",
        [(name, MONDAY, text) for name, text in file_contents.items()],
    )

    expected_rows = [
        (1, MONDAY, "é\u2028🎁\n", [(None, -3)]),
        (2, MONDAY, "7", []),
        (3, MONDAY, None, None),
    ]
    assert_rows(
        exports.get_valid_profiles(exports.parse_files(files_df)),
        [(name, *row) for name in file_contents for row in expected_rows],
    )


def test_profiles_round_trip_in_every_export_format(spark, store):
    id_fragments = ["", " ", "\t", "\n", "\r", '"', "\\", ",", "#", "\0", "\ufeff"]
    id_fragments += ["null", "user_id", "🎁"]
    user_ids = sorted(
        {"".join(parts) for parts in itertools.product(id_fragments, repeat=3)}
    )
    profiles = [
        (user_id, [None, [], [{"product_id": user_id, "score": None}, None]][n % 3])
        for n, user_id in enumerate(user_ids)
    ]

    affinity_profiles.export_profiles(
        create_df(spark, "stored_profiles", [("earlier", [])]), store
    )
    affinity_profiles.export_profiles(
        create_df(spark, "stored_profiles", profiles), store
    )

    for file_format in affinity_profiles.PROFILE_EXPORTS:
        assert_rows(affinity_profiles.read_export(store, file_format), profiles)


def test_refresh_accepts_mix_of_json_array_and_split_json_lines_files(
    spark, store, tmp_path
):
    profiles = [{"user_id": f"u{n}", "top_products": []} for n in range(300)]
    export_dir = tmp_path / "an export"
    pairs_path = tmp_path / "pairs.csv"
    export_dir.mkdir()
    pairs_path.write_text("product_1,product_2,count\n")
    (export_dir / "an array.json").write_text(json.dumps(profiles[:100], indent=2))
    (export_dir / "lines.json").write_text(
        "\r\n\n".join(map(json.dumps, profiles[100:]))
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loaded_result = serving.refresh(store, str(export_dir), str(pairs_path), day(0))
        (export_dir / "stray.json").write_text(
            '{"user_id": "ann"}\n[{"user_id": "bo"}]'
        )
        rejected_result = serving.refresh(
            store, str(export_dir), str(pairs_path), day(1)
        )

    assert (loaded_result["status"], rejected_result["status"]) == (
        "loaded",
        "bad_json",
    )
    assert_rows(store.read(serving.PROFILES), [(f"u{n}", []) for n in range(300)])
