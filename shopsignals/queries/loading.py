"""Queries for ingesting raw log files and exports and validating the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit

from shopsignals.jobs import (
    affinity_profiles,
    cart_campaign,
    handover,
    ingest,
    serving,
    staging,
)
from shopsignals.operators import exports, quality
from shopsignals.plans.joins import union_by_name
from shopsignals.plans.scratch import new_scratch_path
from shopsignals.queries.campaign import FRESH_PROFILE_CAMPAIGN_SQL
from shopsignals.reporting import reports_to_dataframe
from shopsignals.sources.store import Store, create_scratch_store
from shopsignals.sources.tables import read_table, read_tables

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

_VALIDATED_LINES_CTE = f"""
checked AS (
    SELECT *, regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1) AS fields,
        CASE WHEN file_name NOT IN (
                SELECT file_name FROM log_lines WHERE line_no = 1 AND regexp_full_match(line_text,
                    'session_id,user_id,(product|item)_id,event_type,timestamp,category')
            ) THEN 'bad_header'
            WHEN NOT regexp_full_match(line_text || ',', '({_CSV_FIELD},)+') THEN 'bad_quoting'
            WHEN len(fields) <> 6 THEN 'field_count'
        END AS reason
    FROM log_lines WHERE line_no <> 1 AND line_text <> ''
)"""

_PARSED_FILES_CTE = r"""
documents AS (
    SELECT file_name, export_date, generate_subscripts(docs, 1)::INT AS doc_no,
        unnest(list_transform(docs, lambda d: CASE WHEN json_valid(d) THEN d ELSE '0' END)) AS doc
    FROM (
        SELECT *, CASE WHEN NOT starts_with(file_text, '[')
                THEN list_filter(
                    string_split(file_text, chr(10)), lambda l: regexp_matches(l, '\S'))
            WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]')::VARCHAR[]
            ELSE ['0'] END AS docs
        FROM profile_files
    )
),
broken_files AS (
    SELECT DISTINCT file_name, export_date FROM documents
    WHERE json_type(doc) <> 'OBJECT'
        OR json_type(doc, '$.user_id') NOT IN ('VARCHAR', 'NULL')
        OR json_type(doc, '$.top_products') NOT IN ('ARRAY', 'NULL')
        OR NOT ['OBJECT', 'NULL'] @> json_type(doc, '$.top_products[*]')
        OR NOT ['VARCHAR', 'NULL'] @> json_type(doc, '$.top_products[*].product_id')
        OR NOT ['BIGINT', 'UBIGINT', 'NULL'] @> json_type(doc, '$.top_products[*].score')
),
profiles AS (
    SELECT file_name, doc_no, export_date, doc ->> '$.user_id' AS user_id,
        json_transform(doc -> '$.top_products', '[{"product_id": "VARCHAR", "score": "BIGINT"}]')
            AS top_products
    FROM documents ANTI JOIN broken_files USING (file_name)
)"""


def log_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the raw CSV lines and return the typed events table."""
    store = create_scratch_store(spark)
    ingest.run(read_table(spark, data_dir, "log_lines"), store)
    return store.read(ingest.EVENTS_TABLE).drop("load_date")


LOADED_EVENTS_SQL = rf"""
WITH {_VALIDATED_LINES_CTE},
records AS (
    SELECT *, list_transform(fields, lambda f:
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS v
    FROM checked WHERE reason IS NULL
)
SELECT file_name, line_no, v[1] AS session_id, v[2] AS user_id, v[3] AS product_id,
    v[4] AS event_type,
    CASE WHEN regexp_full_match(v[5], '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
        AND v[5] NOT LIKE '0000%' THEN try_cast(v[5] AS TIMESTAMP) END AS event_time,
    v[6] AS category
FROM records
"""


def delivery_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the handover job on the log files in two batches and return the campaign export."""
    lines = read_table(spark, data_dir, "log_lines")
    output_path = new_scratch_path(spark, "handover")
    for batch_id in range(2):
        handover.run(lines.filter(crc32("file_name") % 2 == batch_id), output_path)
    return Store(spark, f"{output_path}/campaign").read(cart_campaign.CAMPAIGN_CSV)


DELIVERED_CAMPAIGN_SQL = f"""
WITH shop_log AS ({LOADED_EVENTS_SQL}) FROM ({FRESH_PROFILE_CAMPAIGN_SQL})
"""


def log_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the quarantined lines with their rejection reasons."""
    store = create_scratch_store(spark)
    ingest.run(read_table(spark, data_dir, "log_lines"), store)
    return store.read(ingest.QUARANTINE)


REJECTED_LINES_SQL = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL
"""


def profile_json_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the profiles in all valid JSON export files into typed, nested rows."""
    store = create_scratch_store(spark)
    staging.stage_profiles(read_table(spark, data_dir, "profile_files"), store)
    return store.read(staging.EXPORTED_PROFILES)


EXPORTED_PROFILES_SQL = f"WITH {_PARSED_FILES_CTE} SELECT * FROM profiles"


def unreadable_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export files that contain malformed JSON or a type mismatch."""
    files = read_table(spark, data_dir, "profile_files")
    return exports.unreadable_files(exports.parse_files(files))


UNREADABLE_FILES_SQL = f"WITH {_PARSED_FILES_CTE} SELECT * FROM broken_files"


def pair_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported pairs into typed store rows, flagging counts that would fail a load."""
    store = create_scratch_store(spark)
    staging.stage_pairs(read_table(spark, data_dir, "pair_rows"), store)
    return store.read(staging.EXPORTED_PAIRS)


EXPORTED_PAIRS_SQL = """
SELECT export_date, product_1 AS item_a, product_2 AS item_b,
    CASE WHEN regexp_full_match(pair_count, ' *[+-]?[0-9]+ *')
        THEN try_cast(pair_count AS BIGINT) END AS count,
    count IS NOT NULL AS count_valid
FROM pair_rows WHERE product_1 <> '' AND product_2 <> ''
"""


def store_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user and product pair keys within each export."""
    files, pair_rows = read_tables(spark, data_dir, "profile_files", "pair_rows")
    profiles = exports.get_valid_profiles(exports.parse_files(files))
    return exports.find_key_violations(profiles, exports.parse_pairs(pair_rows))


KEY_VIOLATIONS_SQL = f"""
SELECT *, count(*) AS copies
FROM (
    SELECT export_date, 'profiles' AS store_name, user_id AS key_1, NULL::VARCHAR AS key_2
    FROM ({EXPORTED_PROFILES_SQL})
    UNION ALL SELECT export_date, 'pairs', item_a, item_b FROM ({EXPORTED_PAIRS_SQL})
)
GROUP BY ALL HAVING count(*) > 1
"""


def store_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into an empty store in date order and report each load's status."""
    tables = read_tables(spark, data_dir, "profile_files", "pair_rows")
    return reports_to_dataframe(
        spark,
        serving.load_exports(create_scratch_store(spark), *tables),
        "export_date date, status string, pair_rows_read bigint, profiles_in_store bigint, "
        "pairs_in_store bigint",
    )


EXPORT_OUTCOMES_SQL = f"""
WITH {_PARSED_FILES_CTE},
pairs AS ({EXPORTED_PAIRS_SQL}),
verdicts AS (
    SELECT export_date,
        CASE WHEN export_date IN (SELECT export_date FROM broken_files) THEN 'bad_json'
            WHEN export_date IN (SELECT export_date FROM pairs WHERE NOT count_valid)
                THEN 'bad_count'
            WHEN export_date IN (SELECT export_date FROM ({KEY_VIOLATIONS_SQL}))
                THEN 'duplicate_key'
            ELSE 'loaded' END AS status
    FROM (SELECT export_date FROM profile_files UNION SELECT export_date FROM pair_rows)
),
attempts AS (
    SELECT *, max(export_date) FILTER (status = 'loaded') OVER (ORDER BY export_date) AS in_store
    FROM verdicts
)
SELECT export_date, status,
    (SELECT count(*) FROM pair_rows r WHERE r.export_date = a.export_date) AS pair_rows_read,
    (SELECT count(*) FROM profiles p WHERE p.export_date = in_store) AS profiles_in_store,
    (SELECT count(*) FROM pairs p WHERE p.export_date = in_store) AS pairs_in_store
FROM attempts a
"""


def profile_export_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored profiles through CSV, JSON and Parquet and union the results."""
    store = create_scratch_store(spark)
    affinity_profiles.export_profiles(
        read_table(spark, data_dir, "stored_profiles"), store
    )
    export_dfs = [
        affinity_profiles.read_export(store, fmt).select(
            lit(fmt).alias("file_format"), "*"
        )
        for fmt in affinity_profiles.PROFILE_EXPORTS
    ]
    return union_by_name(*export_dfs)


PROFILES_PER_FORMAT_SQL = """
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, user_id, top_products FROM stored_profiles
"""


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, unknown event types and late, early or duplicate rows by load date."""
    return quality.build_quality_report(read_table(spark, data_dir, "shop_log"))


LOG_QUALITY_REPORT_SQL = """
SELECT load_date, count(*) AS row_count,
    count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
    count(*) FILTER (coalesce(user_id, '') = '') AS no_user,
    count(*) FILTER (coalesce(product_id, '') = '') AS no_product,
    count(*) FILTER (coalesce(event_type, '') NOT IN ('view', 'cart', 'purchase')) AS unknown_type,
    count(*) FILTER (event_time IS NULL) AS no_time,
    count(*) FILTER (event_time::DATE < load_date) AS late_rows,
    count(*) FILTER (event_time::DATE > load_date) AS early_rows,
    count(*) FILTER (copy > 1) AS repeated_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, user_id, product_id, event_type,
        event_time, category ORDER BY load_date) AS copy
    FROM shop_log
)
GROUP BY load_date
"""


def session_user_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anonymous events with user IDs backfilled from the same session."""
    return quality.backfill_user_ids(read_table(spark, data_dir, "shop_log"))


SESSION_USER_BACKFILL_SQL = """
WITH named AS (FROM shop_log WHERE user_id IS NOT NULL)
SELECT session_id, product_id, event_type, event_time, coalesce(
    (SELECT first(n.user_id ORDER BY n.event_time DESC, n.user_id) FROM named n
        WHERE n.session_id = a.session_id AND n.event_time <= a.event_time),
    (SELECT first(n.user_id ORDER BY n.event_time, n.user_id) FROM named n
        WHERE n.session_id = a.session_id AND n.event_time > a.event_time)
) AS filled_user_id
FROM shop_log a WHERE a.user_id IS NULL
"""


def crawler_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely crawlers: sessions with at least 20 product views within one minute."""
    return quality.crawler_sessions(read_table(spark, data_dir, "shop_log"))


CRAWLER_SESSIONS_SQL = """
WITH spans AS (
    SELECT session_id, event_time, count(*) OVER (PARTITION BY session_id
        ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span
    FROM shop_log WHERE event_type = 'view'
        AND session_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY session_id, product_id, event_time
)
SELECT session_id, count(*) AS views, max(in_span) AS peak_views,
    first(event_time ORDER BY in_span DESC, event_time) AS peak_start
FROM spans GROUP BY session_id HAVING peak_views >= 20
"""
