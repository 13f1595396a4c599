"""Parsing and auditing of the exports that overwrite the profile and pair stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    lit,
    posexplode_outer,
    struct,
)

from shopsignals.functions.csv_text import parse_count
from shopsignals.functions.events import not_empty, not_null
from shopsignals.functions.json_text import parse_profile_file
from shopsignals.functions.numbers import total
from shopsignals.plans.joins import union_by_name
from shopsignals.reporting import JobError

LOADED = "loaded"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per profile, or one row with a null ``doc_no`` if a file has none.

    ``readable`` distinguishes empty from malformed files. Each is parsed once, with no shuffle.
    """
    # Wrap the parser in a generator so the optimizer doesn't inline it at every reference.
    profiles_col = explode(array(flatten(parse_profile_file(col("file_text")))))
    contents = files.select("file_name", "export_date", profiles_col.alias("profiles"))
    docs = contents.select(
        "file_name",
        "export_date",
        col("profiles").isNotNull().alias("readable"),
        posexplode_outer("profiles").alias("position", "profile"),
    )
    return docs.select(
        "file_name",
        (col("position") + 1).alias("doc_no"),
        "export_date",
        "profile.*",
        "readable",
    )


def get_valid_profiles(parsed_docs: DataFrame) -> DataFrame:
    """Return the profiles from files that contain only valid, correctly typed JSON."""
    return parsed_docs.filter(not_null("doc_no")).drop("readable")


def unreadable_files(parsed_docs: DataFrame) -> DataFrame:
    """Return the files that contain any malformed JSON or type mismatch."""
    return parsed_docs.filter(~col("readable")).select("file_name", "export_date")


def parse_pairs(raw_pairs: DataFrame) -> DataFrame:
    """Convert pair records to the store schema, skipping those with a blank id whatever the count."""
    pairs = raw_pairs.filter(not_empty("product_1", "product_2")).select(
        "export_date",
        col("product_1").alias("item_a"),
        col("product_2").alias("item_b"),
        parse_count(col("pair_count")).alias("count"),
    )
    return pairs.withColumn("count_valid", col("count").isNotNull())


def pair_rows_read(raw_pairs: DataFrame) -> DataFrame:
    """Count the pair records in each export, including skipped records."""
    return raw_pairs.groupBy("export_date").agg(count("*").alias("pair_rows_read"))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``. Null keys are treated as equal."""
    return (
        df.groupBy(*key_cols).agg(count("*").alias("copies")).filter(col("copies") > 1)
    )


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``JobError`` with an example duplicate if the keys are not unique."""
    duplicate = find_duplicate_keys(df, key_cols).first()
    if duplicate is not None:
        raise JobError(f"repeated key: {duplicate.asDict()}")


def find_key_violations(profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find duplicate user ids and product pairs within each export."""
    keys = union_by_name(
        profiles.select(
            "export_date",
            lit("profiles").alias("store_name"),
            col("user_id").alias("key_1"),
        ),
        pairs.select(
            "export_date",
            lit("pairs").alias("store_name"),
            col("item_a").alias("key_1"),
            col("item_b").alias("key_2"),
        ),
    )
    return find_duplicate_keys(keys, keys.columns)


def audit_exports(parsed_docs: DataFrame, raw_pairs: DataFrame) -> DataFrame:
    """Compute each export's ``status``, ``pair_rows_read``, ``profiles`` and ``pairs`` in one pass.

    The status is the first of 'bad_json', 'bad_count' and 'duplicate_key' that applies, or
    'loaded' if all checks pass.
    """
    pairs = parse_pairs(raw_pairs)
    violations_by_status = {
        "bad_json": unreadable_files(parsed_docs),
        "bad_count": pairs.filter(~col("count_valid")),
        "duplicate_key": find_key_violations(get_valid_profiles(parsed_docs), pairs),
    }
    violations = [
        df.select(
            "export_date",
            struct(lit(precedence), lit(status).alias("status")).alias("fault"),
        )
        for precedence, (status, df) in enumerate(violations_by_status.items())
    ]
    profile_counts = parsed_docs.groupBy("export_date").agg(
        count("doc_no").alias("profiles")
    )
    pair_counts = raw_pairs.groupBy("export_date").agg(
        count("*").alias("pair_rows_read"),
        count_if(not_empty("product_1", "product_2")).alias("pairs"),
    )
    return (
        union_by_name(pair_counts, profile_counts, *violations)
        .groupBy("export_date")
        .agg(
            coalesce(F.min("fault")["status"], lit(LOADED)).alias("status"),
            *(
                total(name).alias(name)
                for name in ("pair_rows_read", "profiles", "pairs")
            ),
        )
    )
