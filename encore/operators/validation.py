"""Checks on the curated layers and the marts.

Every check function returns rows of (check, passed, actual, expected); the measures
are global aggregates, so only those few rows ever reach the driver. `assert_passed`
is the separate call that fails, naming every failed check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.config import DEFAULT, EVENT_COLUMNS, LIKE_COLUMNS, SEGMENTS, TIERS, Settings
from encore.functions import columns as C
from encore.functions.stats import sql_str
from encore.sources.sinks import null_cells

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("passed", T.BooleanType(), True),
        T.StructField("actual", T.DoubleType(), True),
        T.StructField("expected", T.DoubleType(), True),
    ]
)


class ValidationError(AssertionError):
    """Raised when checks fail; lists every failed check name."""


def _rows(row: DataFrame, checks: list[tuple[str, str, str, str]]) -> DataFrame:
    """Stack a one-row frame of measures into check rows.

    Each check is (name, actual SQL, expected SQL, passed SQL over `a` and `e`).
    """
    body = ", ".join(
        f"{sql_str(name)}, cast({actual} as double), cast({expected} as double)" for name, actual, expected, _ in checks
    )
    stacked = row.selectExpr("*", f"stack({len(checks)}, {body}) as (check, actual, expected)")
    passed = F.lit(None).cast("boolean")
    for name, _, _, rule in checks:
        passed = F.when(F.col("check") == name, F.expr(rule.format(a="actual", e="expected"))).otherwise(passed)
    return stacked.select("check", passed.alias("passed"), "actual", "expected")


EQUAL = "{a} <=> {e}"
AT_MOST = "{a} <= {e}"
WITHIN_1E6 = "abs({a} - {e}) <= 1e-6"


def assert_passed(checks: DataFrame, also_failed: list[str] | None = None) -> DataFrame:
    """Fail naming every check whose passed is not true, and others found to fail; else return the rows."""
    failed = (also_failed or []) + sorted(r["check"] for r in checks.where(~F.coalesce(F.col("passed"), F.lit(False))).select("check").collect())
    if failed:
        raise ValidationError("failed checks: " + ", ".join(failed))
    return checks


def validate_clean(clean: DataFrame) -> DataFrame:
    faults = {
        "bot_rows_remaining": F.col("is_bot_session"),
        "capped_seconds_over_length": F.col("played_seconds_capped") > F.col("track_length_seconds"),
        "negative_played_seconds": F.col("played_seconds_raw") < 0,
    }
    # Rows are dealt out by user once; copies and bins are then counted where they lie.
    rows = clean.select(*EVENT_COLUMNS, *(fault.alias(name) for name, fault in faults.items())).repartition("uid")
    copies = rows.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"), *(F.count_if(name).alias(name) for name in faults))
    bins = copies.groupBy("uid", "timestamp").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), *(F.sum(name).alias(name) for name in faults)
    )
    row = bins.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("_rows", "_distinct", *faults)),
        F.coalesce(F.max("_rows"), F.lit(0)).alias("max_clean_bin"),
    )
    return _rows(
        row,
        [
            ("exact_duplicates", "_rows - _distinct", "0", EQUAL),
            ("bot_rows_remaining", "bot_rows_remaining", "0", EQUAL),
            ("capped_seconds_over_length", "capped_seconds_over_length", "0", EQUAL),
            ("negative_played_seconds", "negative_played_seconds", "0", EQUAL),
            ("max_clean_bin", "max_clean_bin", "100", AT_MOST),
        ],
    )


def validate_transitions(transitions: DataFrame) -> DataFrame:
    key = ["uid", "item_id", "state_family"]
    order = Window.partitionBy(*key).orderBy("state_timestamp")
    repeated = transitions.select(
        F.col("state_value") == F.lag("state_value").over(order)
    ).toDF("_same").agg(F.count_if("_same").alias("repeated_states"))
    duplicated = (
        transitions.groupBy(*key, "state_timestamp")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("duplicate_transition_keys"))
    )
    return _rows(
        repeated.crossJoin(duplicated),
        [
            ("repeated_states", "repeated_states", "0", EQUAL),
            ("duplicate_transition_keys", "duplicate_transition_keys", "0", EQUAL),
        ],
    )


def unexpected_labels(df: DataFrame, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Observed labels outside the allowed set (NULL included), one row each."""
    allowed_df = df.sparkSession.createDataFrame([(a,) for a in allowed], f"`{column}` string")
    return df.select(column).distinct().join(allowed_df, df[column].eqNullSafe(allowed_df[column]), "left_anti")


def checks_from_values(spark: SparkSession, values: list[tuple[str, float, float]]) -> DataFrame:
    """Check rows for facts known on the driver (file presence, column sets)."""
    rows = [(name, float(actual) == float(expected), float(actual), float(expected)) for name, actual, expected in values]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def column_set_matches(df: DataFrame | None, expected: tuple[str, ...]) -> int:
    return int(df is not None and set(df.columns) == set(expected))


def mart_contract_values(marts: dict[str, DataFrame | None], expected: dict[str, tuple[str, ...]]) -> list:
    values = []
    for name, columns in expected.items():
        df = marts.get(name)
        values.append((f"{name}_present", int(df is not None), 1))
        values.append((f"{name}_columns", column_set_matches(df, columns), 1))
    return values


def check_source(source: DataFrame) -> DataFrame:
    """The likes source: the four columns present and non-null, organic flag binary."""
    spark = source.sparkSession
    present = all(c in source.columns for c in LIKE_COLUMNS)
    if not present:
        return checks_from_values(spark, [("source_columns_present", 0, 1)])
    row = source.agg(
        F.count_if(F.col("uid").isNull() | F.col("item_id").isNull() | F.col("timestamp").isNull() | F.col("is_organic").isNull()).alias(
            "_nulls"
        ),
        F.count_if(F.col("is_organic").isNotNull() & ~F.col("is_organic").isin(0, 1)).alias("_nonbinary"),
    )
    return _rows(
        row,
        [
            ("source_columns_present", "1", "1", EQUAL),
            ("source_core_nonnull", "_nulls", "0", EQUAL),
            ("source_organic_binary", "_nonbinary", "0", EQUAL),
        ],
    )


def like_totals(likes: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return likes.agg(
        F.count(F.lit(1)).alias("like_interactions"),
        F.count_distinct("uid").alias("like_users"),
        F.count_distinct("item_id").alias("like_items"),
        F.count_if(F.col("is_organic") == 1).alias("organic_likes"),
        F.count_distinct(C.period(s.day_seconds)).alias("periods"),
    )


def reconcile_daily(likes: DataFrame, mart: DataFrame) -> DataFrame:
    m = mart.agg(
        F.count_if(F.col("dau").isNull() | (F.col("dau") < 1)).alias("_low_dau"),
        (F.count(F.lit(1)) - F.count_distinct("time_period")).alias("_dup_periods"),
        F.coalesce(F.sum("total_interactions"), F.lit(0)).alias("_interactions"),
        F.count_if(F.col("organic_ratio").isNull() | ~F.col("organic_ratio").between(0, 1)).alias("_bad_ratio"),
        F.coalesce(F.sum(F.col("organic_ratio") * F.col("total_interactions")), F.lit(0.0)).alias("_organic"),
    )
    return _rows(
        m.crossJoin(like_totals(likes)),
        [
            ("daily_nonzero_dau", "_low_dau", "0", EQUAL),
            ("daily_unique_periods", "_dup_periods", "0", EQUAL),
            ("daily_interactions_match", "_interactions", "like_interactions", EQUAL),
            ("daily_ratios_valid", "_bad_ratio", "0", EQUAL),
            ("daily_organic_matches", "_organic", "organic_likes", WITHIN_1E6),
        ],
    )


def reconcile_users(likes: DataFrame, mart: DataFrame) -> DataFrame:
    m = mart.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("uid").alias("_distinct"),
        F.coalesce(F.sum("total_likes"), F.lit(0)).alias("_likes"),
        F.coalesce(F.sum(F.col("organic_likes") + F.col("algo_likes")), F.lit(0)).alias("_split"),
        F.coalesce(F.sum("organic_likes"), F.lit(0)).alias("_organic"),
    )
    return _rows(
        m.crossJoin(like_totals(likes)),
        [
            ("users_match", "_rows", "like_users", "{a} <=> {e} and _rows = _distinct"),
            ("user_interactions_match", "_likes", "like_interactions", EQUAL),
            ("user_like_split_matches", "_split", "_likes", EQUAL),
            ("user_organic_matches", "_organic", "organic_likes", EQUAL),
        ],
    )


def reconcile_content(likes: DataFrame, mart: DataFrame) -> DataFrame:
    m = mart.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("item_id").alias("_distinct"),
        F.coalesce(F.sum("total_likes"), F.lit(0)).alias("_likes"),
        F.count_if(F.col("organic_ratio").isNull() | ~F.col("organic_ratio").between(0, 1)).alias("_bad_ratio"),
        F.coalesce(F.sum(F.col("organic_ratio") * F.col("total_likes")), F.lit(0.0)).alias("_organic"),
    )
    return _rows(
        m.crossJoin(like_totals(likes)),
        [
            ("items_match", "_rows", "like_items", "{a} <=> {e} and _rows = _distinct"),
            ("content_interactions_match", "_likes", "like_interactions", EQUAL),
            ("content_ratios_valid", "_bad_ratio", "0", EQUAL),
            ("content_organic_matches", "_organic", "organic_likes", WITHIN_1E6),
        ],
    )


def check_mart_nulls(marts: list[DataFrame]) -> DataFrame:
    row = None
    for i, mart in enumerate(marts):
        part = mart.agg(null_cells(mart).alias(f"_n{i}"))
        row = part if row is None else row.crossJoin(part)
    total = " + ".join(f"_n{i}" for i in range(len(marts)))
    return _rows(row, [("no_mart_nulls", total, "0", EQUAL)])


def check_segments(mart: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    rule = C.segment(F.col("total_likes"), F.col("organic_likes"), F.col("algo_likes"), s)
    per_label = mart.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"))
    shares = per_label.select((F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("_share")).agg(
        F.coalesce(F.sum("_share"), F.lit(0.0)).alias("_shares")
    )
    counts = mart.agg(
        F.count_if(~F.coalesce(F.col("segment").isin(*SEGMENTS), F.lit(False))).alias("_unknown"),
        F.count_if(~F.coalesce(F.col("segment") == rule, F.lit(False))).alias("_mismatch"),
    )
    return _rows(
        counts.crossJoin(shares),
        [
            ("segment_labels_known", "_unknown", "0", EQUAL),
            ("segment_shares_sum", "_shares", "1", "abs({a} - {e}) <= 1e-12"),
            ("segment_rule_matches", "_mismatch", "0", EQUAL),
        ],
    )


def check_tiers(mart: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    tier = F.col("content_tier")
    counts = mart.agg(
        F.count(F.lit(1)).alias("_items"),
        F.count_if(~F.coalesce(tier.isin(*TIERS), F.lit(False))).alias("_unknown"),
        *[F.count_if(tier == t).alias(f"_{t.lower()}") for t in TIERS],
    )
    h = f"greatest(1, (_items + {s.head_items_per - 1}) div {s.head_items_per})"
    t = f"greatest(1, (_items + {s.torso_items_per - 1}) div {s.torso_items_per}) - {h}"
    return _rows(
        counts,
        [
            ("tier_labels_known", "_unknown", "0", EQUAL),
            ("tier_head_size", "_head", h, EQUAL),
            ("tier_torso_size", "_torso", t, EQUAL),
            ("tier_tail_size", "_tail", f"_items - ({h}) - ({t})", EQUAL),
        ],
    )


def _null_not_exactly_without_listens(columns: list[str]) -> Column:
    listens0 = F.col("listens") == 0
    bad = F.lit(False)
    for c in columns:
        bad = bad | (F.col(c).isNull() != listens0)
    return bad


def _out_of_range(rates: list[str], mean: str = "avg_played_ratio_pct") -> Column:
    bad = ~F.coalesce(F.col(mean).between(0, 100), F.lit(True))
    for c in rates:
        bad = bad | ~F.coalesce(F.col(c).between(0, 1), F.lit(True))
    return bad


# Per full mart: rate columns (range 0..1) and the columns that are NULL exactly when listens is 0.
FULL_RATES = {
    "mart_daily_metrics": ["completion_rate", "short_listen_rate", "organic_listen_ratio"],
    "mart_user_segments": ["completion_rate", "organic_listen_ratio"],
    "mart_content_health": ["completion_rate", "short_listen_rate", "organic_ratio"],
}
FULL_NULLABLE = {
    "mart_daily_metrics": FULL_RATES["mart_daily_metrics"] + ["avg_played_ratio_pct"],
    "mart_user_segments": FULL_RATES["mart_user_segments"] + ["avg_played_ratio_pct"],
    "mart_content_health": FULL_RATES["mart_content_health"] + ["avg_played_ratio_pct", "track_length_seconds"],
}


def validate_full_marts(source: DataFrame, marts: dict[str, DataFrame | None], expected: dict[str, tuple]) -> DataFrame:
    """The four full marts against the clean rows they were built from."""
    spark = source.sparkSession
    contract = checks_from_values(
        spark, [(f"{name}_columns", column_set_matches(marts.get(name), cols), 1) for name, cols in expected.items()]
    )
    if not all(column_set_matches(marts.get(n), c) for n, c in expected.items()):
        return contract
    daily, event_daily = marts["mart_daily_metrics"], marts["mart_event_daily"]
    users, items = marts["mart_user_segments"], marts["mart_content_health"]
    src = source.agg(
        F.count(F.lit(1)).alias("_src_rows"),
        F.count_if(C.is_listen() & (C.organic == 1)).alias("_src_organic"),
        F.count_distinct("uid").alias("_src_users"),
        F.count_distinct("item_id").alias("_src_items"),
        F.count_if(C.is_listen()).alias("_src_listens"),
    )
    d = daily.agg(
        (F.count(F.lit(1)) - F.count_distinct("time_period")).alias("_dup_periods"),
        F.count_if(F.col("dau") < 1).alias("_low_dau"),
        F.coalesce(F.sum("total_events"), F.lit(0)).alias("_daily_events"),
        F.coalesce(F.sum("organic_listens"), F.lit(0)).alias("_daily_organic"),
    )
    e = event_daily.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct("time_period", "event_type", "is_organic"))).alias("_dup_keys"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("_event_daily_events"),
    )
    u = users.agg(F.count(F.lit(1)).alias("_user_rows"))
    i = items.agg(F.count(F.lit(1)).alias("_item_rows"), F.coalesce(F.sum("listens"), F.lit(0)).alias("_item_listens"))
    bad_rates = None
    unexpected = None
    for name in FULL_RATES:
        mart = marts[name]
        nullable = FULL_NULLABLE[name]
        part = mart.agg(
            F.count_if(_out_of_range(FULL_RATES[name]) | _null_not_exactly_without_listens(nullable)).alias(f"_r_{name}"),
            sum((F.count_if(F.col(c).isNull()) for c in mart.columns if c not in nullable), F.lit(0)).alias(f"_u_{name}"),
        )
        bad_rates = part if bad_rates is None else bad_rates.crossJoin(part)
    unexpected = event_daily.agg(null_cells(event_daily).alias("_u_event_daily"))
    row = src.crossJoin(d).crossJoin(e).crossJoin(u).crossJoin(i).crossJoin(bad_rates).crossJoin(unexpected)
    rates_sum = " + ".join(f"_r_{n}" for n in FULL_RATES)
    nulls_sum = " + ".join([f"_u_{n}" for n in FULL_RATES] + ["_u_event_daily"])
    measures = _rows(
        row,
        [
            ("daily_unique_periods", "_dup_periods", "0", EQUAL),
            ("daily_nonzero_dau", "_low_dau", "0", EQUAL),
            ("event_daily_unique_keys", "_dup_keys", "0", EQUAL),
            ("rates_valid", rates_sum, "0", EQUAL),
            ("unexpected_nulls", nulls_sum, "0", EQUAL),
            ("daily_events_match", "_daily_events", "_src_rows", EQUAL),
            ("event_daily_events_match", "_event_daily_events", "_src_rows", EQUAL),
            ("daily_organic_matches", "_daily_organic", "_src_organic", EQUAL),
            ("users_match", "_user_rows", "_src_users", EQUAL),
            ("items_match", "_item_rows", "_src_items", EQUAL),
            ("content_listens_match", "_item_listens", "_src_listens", EQUAL),
        ],
    )
    return contract.unionByName(measures)
