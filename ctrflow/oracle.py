"""Oracle SQL (DuckDB dialect) stating what the deterministic queries return.

Each statement reads views named as the input tables and is written
independently of the Spark plans (window counts and self-joins instead of
aggregate-and-join), so comparing the two checks the plans.  The files sit
beside the modules that compute the same results.
"""

from __future__ import annotations

from importlib import resources

# query name -> (package, SQL file)
ORACLE_FILES = {
    "count_device_id": ("ctrflow.operators", "device_id_counts.sql"),
    "count_device_ip": ("ctrflow.operators", "device_ip_counts.sql"),
    "count_user_hour": ("ctrflow.operators", "user_hour_counts.sql"),
    "count_signature": ("ctrflow.operators", "signature_counts.sql"),
    "merge_counts": ("ctrflow.operators", "all_count_kinds.sql"),
    "feature_cardinality": ("ctrflow.operators", "distinct_values_per_column.sql"),
    "split_row_counts": ("ctrflow.operators", "channel_split_counts.sql"),
    "user_key": ("ctrflow.functions", "user_identity.sql"),
    "unify_publisher": ("ctrflow.functions", "unified_publisher.sql"),
    "distinct_users": ("ctrflow.operators", "training_users.sql"),
    "filter_frequency": ("ctrflow.operators", "rows_with_address_seen_three_times.sql"),
    "filter_seen_users": ("ctrflow.operators", "rows_of_seen_users.sql"),
    "segment_subset": ("ctrflow.operators", "segment_members.sql"),
    "field_tokens": ("ctrflow.functions", "field_name_value_tokens.sql"),
    "hour_token": ("ctrflow.functions", "hour_and_day_tokens.sql"),
    "rare_backoff": ("ctrflow.functions", "address_rare_backoff.sql"),
    "count_backoff": ("ctrflow.functions", "device_count_backoff.sql"),
    "capped_count": ("ctrflow.functions", "capped_user_hour_count.sql"),
    "log_bucket": ("ctrflow.functions", "log_scale_signature_count.sql"),
    "dual_history_token": ("ctrflow.functions", "dual_history_tokens.sql"),
    "attach_counts": ("ctrflow.operators", "impression_counts.sql"),
    "shift_hours": ("ctrflow.functions", "shifted_hours.sql"),
    "hour_gap": ("ctrflow.functions", "hours_from_validation_start.sql"),
    "hash_tokens": ("ctrflow.functions", "bucketed_tokens.sql"),
    "logit_sigmoid": ("ctrflow.functions", "pool_log_odds.sql"),
    "log_loss_vs_baseline": ("ctrflow.operators", "candidate_vs_baseline_loss.sql"),
    "table_diff": ("ctrflow.operators", "score_file_differences.sql"),
    "row_index": ("ctrflow.operators", "dense_row_positions.sql"),
    "group_sizes": ("ctrflow.operators", "group_sizes.sql"),
    "invalid_labels": ("ctrflow.sources", "invalid_leading_labels.sql"),
    "scan_impressions": ("ctrflow.sources", "accepted_impressions.sql"),
    "enrich_base": ("ctrflow.plans", "enrich_base.sql"),
    "bag_term_counts": ("ctrflow.operators", "bag_term_frequencies.sql"),
    "segment_row_counts": ("ctrflow.operators", "segment_split_counts.sql"),
    "log_loss": ("ctrflow.operators", "positional_log_loss.sql"),
    "scan_libsvm": ("ctrflow.sources", "libsvm_rows.sql"),
    "scan_sparse_rows": ("ctrflow.sources", "sparse_feature_rows.sql"),
    "sink_libsvm_binary": ("ctrflow.sources", "binary_libsvm_lines.sql"),
    "prediction_coverage": ("ctrflow.operators", "prediction_issues.sql"),
    "deduplicate_log": ("ctrflow.operators", "first_deliveries.sql"),
    "screen_fields": ("ctrflow.operators", "clicks_predicted_from_one_field.sql"),
    "error_by_slice": ("ctrflow.operators", "blend_error_by_value.sql"),
    "ad_fatigue": ("ctrflow.operators", "clicks_by_view_of_an_ad.sql"),
    "click_rate_features": ("ctrflow.operators", "past_click_rates.sql"),
    "field_drift": ("ctrflow.operators", "drift_of_values_by_day.sql"),
}


def sql_for(name: str) -> str:
    package, file = ORACLE_FILES[name]
    return resources.files(package).joinpath(file).read_text()


def oracle_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in ORACLE_FILES}
