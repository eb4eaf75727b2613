"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file in ``sql/`` computes one result from the tables registered as views
under their own names; :data:`QUERY_SQL` says which query it describes.
Queries whose result depends on Unicode case mapping, quoted-field splitting
or distribution quantiles have no entry, because DuckDB's functions differ
from Spark's there.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

QUERY_SQL = {
    "ip_traffic_job": "lines_per_first_address.sql",
    "ip_columns_job": "address_columns.sql",
    "first_ipv4": "first_address_per_line.sql",
    "scan_text_glob": "txt_file_lines.sql",
    "scan_text_with_source": "visible_corpus_lines.sql",
    "count_rows": "log_row_count.sql",
    "filter_nulls": "complete_store_rows.sql",
    "filter_prefix": "stored_prefix_rows.sql",
    "prefix_count_job": "stored_prefix_count.sql",
    "scan_table": "store_rows.sql",
    "sink_csv": "store_rows.sql",
    "conform_schema": "store_rows_int_counts.sql",
    "count_tokens": "raw_tokens_per_file.sql",
    "scan_instances": "training_lines.sql",
    "file_manifest": "file_line_counts.sql",
    "sink_upsert": "upserted_store.sql",
    "store_refresh_diff": "store_refresh_status.sql",
    "top_talkers": "top_addresses_per_input_set.sql",
    "private_traffic_share": "address_class_shares.sql",
    "heavy_hitters_approx": "heavy_addresses.sql",
    "duplicate_lines": "per_file_duplicates.sql",
    "rank_trials": "training_cell_ranks.sql",
    "score_configurations": "common_instance_scores.sql",
    "rank_concordance": "kendall_spearman.sql",
    "instance_variance": "standardized_cost_variance.sql",
    "budget_usage": "budget_steps.sql",
    "holdout_results": "test_instance_costs.sql",
    "configuration_run_stats": "configuration_activity.sql",
    "trial_quality_report": "trial_data_quality.sql",
    "instance_difficulty": "input_set_relative_cost.sql",
    "elapsed_seconds": "trial_seconds.sql",
    "count_ip_hits": "lines_per_first_address_all_files.sql",
    "filter_has_ip": "addressed_lines.sql",
    "transcript_step_check": "transcript_rho_check.sql",
    "race_elite_rows": "transcript_elites.sql",
    "race_holdout_rows": "transcript_holdout.sql",
    "split_item": "address_field_items.sql",
    "address_visits": "address_visits.sql",
    "ip_prefix_rollup": "network_traffic.sql",
    "address_file_spread": "address_spread.sql",
    "tokenize": "line_tokens.sql",
    "filter_empty_tokens": "nonempty_line_tokens.sql",
    "ip_network_cidr": "address_field_networks.sql",
    "best_so_far": "leaders_by_step.sql",
}


def sql_text(file_name: str) -> str:
    return (SQL_DIR / file_name).read_text()


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {name: sql_text(f) for name, f in QUERY_SQL.items()}
