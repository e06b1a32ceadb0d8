"""Batch jobs and reports, each callable as ``job(spark, input_dir)``.

Jobs that write also take ``output_dir``. If it is omitted, the job is a trial run and writes to a
new directory under the session's checkpoint directory. Each ``*_sql`` module is a DuckDB SQL
reference implementation of its sibling module, which the tests use as an independent check.
"""

from clientloom.plans.cleanup import customer_cleanup_job
from clientloom.plans.companies import (
    company_enrichment_job,
    company_enrichment_resolved,
    company_link_suggestions,
    company_messages,
    company_rejects,
    company_writeback,
    duplicate_companies,
    page_metadata,
    page_metadata_history,
    website_fetch_list,
)
from clientloom.plans.duplicates import (
    avatar_decode,
    avatar_fetch_list,
    avatar_rejects,
    duplicate_customers_job,
    merge_conflicts,
    merge_messages,
    merge_relink,
    merged_customer_records,
    name_blocks,
    rescoring_after_merge,
    shared_pictures,
)
from clientloom.plans.estimates import (
    approx_heavy_link_owners,
    approx_link_reach,
    approx_score_quantiles,
)
from clientloom.plans.feed import (
    collections_load,
    customers_upsert,
    feed_schema_drift,
    incremental_rescoring,
)
from clientloom.plans.hygiene import (
    brand_coverage,
    channel_health,
    collection_counts,
    dangling_links,
    emptiness_suggestion_job,
    empty_channels_and_brands,
    feature_suggestion_job,
    link_dedup,
    suggestion_refresh,
    unlinked_records,
)
from clientloom.plans.learning import (
    customer_segments,
    deal_propensity,
    duplicate_match_model,
)
from clientloom.plans.network import (
    hops_to_deal,
    link_communities,
    link_components,
    link_influence,
)
from clientloom.plans.notifications import notification_delivery_job
from clientloom.plans.results import (
    job_detail,
    job_list,
    job_type_summary,
    mark_notified,
    result_inbox_read,
    result_read_delay,
    result_store_append,
    result_store_audit,
    result_store_retention,
    score_history,
    unapplied_scores,
)
from clientloom.plans.schedule import schedule_backfill_job, scheduled_run
from clientloom.plans.scoring import (
    company_score_rollup,
    customer_scoring_job,
    link_counts,
    monthly_link_points,
    score_explanation,
    score_outcomes,
    score_ranking,
    score_writeback,
    scoring_messages,
)
from clientloom.plans.similarity import (
    customers_sharing_records,
    duplicate_groups_dominance,
    identity_clusters,
    mixed_format_avatars,
    near_identical_pictures,
    resized_avatar_matches,
    similar_name_pairs,
)

__all__ = [
    "scheduled_run",
    "notification_delivery_job",
    "schedule_backfill_job",
    "customer_cleanup_job",
    "customer_scoring_job",
    "scoring_messages",
    "link_counts",
    "score_outcomes",
    "score_explanation",
    "score_writeback",
    "score_ranking",
    "company_score_rollup",
    "monthly_link_points",
    "duplicate_customers_job",
    "merge_messages",
    "name_blocks",
    "avatar_decode",
    "avatar_rejects",
    "avatar_fetch_list",
    "merge_conflicts",
    "shared_pictures",
    "merged_customer_records",
    "merge_relink",
    "rescoring_after_merge",
    "duplicate_groups_dominance",
    "near_identical_pictures",
    "resized_avatar_matches",
    "mixed_format_avatars",
    "similar_name_pairs",
    "customers_sharing_records",
    "identity_clusters",
    "company_enrichment_job",
    "company_messages",
    "company_rejects",
    "company_enrichment_resolved",
    "company_writeback",
    "website_fetch_list",
    "page_metadata",
    "page_metadata_history",
    "duplicate_companies",
    "company_link_suggestions",
    "collection_counts",
    "feature_suggestion_job",
    "empty_channels_and_brands",
    "emptiness_suggestion_job",
    "suggestion_refresh",
    "channel_health",
    "brand_coverage",
    "dangling_links",
    "unlinked_records",
    "link_dedup",
    "job_type_summary",
    "job_list",
    "job_detail",
    "result_inbox_read",
    "mark_notified",
    "result_store_append",
    "result_store_audit",
    "result_store_retention",
    "score_history",
    "unapplied_scores",
    "result_read_delay",
    "collections_load",
    "customers_upsert",
    "incremental_rescoring",
    "feed_schema_drift",
    "link_components",
    "hops_to_deal",
    "link_influence",
    "link_communities",
    "approx_link_reach",
    "approx_score_quantiles",
    "approx_heavy_link_owners",
    "deal_propensity",
    "customer_segments",
    "duplicate_match_model",
]
