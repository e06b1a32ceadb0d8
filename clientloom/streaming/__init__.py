"""Streaming jobs that update a table as files arrive, each callable as ``job(spark, input_dir)``.

By default a job processes all available data, stops and returns its table; calling it again with
the same ``output_dir`` resumes from its checkpoint. With a trigger ``interval`` such as
``"1 minute"`` it keeps running instead. No job uses a watermark, because late data always counts.
"""

from clientloom.streaming.companies import stream_company_enrichment
from clientloom.streaming.duplicates import stream_duplicate_customers
from clientloom.streaming.feed import stream_collection_mirror
from clientloom.streaming.hygiene import stream_emptiness_checks, stream_feature_usage
from clientloom.streaming.results import stream_run_completion, stream_unread_counts
from clientloom.streaming.scoring import stream_customer_scoring, stream_daily_links

__all__ = [
    "stream_customer_scoring",
    "stream_daily_links",
    "stream_duplicate_customers",
    "stream_company_enrichment",
    "stream_collection_mirror",
    "stream_feature_usage",
    "stream_emptiness_checks",
    "stream_unread_counts",
    "stream_run_completion",
]
