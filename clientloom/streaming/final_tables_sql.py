"""DuckDB queries for the expected streaming output once all input has been processed."""

from clientloom.plans.feed_sql import CHANGES, current_state_query
from clientloom.plans.hygiene_sql import emptiness_findings_query
from clientloom.plans.results_sql import REQUESTED_IDS, RUN_AUDIT, unseen_counts_query

DAILY_LINKS = """
    SELECT make_timestamp(epoch_us(createdAt))::DATE AS link_day, relType, count(*) AS links,
        count(DISTINCT mainTypeId) AS customers,
        count(*) * MAP {'task': 20, 'ticket': 30, 'deal': 50}[relType] AS points
    FROM conformities
    WHERE mainType = 'customer' AND relType IN ('task', 'ticket', 'deal')
        AND mainTypeId IS NOT NULL AND createdAt IS NOT NULL
    GROUP BY link_day, relType
"""

MIRRORED_DOCUMENTS = f"""
    SELECT collection_name, _id, change_id, op = 'delete' AS deleted,
        if(deleted, NULL, doc) AS doc, count(*) OVER (PARTITION BY collection_name, _id) AS changes
    FROM ({CHANGES}) WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY collection_name, _id ORDER BY changed_at DESC, change_id DESC
    ) = 1
"""

CURRENT_FINDINGS = emptiness_findings_query(
    *(
        f"({current_state_query(collection)})"
        for collection in ("channels", "brands", "integrations")
    )
)

UNREAD_COUNTS = unseen_counts_query(
    f"(FROM job_results WHERE _id NOT IN ({REQUESTED_IDS}))"
)

COMPLETE_RUNS = f"""
    SELECT run_id, type, declared FROM ({RUN_AUDIT}) JOIN job_results ON _id = run_id
    WHERE children >= declared
"""
