"""Result store queries and audits in DuckDB SQL."""

from clientloom.plans.feed_sql import json_object, strict_json_field

_PARSED_RESULTS = f"SELECT *, {json_object('data')} AS j FROM job_results"

REQUESTED_IDS = """
    SELECT args['_id'] FROM api_requests
    WHERE route = '/get-job-detail' AND args['_id'] IS NOT NULL
"""


def unseen_counts_query(results_table: str) -> str:
    """Build a query that counts unseen results in ``results_table`` by job type."""
    return f"""
        SELECT name, count(_id) AS notificationsCount
        FROM unnest(['mergeCustomers', 'fillCompanyInfo', 'customerScoring', 'suggestion']) t(name)
        LEFT JOIN {results_table} ON type = name AND parent_id IS NULL AND is_notified = false
        GROUP BY name
    """


UNSEEN_COUNTS = unseen_counts_query("job_results")

JOB_LISTS = """
    WITH lists AS (
        SELECT DISTINCT args['type'] AS job_type,
            coalesce(nullif(args['isNotified'], ''), 'any') AS notified_filter,
            try_cast(coalesce(args['limit'], '10') AS INTEGER) AS row_limit
        FROM api_requests
        WHERE route = '/get-jobs' AND coalesce(args['isNotified'], '') IN ('', 'true', 'false')
            AND regexp_full_match(coalesce(args['limit'], '10'), '[0-9]{1,9}')
    )
    SELECT lists.*,
        row_number() OVER (
            PARTITION BY job_type, notified_filter, row_limit ORDER BY created_at, _id
        ) AS position,
        _id, is_notified AS isNotified, data
    FROM lists JOIN job_results ON type = job_type
    WHERE parent_id IS NULL AND notified_filter IN ('any', is_notified::VARCHAR)
    QUALIFY row_limit = 0 OR position <= row_limit
"""

JOB_DETAILS = f"""
    SELECT _id, type, data, coalesce(children[:1000], []) AS subs, true AS is_notified
    FROM job_results LEFT JOIN (
        SELECT parent_id AS _id, list(data ORDER BY created_at, job_results._id) AS children
        FROM job_results GROUP BY parent_id
    ) USING (_id)
    WHERE _id IN ({REQUESTED_IDS})
"""

MARKED_RESULTS = f"""
    SELECT _id, parent_id, type, if(requested, true, is_notified) AS is_notified,
        requested AND is_notified IS NOT TRUE AS changed
    FROM (SELECT *, _id IN ({REQUESTED_IDS}) AS requested FROM job_results)
"""

RUN_AUDIT = f"""
    SELECT run_id, declared, coalesce(n, 0) AS children, coalesce(texts, 0) AS distinct_children,
        CASE WHEN type IS NULL THEN 'orphaned' WHEN declared IS NULL THEN 'unreadable'
             WHEN children < declared THEN 'short' WHEN children > declared THEN 'excess'
             ELSE 'complete' END AS state
    FROM (
        SELECT _id AS run_id, type, {strict_json_field("count", "BIGINT")} AS declared
        FROM ({_PARSED_RESULTS}) WHERE parent_id IS NULL AND type <> 'suggestion'
    ) FULL JOIN (
        SELECT parent_id AS run_id, count(*) AS n, count(DISTINCT data) AS texts
        FROM job_results WHERE parent_id IS NOT NULL GROUP BY ALL
    ) USING (run_id)
"""

RETAINED_LOCATIONS = """
    WITH expired AS (
        SELECT _id FROM job_results
        WHERE parent_id IS NULL AND type <> 'suggestion' AND is_notified
            AND created_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
    )
    SELECT _id, parent_id, type,
        if(_id IN (FROM expired) OR parent_id IN (FROM expired), 'archive', 'store') AS location
    FROM job_results
"""

_STORED_SCORES = f"""
    SELECT _id, created_at, parent_id AS run_id, {strict_json_field("_id")} AS customer_id,
        {strict_json_field("score", "BIGINT")} AS score
    FROM ({_PARSED_RESULTS})
    WHERE type = 'customerScoring' AND parent_id IS NOT NULL
        AND customer_id IS NOT NULL AND score IS NOT NULL
"""

SCORE_HISTORY = f"""
    SELECT customer_id, run_id, score, created_at AS valid_from,
        lead(created_at) OVER timeline AS valid_to,
        score - lag(score) OVER timeline AS score_change
    FROM (
        SELECT DISTINCT ON (customer_id, run_id) * FROM ({_STORED_SCORES})
        ORDER BY created_at DESC, _id DESC
    ) WINDOW timeline AS (PARTITION BY customer_id ORDER BY created_at, _id)
"""

UNAPPLIED_SCORES = f"""
    SELECT customer_id, run_id, score AS stored_score, profileScore,
        CASE WHEN customers._id IS NULL THEN 'customer_missing'
             WHEN profileScore IS NULL THEN 'never_set' ELSE 'different' END AS reason
    FROM (
        SELECT DISTINCT ON (customer_id) * FROM ({_STORED_SCORES})
        ORDER BY created_at DESC, _id DESC
    ) LEFT JOIN customers ON customers._id = customer_id
    WHERE score IS DISTINCT FROM profileScore
"""

READ_DELAYS = """
    SELECT type, count(*) AS results, count(delay) AS opened,
        list_sort(list(delay))[(count(delay) + 1) // 2] AS median_seconds,
        list_sort(list(delay))[(9 * count(delay) + 9) // 10] AS p90_seconds
    FROM (
        SELECT type, min(epoch_us(requested_at) - epoch_us(created_at)) // 1000000 AS delay
        FROM job_results LEFT JOIN api_requests
            ON args['_id'] = _id AND route = '/get-job-detail' AND requested_at >= created_at
        WHERE parent_id IS NULL GROUP BY type, _id
    ) GROUP BY type
"""
