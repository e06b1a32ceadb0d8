"""DuckDB SQL queries for suggestions and for data quality checks on channels, brands and links."""

from clientloom.plans.feed_sql import json_object, strict_json_field

_RUN_TIME = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

RECORD_FEATURE_USAGE = """
    SELECT collection_name, count(_id) AS documents,
        if(documents = 0, 'notUsing' || suffix, NULL) AS message
    FROM (VALUES
        ('engage_messages', 'Engages'), ('deals', 'Deals'), ('tasks', 'Tasks'),
        ('tickets', 'Tickets'), ('knowledgebase_article', 'Kb'),
        ('response_templates', 'ResponseTemplates'), ('email_templates', 'EmailTemplates'),
        ('scripts', 'EmailScripts'), ('tags', 'EmailTags')
    ) features(collection_name, suffix) LEFT JOIN feature_records USING (collection_name)
    GROUP BY collection_name, suffix
"""

_FEATURE_USAGE = RECORD_FEATURE_USAGE + "".join(
    f" UNION ALL SELECT '{table}', count(*), if(count(*) = 0, 'notUsing{table.title()}', NULL)"
    f" FROM {table}"
    for table in ("channels", "integrations", "brands")
)

COLLECTION_COUNTS = f"SELECT collection_name, documents FROM ({_FEATURE_USAGE})"

_SUGGESTIONS = f"""
    SELECT _id, is_notified, created_at, {strict_json_field("message")} AS message,
        list_sort({strict_json_field("channelIds", "VARCHAR[]")}) AS channelIds,
        list_sort({strict_json_field("brandIds", "VARCHAR[]")}) AS brandIds
    FROM (SELECT *, {json_object("data")} AS j FROM job_results WHERE type = 'suggestion')
"""
_FIRST_SUGGESTIONS = (
    f"FROM ({_SUGGESTIONS}) QUALIFY _id = min(_id) OVER (PARTITION BY message)"
)

FEATURE_SUGGESTIONS = f"""
    SELECT collection_name, message, if(_id IS NULL, 'inserted', 'reset') AS action,
        _id AS existing_id, false AS is_notified, coalesce(created_at, {_RUN_TIME}) AS created_at
    FROM ({_FEATURE_USAGE}) LEFT JOIN ({_FIRST_SUGGESTIONS}) USING (message) WHERE documents = 0
"""


def emptiness_findings_query(channels: str, brands: str, integrations: str) -> str:
    """Build a query for the message and ID of each empty channel or brand in the given tables."""
    return f"""
        SELECT 'channelsWithoutIntegration' AS message, _id
        FROM {channels} WHERE coalesce(len(integrationIds), 0) = 0
        UNION ALL SELECT 'channelsWithoutMembers', _id
        FROM {channels} WHERE coalesce(len(memberIds), 0) = 0
        UNION ALL SELECT 'brandsWithoutIntegration', b._id
        FROM {brands} b ANTI JOIN {integrations} i ON i.brandId = b._id
    """


EMPTINESS_FINDINGS = emptiness_findings_query("channels", "brands", "integrations")

_FOUND_LISTS = f"""
    SELECT message, list(_id ORDER BY _id) AS found FROM ({EMPTINESS_FINDINGS}) GROUP BY message
"""

EMPTINESS_SUGGESTIONS = f"""
    SELECT message, coalesce(found, []) AS found_ids,
        if(_id IS NULL, 'inserted', 'reset') AS action,
        CASE WHEN _id IS NULL THEN found_ids WHEN message LIKE 'brands%' THEN brandIds
             ELSE channelIds END AS stored_ids,
        false AS is_notified
    FROM (VALUES
        ('channelsWithoutIntegration'), ('channelsWithoutMembers'), ('brandsWithoutIntegration')
    ) messages(message)
    LEFT JOIN ({_FOUND_LISTS}) USING (message) LEFT JOIN ({_FIRST_SUGGESTIONS}) USING (message)
"""

REFRESHED_SUGGESTIONS = f"""
    WITH raised AS (
        SELECT message, found, _id
        FROM ({_FOUND_LISTS}) LEFT JOIN ({_FIRST_SUGGESTIONS}) USING (message)
    )
    SELECT s._id AS existing_id, coalesce(raised.message, s.message) AS message,
        coalesce(found, channelIds, brandIds) AS ids,
        if(found IS NULL, s.is_notified, false) AS is_notified,
        coalesce(s.created_at, {_RUN_TIME}) AS created_at
    FROM ({_SUGGESTIONS}) s FULL JOIN raised ON raised._id = s._id
"""

CHANNEL_HEALTH = """
    WITH listed AS (
        SELECT DISTINCT _id, id, id IN (SELECT _id FROM integrations) AS live
        FROM (SELECT _id, unnest(integrationIds) AS id FROM channels) WHERE id IS NOT NULL
    )
    SELECT _id,
        coalesce(len(integrationIds), 0) = 0 AS no_integrations,
        coalesce(len(memberIds), 0) = 0 AS no_members,
        count(*) FILTER (live) AS live_integrations,
        coalesce(list(id ORDER BY id) FILTER (NOT live), []) AS unknown_ids,
        coalesce(len(list_distinct(memberIds)), 0) AS members
    FROM channels LEFT JOIN listed USING (_id) GROUP BY _id, no_integrations, no_members, members
"""

BRAND_COVERAGE = """
    SELECT *,
        CASE 0 WHEN integrations THEN 'no_integration' WHEN channels THEN 'no_channel'
               WHEN members THEN 'no_member' ELSE 'none' END AS gap
    FROM (
        SELECT b._id, b.name, count(DISTINCT i._id) AS integrations,
            count(DISTINCT listed._id) AS channels, count(DISTINCT staff.id) AS members
        FROM brands b
        LEFT JOIN integrations i ON i.brandId = b._id
        LEFT JOIN (SELECT _id, unnest(integrationIds) AS id FROM channels) listed
            ON listed.id = i._id
        LEFT JOIN (SELECT _id, unnest(memberIds) AS id FROM channels) staff
            ON staff._id = listed._id
        GROUP BY ALL
    )
"""

DANGLING_LINKS = """
    WITH ends AS (
        SELECT _id, 'main' AS side, mainType AS end_type, mainTypeId AS end_id FROM conformities
        UNION ALL SELECT _id, 'rel', relType, relTypeId FROM conformities
    ),
    targets AS (
        SELECT 'customer' AS type, _id AS id, status FROM customers
        UNION ALL SELECT 'company', _id, NULL FROM companies
        UNION ALL SELECT collection_name[:-2], _id, NULL FROM feature_records
            WHERE collection_name IN ('deals', 'tickets', 'tasks')
    )
    SELECT ends.*,
        CASE WHEN coalesce(end_type, '') NOT IN ('customer', 'company', 'deal', 'ticket', 'task')
                 THEN 'unknown_type'
             WHEN coalesce(end_id, '') = '' THEN 'no_id' WHEN id IS NULL THEN 'not_found'
             WHEN status = 'Deleted' THEN 'deleted' END AS reason
    FROM ends LEFT JOIN targets ON type = end_type AND id = end_id WHERE reason IS NOT NULL
"""

UNLINKED_RECORDS = """
    SELECT DISTINCT collection_name, _id,
        EXISTS (
            FROM conformities WHERE mainType || 's' = collection_name AND mainTypeId = r._id
                AND relType = 'customer' AND relTypeId IN (SELECT _id FROM customers)
        ) AS reverse_only
    FROM feature_records r
    WHERE collection_name IN ('deals', 'tickets', 'tasks') AND NOT EXISTS (
        FROM conformities WHERE relType || 's' = collection_name AND relTypeId = r._id
            AND mainType = 'customer' AND mainTypeId IN (SELECT _id FROM customers)
    )
"""

DUPLICATE_LINKS = """
    SELECT _id, first(_id) OVER (
        PARTITION BY mainType, mainTypeId, relType, relTypeId ORDER BY createdAt NULLS LAST, _id
    ) AS kept_id
    FROM conformities WHERE mainType || mainTypeId || relType || relTypeId IS NOT NULL
    QUALIFY _id <> kept_id
"""
