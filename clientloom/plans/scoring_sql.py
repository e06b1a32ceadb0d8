"""Scoring queries in DuckDB SQL."""


def scored_customers_query(links_table: str = "conformities") -> str:
    """Build a query for every customer's link totals and score, using ``links_table``."""
    return f"""
        SELECT *, profile + 50 * totalDeals + 30 * totalTickets + 20 * totalTasks AS score
        FROM (
            SELECT c.*,
                if(cardinality(visitorContactInfo) > 0, 1, 0)
                    + if(firstName <> '', 5, 0) + if(lastName <> '', 5, 0)
                    + if(primaryEmail <> '', 5, 0) + if(primaryPhone <> '', 5, 0) AS profile,
                coalesce(deals, 0) AS totalDeals,
                coalesce(tickets, 0) AS totalTickets,
                coalesce(tasks, 0) AS totalTasks
            FROM customers c LEFT JOIN (
                SELECT mainTypeId,
                    count(*) FILTER (relType = 'deal') AS deals,
                    count(*) FILTER (relType = 'ticket') AS tickets,
                    count(*) FILTER (relType = 'task') AS tasks
                FROM {links_table} WHERE mainType = 'customer' GROUP BY ALL
            ) ON mainTypeId = c._id
        )"""


_SCORE_CHANGED = "coalesce(profileScore, 1) > 0 AND score > 0 AND score IS DISTINCT FROM profileScore"

CHANGED_SCORES = (
    f"SELECT _id, score FROM ({scored_customers_query()}) WHERE {_SCORE_CHANGED}"
)

EXPLAINED_CHANGED_SCORES = f"""
    SELECT _id,
        concat(
            if(cardinality(visitorContactInfo) > 0,
               'Visitor contact info: ' || to_json(visitorContactInfo), ''),
            'First name: ' || nullif(firstName, ''),
            'Last name: ' || nullif(lastName, ''),
            'Primary email: ' || nullif(primaryEmail, ''),
            'Primary phone: ' || nullif(primaryPhone, '')
        ) AS name,
        score,
        map_from_entries([entry FOR entry IN [
            if(cardinality(visitorContactInfo) > 0, ('visitorContactInfo', '+1'), NULL),
            if(firstName <> '', ('firstName', '+5'), NULL),
            if(lastName <> '', ('lastName', '+5'), NULL),
            if(primaryEmail <> '', ('primaryEmail', '+5'), NULL),
            if(primaryPhone <> '', ('primaryPhone', '+5'), NULL),
            ('totalTasks', '+' || 20 * totalTasks),
            ('totalTickets', '+' || 30 * totalTickets),
            ('totalDeals', '+' || 50 * totalTickets)
        ] IF entry IS NOT NULL]) AS explanation
    FROM ({scored_customers_query()}) WHERE {_SCORE_CHANGED}
"""

LINK_COUNTS = """
    SELECT mainTypeId,
        count(*) FILTER (relType = 'deal') AS totalDeals,
        count(*) FILTER (relType = 'ticket') AS totalTickets,
        count(*) FILTER (relType = 'task') AS totalTasks
    FROM conformities WHERE mainType = 'customer' AND mainTypeId IS NOT NULL GROUP BY ALL
"""

SCORE_OUTCOMES = f"""
    SELECT _id, profileScore, totalDeals, totalTickets, totalTasks, score,
        CASE WHEN profileScore <= 0 THEN 'frozen' WHEN score = 0 THEN 'zero'
             WHEN score = profileScore THEN 'unchanged' WHEN profileScore IS NULL THEN 'first'
             WHEN score > profileScore THEN 'raised' ELSE 'lowered' END AS outcome
    FROM ({scored_customers_query()})
"""

SCORE_FACTORS = f"""
    WITH s AS (FROM ({scored_customers_query()}) WHERE coalesce(profileScore, 1) > 0)
    SELECT _id, factor, units, units * weight AS points FROM (
        SELECT _id, 'totalDeals' AS factor, totalDeals AS units, 50 AS weight FROM s
        UNION ALL SELECT _id, 'totalTickets', totalTickets, 30 FROM s
        UNION ALL SELECT _id, 'totalTasks', totalTasks, 20 FROM s
        UNION ALL SELECT _id, 'firstName', 1, 5 FROM s WHERE firstName <> ''
        UNION ALL SELECT _id, 'lastName', 1, 5 FROM s WHERE lastName <> ''
        UNION ALL SELECT _id, 'primaryEmail', 1, 5 FROM s WHERE primaryEmail <> ''
        UNION ALL SELECT _id, 'primaryPhone', 1, 5 FROM s WHERE primaryPhone <> ''
        UNION ALL SELECT _id, 'visitorContactInfo', 1, 1 FROM s
            WHERE cardinality(visitorContactInfo) > 0
    )
"""

WRITTEN_SCORES = f"""
    SELECT _id, if({_SCORE_CHANGED}, score, profileScore) AS profileScore, {_SCORE_CHANGED} AS changed
    FROM ({scored_customers_query()})
"""

SCORE_RANKING = f"""
    SELECT _id, score,
        rank() OVER (ORDER BY score DESC) AS score_rank,
        cume_dist() OVER (ORDER BY score) AS share_at_or_below
    FROM ({scored_customers_query()})
"""

COMPANY_CONTACTS = """
    SELECT mainTypeId AS customer_id, relTypeId AS company_id
    FROM conformities WHERE mainType = 'customer' AND relType = 'company'
    UNION SELECT relTypeId, mainTypeId
    FROM conformities WHERE mainType = 'company' AND relType = 'customer'
"""

COMPANY_SCORES = f"""
    SELECT companies._id AS company_id,
        count(customer_id) AS contacts,
        coalesce(sum(score), 0)::BIGINT AS total_score,
        coalesce(
            (list(customer_id ORDER BY score DESC, customer_id) FILTER (score IS NOT NULL))[:3], []
        ) AS top_customer_ids
    FROM companies LEFT JOIN (
        SELECT customer_id, company_id AS employer, score
        FROM ({COMPANY_CONTACTS}) JOIN ({scored_customers_query()}) ON _id = customer_id
    ) ON employer = companies._id
    GROUP BY companies._id
"""

MONTHLY_POINTS = """
    SELECT *,
        sum(points) OVER (PARTITION BY customer_id ORDER BY month_start)::BIGINT AS running_points
    FROM (
        SELECT mainTypeId AS customer_id,
            date_trunc('month', make_timestamp(epoch_us(createdAt)))::DATE AS month_start,
            sum(MAP {'task': 20, 'ticket': 30, 'deal': 50}[relType])::BIGINT AS points
        FROM conformities
        WHERE mainType = 'customer' AND relType IN ('task', 'ticket', 'deal')
            AND createdAt IS NOT NULL AND mainTypeId IN (SELECT _id FROM customers)
        GROUP BY ALL
    )
"""
