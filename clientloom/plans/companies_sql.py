"""DuckDB SQL queries for the company results that do not require HTML parsing."""

from clientloom.plans.scoring_sql import COMPANY_CONTACTS

_HOSTS = r"""
    SELECT _id, host FROM (
        SELECT _id,
            regexp_replace(lower(trim(links['website'], ' ')), '^https?://', '') AS bare,
            regexp_extract(regexp_replace(bare, '^www\.', ''), '^[^/:?#]*') AS host
        FROM companies
    ) WHERE contains(host, '.')
"""

SAME_HOST_GROUPS = f"""
    SELECT _id, host, min(_id) OVER same AS leader_id, count(*) OVER same AS group_size
    FROM ({_HOSTS}) WINDOW same AS (PARTITION BY host) QUALIFY group_size > 1
"""

EMPLOYER_SUGGESTIONS = f"""
    WITH hosts AS ({_HOSTS}),
    writers AS (
        SELECT _id AS customer_id, lower(trim(split_part(primaryEmail, '@', -1), ' ')) AS host
        FROM customers WHERE contains(primaryEmail, '@')
    ),
    linked AS (SELECT customer_id, host FROM ({COMPANY_CONTACTS}) JOIN hosts ON _id = company_id)
    SELECT customer_id, host, min(_id) AS company_id, count(*) AS candidates
    FROM writers ANTI JOIN linked USING (customer_id, host) JOIN hosts USING (host)
    GROUP BY ALL
"""

WEBSITES_TO_FETCH = """
    WITH needed AS (
        SELECT if(contains(entered, 'http'), entered, 'http://' || entered) AS website,
            count(*) AS companies
        FROM (SELECT links['website'] AS entered FROM companies WHERE avatar IS NULL)
        WHERE entered <> '' GROUP BY ALL
    )
    SELECT website, companies, count(DISTINCT fetch_id) AS attempts,
        max(fetched_at) FILTER (html IS NOT NULL) AS last_answer_at,
        coalesce(last_answer_at < TIMESTAMPTZ '2025-12-29 00:00:00+00', true) AS due
    FROM needed LEFT JOIN site_pages ON url = website GROUP BY website, companies
"""
