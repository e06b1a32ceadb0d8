"""DuckDB SQL queries for the duplicate detection results that do not require image decoding."""

NAME_BLOCKS = """
    SELECT firstName, lastName, count(*) AS customers, count(DISTINCT avatar) AS avatars,
        list(_id ORDER BY _id) AS customer_ids
    FROM customers
    WHERE status <> 'Deleted' AND firstName IS NOT NULL AND lastName IS NOT NULL
        AND avatar IS NOT NULL
    GROUP BY firstName, lastName HAVING count(*) > 1
"""

AVATARS_TO_FETCH = f"""
    SELECT avatar AS url, count(*) AS customers FROM customers
    WHERE _id IN (SELECT unnest(customer_ids) FROM ({NAME_BLOCKS})) AND avatar <> ''
        AND avatar NOT IN (SELECT url FROM avatar_files WHERE octet_length(content) > 0)
    GROUP BY avatar
"""
