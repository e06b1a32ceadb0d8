"""Brute-force pairwise DuckDB queries for the similarity jobs that can be expressed in SQL."""

CUSTOMERS_SHARING_RECORDS = """
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY id) AS size FROM (
            SELECT DISTINCT mainTypeId AS id, relType, relTypeId FROM conformities
            WHERE mainType = 'customer' AND relType IN ('deal', 'ticket', 'task')
                AND relTypeId IS NOT NULL AND mainTypeId IN (SELECT _id FROM customers)
        )
    )
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM held a JOIN held b USING (relType, relTypeId) WHERE a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING shared >= 2 AND similarity >= 0.5
"""
