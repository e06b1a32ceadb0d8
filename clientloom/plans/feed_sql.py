"""DuckDB SQL queries for the results of loading and applying the change feed."""

from clientloom.plans.scoring_sql import scored_customers_query

_DECLARED_FIELDS = {
    "customers": {
        "profileScore": "INTEGER",
        **dict.fromkeys(
            ["firstName", "lastName", "primaryPhone", "primaryEmail"], "VARCHAR"
        ),
        "visitorContactInfo": "MAP(VARCHAR, VARCHAR)",
        **dict.fromkeys(["avatar", "status"], "VARCHAR"),
    },
    "conformities": dict.fromkeys(
        ["mainType", "mainTypeId", "relType", "relTypeId"], "VARCHAR"
    ),
    "companies": {"avatar": "VARCHAR", "links": "MAP(VARCHAR, VARCHAR)"},
    "channels": dict.fromkeys(["integrationIds", "memberIds"], "VARCHAR[]"),
    "brands": {"name": "VARCHAR"},
    "integrations": dict.fromkeys(["name", "brandId"], "VARCHAR"),
}


def json_object(expr: str) -> str:
    """Build an expression that casts ``expr`` to JSON, or null if it is not a single object."""
    return f"if(json_type(try_cast({expr} AS JSON)) = 'OBJECT', try_cast({expr} AS JSON), NULL)"


def strict_json_field(name: str, sql_type: str = "VARCHAR") -> str:
    """Build an expression that extracts a field of JSON column ``j``, or null on type mismatch."""
    value = f"(j -> '$.{name}')"
    all_strings_expr = "list_has_all(['VARCHAR', 'NULL'], json_type({}, '{}'))".format
    type_check = {
        "VARCHAR": "= 'VARCHAR'",
        "VARCHAR[]": f"= 'ARRAY' AND {all_strings_expr(value, '$[*]')}",
        "MAP(VARCHAR, VARCHAR)": f"= 'OBJECT' AND {all_strings_expr(value, '$.*')}",
    }.get(sql_type, "IN ('BIGINT', 'UBIGINT')")
    cast_expr = (
        f"j ->> '$.{name}'"
        if sql_type == "VARCHAR"
        else f"try_cast({value} AS {sql_type})"
    )
    return f"if(json_type({value}) {type_check}, {cast_expr}, NULL)"


CHANGES = f"""
    SELECT *, {strict_json_field("_id")} AS _id
    FROM (SELECT *, {json_object("doc")} AS j FROM (SELECT DISTINCT * FROM document_feed))
"""


def _type_mismatch_expr(collection: str) -> str:
    return " OR ".join(
        f"(coalesce(json_type(j, '$.{name}'), 'NULL') <> 'NULL' AND {strict_json_field(name, sql_type)} IS NULL)"
        for name, sql_type in _DECLARED_FIELDS[collection].items()
    )


def _non_null_count_expr(collection: str) -> str:
    fields = _DECLARED_FIELDS[collection].items()
    return " + ".join(
        [
            "1",
            *(
                f"({strict_json_field(name, sql_type)} IS NOT NULL)::INT"
                for name, sql_type in fields
            ),
        ]
    )


def _case_by_collection(expressions: dict[str, str]) -> str:
    cases = " ".join(f"WHEN '{name}' THEN {expr}" for name, expr in expressions.items())
    return f"CASE collection_name {cases} END"


def current_state_query(collection: str) -> str:
    """Build a query for a collection's state after applying its valid changes.

    Each row includes the ``changed_at`` of its latest change, if any.
    """
    fields = _DECLARED_FIELDS[collection]
    typed_columns = ", ".join(
        f"{strict_json_field(name, sql_type)} AS {name}"
        for name, sql_type in fields.items()
    )
    return f"""
        WITH last AS (
            FROM ({CHANGES})
            WHERE collection_name = '{collection}' AND _id IS NOT NULL
                AND NOT ({_type_mismatch_expr(collection)})
            QUALIFY row_number() OVER (PARTITION BY _id ORDER BY (changed_at, change_id) DESC) = 1
        )
        SELECT _id, {typed_columns}, changed_at FROM last WHERE op <> 'delete'
        UNION ALL
        SELECT _id, {", ".join(fields)}, NULL FROM {collection} ANTI JOIN last USING (_id)
    """


LOAD_OUTCOMES = f"""
    SELECT change_id, collection_name,
        CASE WHEN collection_name NOT IN {tuple(_DECLARED_FIELDS)} THEN 'unknown_collection'
             WHEN j IS NULL THEN 'malformed' WHEN _id IS NULL THEN 'no_id'
             WHEN {_case_by_collection({name: _type_mismatch_expr(name) for name in _DECLARED_FIELDS})} THEN 'wrong_type'
             ELSE 'loaded' END AS outcome,
        if(outcome IN ('loaded', 'wrong_type'), _id, NULL) AS doc_id,
        if(outcome = 'loaded', {_case_by_collection({name: _non_null_count_expr(name) for name in _DECLARED_FIELDS})}, NULL)
            AS filled_fields
    FROM ({CHANGES})
"""

CURRENT_CUSTOMERS = current_state_query("customers")

MOVED_SCORES = f"""
    WITH current_links AS ({current_state_query("conformities")})
    SELECT _id, earlier.score AS old_score, later.score AS new_score
    FROM ({scored_customers_query()}) earlier JOIN ({scored_customers_query("current_links")}) later USING (_id)
    WHERE old_score <> new_score
"""

_IS_DECLARED = _case_by_collection(
    {name: f"field IN {('_id', *fields)}" for name, fields in _DECLARED_FIELDS.items()}
)

OBSERVED_FIELDS = f"""
    SELECT collection_name, field, json_type, count(*) AS changes,
        min(changed_at) AS first_seen, max(changed_at) AS last_seen,
        coalesce({_IS_DECLARED}, false) AS declared
    FROM (
        SELECT collection_name, changed_at, entry.key AS field,
            CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                 WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                 ELSE lower(entry.type) END AS json_type
        FROM ({CHANGES}), json_each(j) entry
        QUALIFY row_number() OVER (PARTITION BY change_id, entry.key ORDER BY entry.id DESC) = 1
    ) GROUP BY collection_name, field, json_type
"""
