WITH RECURSIVE labels AS (
    SELECT DISTINCT
        company_id, kind,
        translate(regexp_replace(text, '^ +| +$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS label
    FROM (SELECT company_id, unnest([1, 2]) AS kind, unnest([stock_symbol, company_name]) AS text FROM company)
    WHERE company_id IS NOT NULL
), reachable AS (
    SELECT company_id, company_id AS other FROM labels
    UNION
    SELECT reachable.company_id, there.company_id
    FROM reachable
    JOIN labels AS here ON here.company_id = other AND here.label <> ''
    JOIN labels AS there ON here.kind = there.kind AND here.label = there.label
)
SELECT company_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
