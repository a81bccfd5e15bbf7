WITH RECURSIVE links AS {{links}}, either_way AS (
    SELECT source AS node, target AS other, 0 AS inward FROM links UNION ALL SELECT target, source, 1 FROM links
), labels (node, label) AS (
    SELECT node, node FROM either_way GROUP BY node HAVING node < min(other)
    UNION
    SELECT other, label FROM labels JOIN either_way USING (node) WHERE label < other
)
SELECT node AS item_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
    count(*) FILTER (inward = 1) AS upstream_links, count(*) FILTER (inward = 0) AS downstream_links
FROM (SELECT node, min(label) AS component_id FROM labels GROUP BY node) JOIN either_way USING (node)
GROUP BY node, component_id
