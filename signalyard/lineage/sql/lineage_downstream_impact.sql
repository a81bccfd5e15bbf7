WITH RECURSIVE links AS {{links}}, paths (origin, node, hops) USING KEY (origin, node) AS (
    SELECT source, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.origin, l.target, p.hops + 1 FROM paths p JOIN links l ON l.source = p.node
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.node = l.target
)
SELECT item_id, count(*) FILTER (hops = 1) AS direct_dependents, count(*) FILTER (node <> item_id) AS all_dependents,
    coalesce(max(hops) FILTER (node <> item_id), 0) AS max_hops, bool_or(node = item_id) IS TRUE AS on_cycle
FROM (SELECT source AS item_id FROM links UNION SELECT target FROM links) LEFT JOIN paths ON origin = item_id
GROUP BY ALL
