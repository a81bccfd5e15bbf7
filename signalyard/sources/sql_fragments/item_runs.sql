-- The polled runs within their lookback, with their item.
SELECT r.*, i.item_type, i.display_name, i.workspace_id AS item_workspace_id,
    coalesce(r.job_type = 'DefaultDatasetRefresh', true) AS is_refresh
FROM {{run_polls}} r JOIN workspace_items i USING (item_id) WHERE r.is_recent
