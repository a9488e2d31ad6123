WITH items AS (
    SELECT fetch_id, fetched_at, asset_report_id,
           unnest(report_items) AS item, generate_subscripts(report_items, 1) AS item_pos
    FROM asset_reports
), headers AS (
    SELECT * EXCLUDE (report_items) FROM asset_reports
    QUALIFY row_number() OVER (PARTITION BY asset_report_id ORDER BY fetched_at, fetch_id) = 1
)
SELECT item.item_id, item.institution_name, item.institution_id, item.date_last_updated,
       asset_report_id, client_report_id, date_generated, days_requested,
       count(DISTINCT asset_report_id) OVER (PARTITION BY item.item_id) AS n_reports
FROM items JOIN headers USING (asset_report_id)
WHERE item.item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item.item_id ORDER BY items.fetched_at, items.fetch_id, item_pos) = 1
