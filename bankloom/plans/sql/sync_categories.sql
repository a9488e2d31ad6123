SELECT category_id, category_group,
       hierarchy[1] AS hierarchy_level1, hierarchy[2] AS hierarchy_level2, hierarchy[3] AS hierarchy_level3
FROM fetched_categories
WHERE fetch_id NOT IN (
    SELECT fetch_id FROM fetched_categories
    WHERE category_id IS NULL OR category_group IS NULL OR hierarchy IS NULL
       OR length(category_id) > 8 OR length(category_group) > 50
       OR greatest(length(hierarchy[1]), length(hierarchy[2]), length(hierarchy[3])) > 255
)
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
