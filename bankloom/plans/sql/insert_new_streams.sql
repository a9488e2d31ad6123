WITH first_series AS (
    SELECT * FROM fetched_series
    QUALIFY row_number() OVER (PARTITION BY direction, stream_id ORDER BY fetched_at, fetch_id, row_pos) = 1
)
SELECT direction, stream_id, account_id, category_id, description, merchant_name, first_date, last_date, frequency,
       average_amount.amount AS average_amount, last_amount.amount AS last_amount,
       is_active, status, is_user_modified, last_user_modified_datetime,
       personal_finance_category."primary" AS pers_fin_primary_category,
       personal_finance_category.detailed AS pers_fin_detailed_category,
       personal_finance_category.confidence_level AS pers_fin_confidence_level,
       fetch_id AS file_import_id
FROM first_series
