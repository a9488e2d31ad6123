WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT transaction_id, account_id, account_owner, amount, authorized_date, authorized_datetime, date, datetime,
       iso_currency_code, logo_url, merchant_entity_id, merchant_name, name, payment_channel, pending,
       pending_transaction_id, transaction_code, transaction_type, unofficial_currency_code,
       IF(category IS NULL, NULL, coalesce(list_aggregate(category, 'string_agg', ', '), '')) AS category,
       category_id, personal_finance_category.confidence_level AS personal_finance_category_confidence_level,
       personal_finance_category.detailed AS personal_finance_category_detailed,
       personal_finance_category."primary" AS personal_finance_category_primary,
       personal_finance_category_icon_url, location.address AS location_address, location.city AS location_city,
       location.region AS location_region, location.postal_code AS location_postal_code,
       location.country AS location_country, location.lat AS location_lat, location.lon AS location_lon,
       location.store_number AS location_store_number,
       payment_meta.reference_number AS payment_meta_reference_number,
       payment_meta.ppd_id AS payment_meta_ppd_id, payment_meta.payee AS payment_meta_payee,
       payment_meta.by_order_of AS payment_meta_by_order_of, payment_meta.payer AS payment_meta_payer,
       payment_meta.payment_method AS payment_meta_payment_method,
       payment_meta.payment_processor AS payment_meta_payment_processor,
       payment_meta.reason AS payment_meta_reason, website, check_number, fetch_id AS file_import_id
FROM current_transactions
