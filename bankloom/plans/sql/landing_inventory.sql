WITH kinds (kind, ending, has_bank) AS (
    VALUES ('transactions', '.json', true), ('liabilities', '.json', true), ('recurring_transactions', '.json', true),
           ('accounts', '.json', true), ('investments_holdings', '.json', true),
           ('investments_transactions', '.json', true), ('asset_report', '.json', false),
           ('categories', '.json', false), ('enriched', '.json', false), ('statement', '.csv', true)
), named AS (
    SELECT *, string_split(file_name[length(kind) + 2:-length(ending) - 1], '_') AS steps,
           try_strptime(steps[-1], '%Y%m%d%H%M%S') AS named_time
    FROM landed_files LEFT JOIN kinds ON starts_with(file_name, kind || '_') AND ends_with(file_name, ending)
)
SELECT file_path, kind,
       IF(has_bank AND len(steps) > 1, array_to_string(steps[:-2], '_'), NULL) AS bank,
       IF(strftime(named_time, '%Y%m%d%H%M%S') = steps[-1] AND year(named_time) > 0, named_time, NULL) AS fetched_at,
       strlen(body) AS n_bytes,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_path) AS delivery_no
FROM named
