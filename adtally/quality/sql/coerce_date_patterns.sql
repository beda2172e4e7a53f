WITH spellings (place, pattern, shape, format) AS (
    VALUES (1, 'yyyy-MM-dd', '[0-9]{4}-[0-9]{2}-[0-9]{2}', '%Y-%m-%d'),
           (2, 'MM/dd/yyyy', '[0-9]{2}/[0-9]{2}/[0-9]{4}', '%m/%d/%Y'),
           (3, 'yyyy-MM-dd HH:mm:ss',
            '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]', '%Y-%m-%d'),
           (4, 'yyyyMMdd', '[0-9]{8}', '%Y%m%d'),
           (5, 'yyyy-M-d', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', '%Y-%m-%d')
),
readings AS (
    SELECT text, place, pattern, try_cast(CASE format
               WHEN '%m/%d/%Y' THEN concat_ws('-', text[7:10], text[1:2], text[4:5])
               WHEN '%Y%m%d' THEN concat_ws('-', text[1:4], text[5:6], text[7:8])
               ELSE split_part(text, ' ', 1) END AS DATE) AS day
    FROM (SELECT DISTINCT exposure_date AS text FROM conversion_metrics)
    JOIN spellings ON regexp_full_match(text, shape)
),
first_fits AS (
    SELECT text, arg_min(day, place) AS day, arg_min(pattern, place) AS pattern
    FROM readings WHERE readings.day >= '0001-01-01' GROUP BY 1
)
SELECT DISTINCT record_id, revision, day AS exposure_date, pattern,
       raw.exposure_date IS NOT NULL AND day IS NULL AS nulled
FROM conversion_metrics AS raw LEFT JOIN first_fits ON text = raw.exposure_date
