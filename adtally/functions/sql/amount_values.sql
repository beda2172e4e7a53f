-- Every amount text of the sources with its value: `amount` to 9 places, half to even, and `price`
-- to 18 places, half away from zero. The digits are lined up as text and rounded as integers.
WITH texts AS (
    SELECT sales_amount AS text FROM product_metrics
    UNION SELECT unit_price FROM product_metrics
    UNION SELECT budget FROM campaign_data
    UNION SELECT bid_price FROM campaign_data
),
parts AS (
    SELECT text, unnest(regexp_extract(
               trim(text, ' '), '([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)',
               ['sign', 'whole', 'fraction', 'exponent']))
    FROM texts
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
),
sized AS (
    SELECT text, sign, ltrim(whole || fraction, '0') AS digits,
           length(digits) - length(fraction) + coalesce(try_cast(exponent AS DOUBLE), 0) AS size
    FROM parts
),
lined_up AS (
    SELECT text, sign,
           repeat('0', greatest(least(20 - size, 60), 0)::INT) || digits || repeat('0', 40) AS fixed
    FROM sized
    WHERE digits = '' OR size <= 20
),
rounded AS (
    SELECT text, sign, rtrim(fixed[30:], '0') AS rest,
           fixed[:29]::HUGEINT + (rest > '5' OR (rest = '5' AND fixed[29]::INT % 2 = 1))::INT AS e9,
           fixed[:38]::HUGEINT + (fixed[39] >= '5')::INT AS e18
    FROM lined_up
),
spelled AS (
    SELECT text, sign,
           CASE WHEN length(e9::VARCHAR) <= 28 THEN lpad(e9::VARCHAR, 28, '0') END AS e9,
           CASE WHEN length(e18::VARCHAR) <= 38 THEN lpad(e18::VARCHAR, 38, '0') END AS e18
    FROM rounded
)
SELECT text,
       (spelled.sign || e9[:19] || '.' || e9[20:])::DECIMAL(38, 9) AS amount,
       (spelled.sign || e18[:20] || '.' || e18[21:])::DECIMAL(38, 18) AS price
FROM parts LEFT JOIN spelled USING (text)
