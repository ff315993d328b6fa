-- Configured names that repeat after folding case and white space, or that
-- carry leading, trailing, doubled or non-space white space.
WITH folded AS (
    SELECT
        location_id,
        name,
        lower(regexp_replace(
            regexp_replace(name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
            '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS folded_name,
        regexp_matches(name, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2}|[\t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AS untidy
    FROM locations
),
counted AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY folded_name) AS BIGINT) AS duplicates FROM folded
)
SELECT location_id, name, folded_name, duplicates, untidy
FROM counted
WHERE duplicates > 1 OR untidy
