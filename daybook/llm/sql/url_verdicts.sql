-- Every page against every rule, by plain string comparisons.
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT page_id, CASE WHEN contains(url, '://')
        THEN split_part(split_part(url[instr(url, '://') + 3:], '?', 1), '#', 1) ELSE '' END AS address
    FROM pages
), parts AS (
    SELECT page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(split_part(address, '/', 1)) + 1:] AS path
    FROM addresses
), judged AS (
    SELECT *, (
        SELECT arg_max({'rule': rule_host || rule_path, 'verdict': verdict}, length(rule_host || rule_path))
        FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ) AS winner
    FROM parts
)
SELECT page_id, host, path, winner.rule AS rule, coalesce(winner.verdict, 'allow') AS verdict FROM judged
