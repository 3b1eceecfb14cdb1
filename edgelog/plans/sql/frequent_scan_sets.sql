WITH RECURSIVE scans AS {{ scans }}, sets AS (
    SELECT client_ip, [url_path] AS members FROM scans
    UNION ALL
    SELECT client_ip, list_append(members, url_path)
    FROM sets JOIN scans USING (client_ip)
    WHERE len(members) < 4 AND url_path > members[-1]
), everyone AS (SELECT count(DISTINCT client_ip) FROM scans)
SELECT array_to_string(members, chr(10)) AS path_set, len(members)::INT AS size,
       count(*) AS scanners, count(*) / (FROM everyone) AS support
FROM sets
WHERE len(members) > 1
GROUP BY members
HAVING count(*) >= 3 AND count(*) * 20 >= (FROM everyone)
