SELECT row_number() OVER (ORDER BY count(*) DESC, asn NULLS FIRST)::INT AS rank,
       asn AS client_asn, asn_name, count(*) AS count
FROM {{ week }}
WHERE is_scan
GROUP BY asn, asn_name
QUALIFY rank <= 20
