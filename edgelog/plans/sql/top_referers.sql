SELECT row_number() OVER (ORDER BY count(*) DESC, referer)::INT AS rank,
       left(referer, 69) AS top_referer, count(*) AS count
FROM {{ week }}
WHERE referer <> '' AND NOT is_internal
GROUP BY referer
QUALIFY rank <= 20
