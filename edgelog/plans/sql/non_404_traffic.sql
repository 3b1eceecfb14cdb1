SELECT count(*) AS non_404_traffic FROM {{ week }}
