SELECT row_number() OVER (ORDER BY count(*) DESC, user_agent)::INT AS rank,
       left(user_agent, 69) AS top_agents, count(*) AS count
FROM {{ week }}
GROUP BY user_agent
QUALIFY rank <= 20
