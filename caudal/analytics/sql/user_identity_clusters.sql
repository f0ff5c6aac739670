WITH RECURSIVE held AS (
    SELECT user_id, unnest(['document ' || document_id, 'email ' || email,
                            if(length(ltrim(phone, '+')) >= 7, 'phone ' || phone, NULL)]) AS mark
    FROM current_users
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY mark) AS hub FROM held WHERE mark IS NOT NULL
), links AS (
    SELECT user_id AS one, hub AS other FROM spokes UNION SELECT hub, user_id FROM spokes
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM current_users WHERE user_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = user_id WHERE other > origin
), clusters AS (
    SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
