"""Recursive DuckDB SQL versions of the graph queries that have exact results."""

from footfall.plans import common_sql as sql
from footfall.plans.common_sql import MINUTE

LOGIN_ATTACK_CLUSTERS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT user_id, ip
        FROM {sql.records("login_log", "user_id", "ip", where="event_type = 'fail'")}
    ),
    labels(user_id, cluster_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, user_id FROM links
        UNION ALL
        SELECT user_id, min(offer) FROM (
            SELECT ip, min(cluster_id) AS offer FROM labels JOIN links USING (user_id) GROUP BY ip
        ) JOIN links USING (ip) JOIN recurring.labels known USING (user_id)
        WHERE offer < known.cluster_id GROUP BY user_id
    ),
    sizes AS (
        SELECT cluster_id, count(DISTINCT user_id) AS accounts, count(DISTINCT ip) AS addresses
        FROM labels JOIN links USING (user_id) GROUP BY cluster_id
    )
    SELECT user_id, cluster_id, accounts, addresses FROM labels JOIN sizes USING (cluster_id)
"""

CLICK_FARM_CORE = f"""
    WITH RECURSIVE passes(user_id, ad_id, clicks, user_links, ad_links, size, settled) AS (
        SELECT user_id, ad_id, count(*), 0::BIGINT, 0::BIGINT, count(*) OVER (), false
        FROM {sql.records("ad_click_log", "user_id", "ad_id")}
        GROUP BY user_id, ad_id HAVING count(*) >= 3
        UNION ALL
        SELECT user_id, ad_id, clicks, by_user, by_ad, count(*) OVER (), count(*) OVER () = size
        FROM (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS by_user,
                count(*) OVER (PARTITION BY ad_id) AS by_ad
            FROM passes WHERE NOT settled
        ) WHERE by_user >= 3 AND by_ad >= 3
    )
    SELECT user_id, ad_id, clicks, user_links, ad_links FROM passes WHERE settled
"""

PAGE_CLICK_DEPTH = f"""
    WITH RECURSIVE requests AS {sql.records("access_log", "ip", "url", "ts")},
    links AS (
        SELECT DISTINCT url, lead(url) OVER visitor AS next_url FROM requests
        WINDOW visitor AS (PARTITION BY ip ORDER BY t, seq)
        QUALIFY lead(t) OVER visitor - t < {30 * MINUTE}
    ),
    reached(url, depth) USING KEY (url) AS (
        SELECT '/', 0
        UNION ALL
        SELECT DISTINCT next_url, depth + 1 FROM reached JOIN links USING (url)
        WHERE next_url NOT IN (SELECT url FROM recurring.reached)
    )
    SELECT url, depth FROM (SELECT DISTINCT url FROM requests) LEFT JOIN reached USING (url)
"""
