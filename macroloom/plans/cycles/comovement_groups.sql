-- uses: yearly_changes
WITH RECURSIVE movements AS (
    SELECT economy_id, district_id, month, round(change, 6) AS movement
    FROM yearly_changes JOIN economies USING (economy_id)
    WHERE indicator = 'unemployment_rate'
), links AS (
    SELECT a.economy_id, b.economy_id AS peer
    FROM movements a JOIN movements b USING (district_id, month)
    WHERE a.economy_id != b.economy_id
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.movement) < max(a.movement)
       AND min(b.movement) < max(b.movement) AND corr(a.movement, b.movement) >= 0.8
), reached AS (
    SELECT economy_id, economy_id AS member FROM economies
    UNION
    SELECT reached.economy_id, peer FROM reached JOIN links ON links.economy_id = member
)
SELECT e.economy_id, district_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.economy_id = e.economy_id) AS n_links
FROM economies e JOIN reached USING (economy_id)
GROUP BY e.economy_id, district_id
