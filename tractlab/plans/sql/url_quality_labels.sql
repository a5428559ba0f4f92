-- Pages whose votes for one side outnumber the other's; equal URLs share their votes.
WITH v AS (SELECT page_id, bad FROM (SELECT DISTINCT * FROM url_reviews) WHERE bad IN (0, 1)),
p AS (SELECT page_id, url, coalesce(url, 'page ' || page_id) AS place, url IS NULL AS own FROM url_pages),
s AS (SELECT place, own, sum(CASE WHEN bad = 1 THEN 1 ELSE -1 END) AS votes FROM p JOIN v USING (page_id) GROUP BY place, own)
SELECT p.page_id, p.url, CAST(s.votes > 0 AS INT) AS bad FROM p JOIN s USING (place, own) WHERE s.votes <> 0
